"""Retry alerts that were never delivered to the incident webhook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, max_by

from lullwatch.analysis.delivery import classify_delivery_attempts
from lullwatch.session import checkpointed
from lullwatch.sources.tables import Table
from lullwatch.sources.webhook import Webhook

NEVER_TRIED = "never_tried"


def find_undelivered_alerts(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return raw alerts that have no successful call, with their number of ``attempts`` and ``last_outcome``."""
    delivery_history = (
        classify_delivery_attempts(calls)
        .groupBy("record_id")
        .agg(
            count("*").alias("attempts"),
            F.max("attempt").alias("earlier_attempts"),
            max_by("outcome", "attempt").alias("last_outcome"),
            bool_and("failed").alias("failed"),
        )
    )
    pending = (
        alerts.join(delivery_history, "record_id", "left")
        .filter("failed IS NOT FALSE")
        .drop("failed")
    )
    return pending.fillna(
        {"attempts": 0, "earlier_attempts": 0, "last_outcome": NEVER_TRIED}
    )


def redeliver(alerts: DataFrame, outcomes: Table, webhook: Webhook) -> DataFrame:
    """Post every undelivered alert, append the new calls to ``outcomes``, and return the alerts that were posted."""
    pending = checkpointed(find_undelivered_alerts(alerts, outcomes.read()))
    outcomes.append(webhook.post(pending))
    return pending
