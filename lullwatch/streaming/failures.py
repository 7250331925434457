"""Record failures in the application log and in a persistent table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    substring,
)

from lullwatch.functions.delivery import SENT
from lullwatch.sources.tables import Table

logger = logging.getLogger(__name__)

FAILED_FLOW = "failed_flow"
FAILED_POST = "failed_post"

_MAX_LOG_LINES_PER_BATCH = 10
_MAX_CAUSE_CHARS = 2_000


def log_failed_flow(log_table: Table, flow: str, error: Exception) -> None:
    """Record why a flow failed. Storage errors are logged, not raised, so they do not block the flow's restart."""
    cause = " ".join(
        line for line in str(error).splitlines() if line and not line[0].isspace()
    )[:_MAX_CAUSE_CHARS]
    logger.error("The %s failed: %s", flow, cause)
    entry = {
        "flow": lit(flow),
        "kind": lit(FAILED_FLOW),
        "logged_at": current_timestamp(),
        "cause": lit(cause),
    }
    try:
        log_table.append(log_table.spark.range(0, 1, 1, 1).withColumns(entry))
    except Exception:
        logger.exception("The failure of the %s could not be stored", flow)


def log_failed_posts(log_table: Table | None, calls: DataFrame) -> None:
    """Record each failed call with its alert and cause. Only the first few per batch go to the application log."""
    cause = concat_ws(" ", "outcome", "http_status", "error_text").alias("cause")
    failed_calls = calls.filter(col("outcome") != SENT).select(
        "record_id", expr("summary AS alert"), cause, "called_at"
    )
    sample_calls = failed_calls.select(
        "record_id", substring("alert", 1, 200), "cause"
    ).take(_MAX_LOG_LINES_PER_BATCH + 1)
    for call in sample_calls[:_MAX_LOG_LINES_PER_BATCH]:
        logger.error("Paging failed for record %s, %r: %s", *call)
    if len(sample_calls) > _MAX_LOG_LINES_PER_BATCH:
        logger.error(
            "Paging failed for more alerts of this batch; their outcomes list them all"
        )
    if sample_calls and log_table is not None:
        log_table.append(
            failed_calls.selectExpr(
                "*",
                "'forwarder' AS flow",
                f"'{FAILED_POST}' AS kind",
                "called_at AS logged_at",
            )
        )
