"""State timelines and response times for incidents opened by successful webhook calls.

An incident is keyed by its alert's ``record_id`` and opens on the first successful call. Actions timestamped before
that call are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    unix_millis,
    when,
    zeroifnull,
)

from lullwatch.analysis.senders import with_service
from lullwatch.functions.clock import utc_date
from lullwatch.functions.delivery import call_succeeded
from lullwatch.functions.payloads import ALERT_STRING_FIELDS, get_string_field
from lullwatch.operators.measures import max_measure, min_measure
from lullwatch.operators.quantiles import exact_quantiles
from lullwatch.operators.records import with_parsed_json
from lullwatch.operators.scans import (
    aggregate_following,
    with_fixed_slices,
    aggregate_preceding,
)
from lullwatch.operators.sizing import join_dimension
from lullwatch.session import checkpointed

# Maps each action to its resulting state. For actions in the same millisecond, later entries take precedence.
ACTION_TO_STATE = {
    "reopen": "open",
    "acknowledge": "acknowledged",
    "resolve": "resolved",
}

INCIDENT_EVENT_COLUMNS = ["record_id", "ms", "rank", "paged"]
TIMELINE_SCHEMA = (
    "record_id long, ms long, rank int, paged boolean, state string, to_ms long"
)


def build_incident_events(actions: DataFrame, calls: DataFrame) -> DataFrame:
    """Union successful calls with known actions and their state ``rank``. Accepts batch or streaming input."""
    rank = (array_position(lit(list(ACTION_TO_STATE)), col("action")) - 1).cast("int")
    action_events = actions.filter(rank >= 0).select(
        "record_id", unix_millis("acted_at"), rank, lit(False)
    )
    page_events = calls.filter(call_succeeded()).select(
        "record_id", unix_millis("called_at"), lit(None), lit(True)
    )
    return action_events.union(page_events).toDF(*INCIDENT_EVENT_COLUMNS)


def build_timelines(events: DataFrame) -> DataFrame:
    """Merge events by incident and millisecond, and add ``state`` and end time ``to_ms`` to each state transition.

    Other events are retained because late-arriving data can turn them into transitions. Events are partitioned by
    hour so that an incident with continual updates is spread across tasks.
    """
    partition_cols, order_cols = ["record_id"], ["ms"]
    merged = events.groupBy("record_id", "ms").agg(
        F.max("rank").alias("rank"), F.max("paged").alias("paged")
    )
    first_page = min_measure(expr("IF(paged, ms, NULL)"))
    last_action = max_measure(expr("IF(rank IS NULL, NULL, struct(ms, rank))"))
    with_previous = aggregate_preceding(
        with_fixed_slices(merged),
        partition_cols,
        order_cols,
        opened_ms=first_page,
        last=last_action,
    )
    is_transition = expr(
        "IF(opened_ms IS NULL, paged, rank <> IF(last.ms >= opened_ms, last.rank, 0))"
    )
    with_end_time = aggregate_following(
        with_previous,
        partition_cols,
        order_cols,
        to_ms=min_measure(when(is_transition, col("ms"))),
    )
    state = when(
        is_transition, get(lit(list(ACTION_TO_STATE.values())), zeroifnull("rank"))
    )
    return with_end_time.select(*INCIDENT_EVENT_COLUMNS, state.alias("state"), "to_ms")


def get_state_periods(timeline: DataFrame) -> DataFrame:
    """Return each contiguous period an incident spent in one state; ``to_ms`` is null for the current state."""
    return timeline.filter("state IS NOT NULL").selectExpr(
        "record_id", "ms AS from_ms", "to_ms", "state"
    )


def compute_response_times(
    alerts: DataFrame, calls: DataFrame, actions: DataFrame, senders: DataFrame
) -> DataFrame:
    """Report time to acknowledge and time to resolve by service and incident open date.

    Acknowledgements after the first resolution are ignored.
    """
    open_times = (
        calls.filter(call_succeeded())
        .groupBy("record_id")
        .agg(expr("min(unix_millis(called_at)) AS opened_ms"))
    )
    open_times = checkpointed(open_times)
    first_responses = (
        join_dimension(
            actions, open_times, ["record_id"], salt_by="acted_at", how="inner"
        )
        .withColumn("wait_ms", unix_millis("acted_at") - col("opened_ms"))
        .filter("wait_ms >= 0 AND action IN ('acknowledge', 'resolve')")
        .groupBy("record_id")
        .agg(
            *(
                expr(f"min(IF(action = '{name}', wait_ms, NULL)) AS {name}")
                for name in ("acknowledge", "resolve")
            )
        )
        .selectExpr(
            "record_id",
            "IF(resolve < acknowledge, NULL, acknowledge) AS ack_ms",
            "resolve AS resolve_ms",
        )
    )
    sender = get_string_field(col("document"), "key").alias("sender")
    alert_senders = with_parsed_json(alerts, ALERT_STRING_FIELDS).select(
        "record_id", sender
    )
    incidents = checkpointed(
        with_service(alert_senders, senders, salt_by="record_id")
        .join(open_times, "record_id")
        .join(first_responses, "record_id", "left")
        .select("service", utc_date("opened_ms").alias("day"), "ack_ms", "resolve_ms")
    )
    group_cols = ["service", "day"]
    report = incidents.groupBy(*group_cols).agg(
        count("*").alias("incidents"),
        count("ack_ms").alias("acknowledged"),
        count("resolve_ms").alias("resolved"),
        avg("ack_ms").alias("mean_ack_ms"),
        avg("resolve_ms").alias("mean_resolve_ms"),
    )
    for duration_col in ("ack_ms", "resolve_ms"):
        report = report.join(
            exact_quantiles(
                incidents, group_cols, duration_col, **{f"p90_{duration_col}": 90}
            ),
            group_cols,
            "left",
        )
    metric_cols = ["mean_ack_ms", "p90_ack_ms", "mean_resolve_ms", "p90_resolve_ms"]
    return report.select(
        *group_cols, "incidents", "acknowledged", "resolved", *metric_cols
    )
