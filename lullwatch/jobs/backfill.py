"""Daily batch silence detection that carries open runs across day boundaries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from lullwatch.analysis.silences import (
    RUN_SCHEMA,
    SilenceRule,
    detect_runs,
    merge_overlapping_runs,
)
from lullwatch.functions.alerts import format_alert_text
from lullwatch.functions.clock import (
    DAY_MS,
    arrival_ms,
    arrived_between,
    date_to_epoch_ms,
    utc_date,
)
from lullwatch.sources.files import StagingFolder
from lullwatch.sources.tables import Table


def silences_table(spark: SparkSession, path: str) -> Table:
    """Return the daily table of alerted runs and open runs (null ``alert``), combined so both update atomically."""
    return Table(
        spark,
        path,
        f"{RUN_SCHEMA}, alert string, processed date",
        col("processed").cast("string"),
    )


def detect_day(
    records: DataFrame, rule: SilenceRule, silences: Table, day: date
) -> None:
    """Detect silences for one UTC day from its records and the previous day's open runs, overwriting its partition."""
    detect_days(records, rule, silences, day, day)


def detect_days(
    records: DataFrame,
    rule: SilenceRule,
    silences: Table,
    start_date: date,
    end_date: date,
) -> None:
    """Detect silences for each day in an inclusive date range. After correcting a day, reprocess all later days.

    Runs within a day depend only on that day's records, so they are computed for all days in parallel, in one
    pass over the records. Only carrying open runs across day boundaries is sequential.
    """
    arrivals = records.filter(arrived_between(start_date, end_date)).select(
        rule.key_column(), arrival_ms().alias("ms")
    )
    runs = detect_runs(arrivals.withColumn("day", utc_date("ms")), rule)
    with StagingFolder(silences.spark, "days") as staging:
        staging.write(runs, "", ["day"])
        staged_runs = silences.spark.read.schema(runs.schema).parquet(staging.path)
        for day in (
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ):
            _finalize_day(
                staged_runs.filter(col("day") == str(day)).drop("day"), silences, day
            )


def _finalize_day(runs: DataFrame, silences: Table, day: date) -> None:
    previous_day = str(day - timedelta(days=1))
    day_start_ms = date_to_epoch_ms(day)
    if (
        max(
            (
                partition
                for partition in silences.partitions()
                if partition <= previous_day
            ),
            default=previous_day,
        )
        != previous_day
    ):
        raise ValueError(
            f"detect {previous_day} first, or the runs left open before it would be lost"
        )
    open_runs = (
        silences.read([previous_day]).filter("alert IS NULL").select(*runs.columns)
    )
    may_overlap = expr(f"first_ms - {day_start_ms} < deadline_ms - last_ms")
    merged_runs = merge_overlapping_runs(
        open_runs.union(runs.filter(may_overlap))
    ).unionByName(runs.filter(~may_overlap))
    alert = when(
        col("deadline_ms") < day_start_ms + DAY_MS, format_alert_text("records")
    )
    silences.overwrite(
        merged_runs.withColumns({"alert": alert, "processed": lit(str(day))}),
        [str(day)],
    )


def read_daily_alerts(silences: Table) -> DataFrame:
    """Read the triggered alerts, each with its ``day``."""
    triggered_alerts = silences.read().filter("alert IS NOT NULL")
    return triggered_alerts.selectExpr(
        "key", "alert", "deadline_ms AS timestamp", "processed AS day"
    )
