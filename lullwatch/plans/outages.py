"""Outage and availability queries for senders and services."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis import outages
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import records_and_senders

_DOWNTIME = f"(SELECT *, lead(first_ms) OVER (PARTITION BY sender ORDER BY first_ms) AS up_ms FROM {sql.SENDER_RUNS})"


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's outages with their duration and number of missed heartbeats."""
    return outages.outage_intervals(*records_and_senders(spark, data_dir))


OUTAGE_INTERVALS_SQL = f"""
SELECT sender, deadline AS down_ms, up_ms, end_ms - deadline AS duration_ms,
       CASE WHEN interval_ms > 0 THEN (end_ms - last_ms - 1) // interval_ms END AS missed_beats
FROM (SELECT *, coalesce(up_ms, {sql.NOW}) AS end_ms FROM {_DOWNTIME}) LEFT JOIN senders USING (sender)
WHERE end_ms > deadline"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's uptime per day."""
    return outages.daily_availability(*records_and_senders(spark, data_dir))


DAILY_AVAILABILITY_SQL = f"""
WITH runs AS {sql.SENDER_RUNS},
days AS (SELECT sender, min(first_ms) AS since,
                unnest(generate_series(min(first_ms) // 86400000, {sql.NOW} // 86400000)) * 86400000 AS day_ms
         FROM runs GROUP BY sender),
observed AS (SELECT sender, greatest(since, day_ms) AS lo, least({sql.NOW}, day_ms + 86400000) AS hi FROM days)
SELECT o.sender, {sql.day("lo")} AS day, hi - lo AS observed_ms,
       coalesce(sum(least(deadline, hi) - greatest(first_ms, lo)) FILTER (n > 0), 0)::BIGINT AS up_ms,
       up_ms / observed_ms AS availability
FROM observed o LEFT JOIN runs r ON r.sender = o.sender AND first_ms < hi AND deadline > lo
WHERE lo < hi GROUP BY o.sender, lo, hi"""


def service_recovery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's outage count, time to recovery (MTTR) and time between failures (MTBF)."""
    return outages.service_recovery_stats(*records_and_senders(spark, data_dir))


SERVICE_RECOVERY_STATS_SQL = f"""
SELECT service, count(*) AS outages, count(DISTINCT sender) AS failing_senders,
       avg(up_ms - deadline) AS mean_recovery_ms, {sql.quantile("up_ms - deadline", 50)} AS median_recovery_ms,
       max(up_ms - deadline) AS max_recovery_ms, avg(deadline - first_ms) AS mean_uptime_ms
FROM {_DOWNTIME} WHERE up_ms IS NOT NULL AND service IS NOT NULL GROUP BY service"""


def service_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full service outages: intervals in which all instances of a service were silent."""
    return outages.service_blackouts(*records_and_senders(spark, data_dir))


SERVICE_BLACKOUTS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(ms > max(ms + t) OVER (PARTITION BY service ORDER BY ms
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS starts
    FROM {sql.NAMED} WHERE service IS NOT NULL),
spans AS (
    SELECT service, max(ms + t) AS down_ms, count(DISTINCT sender) AS senders_before,
           lead(min(ms)) OVER (PARTITION BY service ORDER BY span) AS up_ms
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY service ORDER BY ms) AS span FROM marked)
    GROUP BY service, span)
SELECT service, down_ms, up_ms, coalesce(up_ms, {sql.NOW}) - down_ms AS duration_ms, senders_before
FROM spans WHERE down_ms < {sql.NOW}"""


def peak_silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently silent senders in each hour."""
    return outages.peak_silent_senders(*records_and_senders(spark, data_dir))


PEAK_SILENT_SENDERS_SQL = f"""
WITH changes AS (
    SELECT deadline AS ms, 1 AS change FROM {_DOWNTIME}
    UNION ALL SELECT up_ms, -1 FROM {_DOWNTIME}
    UNION ALL SELECT unnest(generate_series(min(ms) // 3600000, max(ms) // 3600000)) * 3600000, 0 FROM {sql.RECORDS}),
levels AS (SELECT ms, sum(change) OVER (ORDER BY ms)::BIGINT AS down FROM changes WHERE ms <= {sql.NOW})
SELECT ms // 3600000 * 3600000 AS hour_ms, first(down ORDER BY ms) AS down_at_start, max(down) AS peak_down,
       first(ms ORDER BY down DESC, ms) AS peak_at_ms
FROM levels GROUP BY hour_ms"""
