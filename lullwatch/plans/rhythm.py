"""Heartbeat interval statistics and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis import rhythm
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import records_and_senders


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the candidate thresholds, counting the alerts each would have raised per service."""
    return rhythm.threshold_sweep(*records_and_senders(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH trials AS (SELECT sender, service, ms, unnest({list(rhythm.CANDIDATE_THRESHOLDS_MS)})::BIGINT AS t
                FROM {sql.NAMED} WHERE service IS NOT NULL)
SELECT service, t AS threshold_ms, sum(runs)::BIGINT AS alerts, count(*) FILTER (runs > 1) AS interrupted_senders,
       max(longest) AS longest_run
FROM (SELECT service, sender, t, count(*) AS runs, max(n) AS longest
      FROM {sql.runs("trials", "service, sender, t")} GROUP BY ALL)
GROUP BY ALL"""


def threshold_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the lowest threshold per sender that meets a budget of one alert per active day."""
    return rhythm.threshold_for_budget(*records_and_senders(spark, data_dir))


THRESHOLD_FOR_BUDGET_SQL = f"""
SELECT sender, budget, current_ms, 1 + len([g FOR g IN gaps IF g > current_ms]) AS current_alerts,
       greatest(gaps[budget], 30) AS proposed_ms, 1 + len([g FOR g IN gaps IF g > proposed_ms]) AS proposed_alerts
FROM (SELECT sender, count(DISTINCT ms // 86400000) AS budget, max(t) AS current_ms,
             list(gap ORDER BY gap DESC NULLS LAST) AS gaps
      FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY sender ORDER BY ms) AS gap FROM {sql.NAMED})
      GROUP BY sender)"""


def heartbeat_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's observed heartbeat intervals with its configured interval."""
    return rhythm.heartbeat_jitter(*records_and_senders(spark, data_dir))


HEARTBEAT_JITTER_SQL = f"""
WITH gaps AS {sql.GAPS}
SELECT sender, count(*) AS gaps, avg(gap) AS mean_ms, p50_ms, {sql.quantile("gap", 99)} AS p99_ms, max(gap) AS max_ms,
       {sql.quantile("abs(gap - p50_ms)", 50)} AS jitter_ms,
       CASE WHEN interval_ms > 0 THEN count(*) FILTER (3 * abs(gap - interval_ms) <= interval_ms) END AS on_beat
FROM gaps JOIN (SELECT sender, {sql.quantile("gap", 50)} AS p50_ms FROM gaps GROUP BY sender) USING (sender)
GROUP BY sender, p50_ms, interval_ms"""


def gap_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each service's heartbeat gaps."""
    return rhythm.approximate_gap_quantiles(*records_and_senders(spark, data_dir))
