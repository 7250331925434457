"""Models trained on the events topic and, where applicable, evaluated on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lullwatch.analysis.senders import latest_arrival
from lullwatch.functions.clock import date_to_epoch_ms
from lullwatch.models import cadence, clocks, risk, thresholds, volume
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import Workspace, records_and_senders
from lullwatch.session import checkpointed
from lullwatch.sources.datasets import load

THRESHOLDS_TESTED_FROM_MS = date_to_epoch_ms(date(2025, 3, 10))
RISK_TESTED_FROM_MS = date_to_epoch_ms(date(2025, 3, 13))
FORECAST_FROM = date(2025, 3, 15)


def learned_thresholds(
    spark: SparkSession, data_dir: str, split_ms: int = THRESHOLDS_TESTED_FROM_MS
) -> DataFrame:
    """Fit each sender's threshold on its gaps before ``split_ms``, save it, and evaluate it on the remaining gaps."""
    records = load(spark, data_dir, "event_topic")
    model = _save_and_reload(
        thresholds.learn_thresholds(records, split_ms),
        Workspace(spark, "thresholds").path("thresholds"),
    )
    return thresholds.evaluate_thresholds(records, model, split_ms)


LEARNED_THRESHOLDS_SQL = f"""
WITH gaps AS (SELECT sender, gap, ms >= {THRESHOLDS_TESTED_FROM_MS} AS test FROM {sql.GAPS})
SELECT sender, train_gaps, count(*) FILTER (test) AS test_gaps, threshold_ms,
       count(*) FILTER (test AND gap > threshold_ms) AS test_alerts
FROM gaps JOIN (SELECT sender, count(*) AS train_gaps, {sql.quantile("gap", 95)} AS threshold_ms
                FROM gaps WHERE NOT test GROUP BY sender HAVING count(*) >= 20) USING (sender)
GROUP BY ALL"""


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's clock offset and drift."""
    return clocks.fit_clock_drift(load(spark, data_dir, "event_topic"))


CLOCK_DRIFT_FIT_SQL = f"""
SELECT sender, count(*) AS points, regr_slope(y, x) AS drift_ms_per_day, regr_intercept(y, x) AS offset_ms
FROM (SELECT sender, ms // 3600000 AS hour, (hour - max(hour) OVER (PARTITION BY sender)) / 24 AS x,
             max(send_ms - ms) AS y
      FROM {sql.NAMED} WHERE abs(send_ms - ms) <= 3600000 GROUP BY sender, hour)
GROUP BY sender HAVING count(*) >= 3"""


def cadence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders by heartbeat interval and regularity."""
    return cadence.cluster_cadences(load(spark, data_dir, "event_topic"))


CADENCES_SQL = f"""
WITH gaps AS {sql.GAPS}
SELECT sender, log10(1 + median) AS pace, avg((5 * abs(gap - median) <= median)::INT) AS regularity
FROM gaps JOIN (SELECT sender, {sql.quantile("gap", 50)} AS median FROM gaps GROUP BY sender) USING (sender)
GROUP BY sender, median HAVING count(*) >= 20"""


def silence_risk_model(
    spark: SparkSession, data_dir: str, split_ms: int = RISK_TESTED_FROM_MS
) -> DataFrame:
    """Train and save a model that predicts imminent silence, and score the test records whose label is known."""
    records, senders = records_and_senders(spark, data_dir)
    features = checkpointed(risk.build_risk_features(records, senders))
    model = _save_and_reload(
        risk.train_risk_model(features, split_ms),
        Workspace(spark, "risk").path("model"),
    )
    test_set = features.filter(
        (col("ms") >= split_ms) & (col("deadline_ms") <= latest_arrival(records))
    )
    return risk.score_risk(test_set, model).select(
        "record_id", "sender", "went_silent", "risk"
    )


BASELINE_RISK_SQL = f"""
WITH labelled AS (
    SELECT record_id, sender, ms, t, t = 30 AS is_default, type IS NOT DISTINCT FROM 'error' AS is_error,
           coalesce(lead(ms) OVER (PARTITION BY sender ORDER BY ms, record_id) - ms > t, TRUE) AS went_silent
    FROM {sql.NAMED})
SELECT record_id, sender, went_silent, coalesce(rate, 0) AS risk
FROM labelled LEFT JOIN (SELECT is_default, is_error, avg(went_silent::INT) AS rate FROM labelled
                         WHERE ms + t < {RISK_TESTED_FROM_MS} GROUP BY ALL) USING (is_default, is_error)
WHERE ms >= {RISK_TESTED_FROM_MS} AND ms + t <= {sql.NOW}"""


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return two days of forecast and actual hourly volume for each topic partition."""
    return volume.forecast_volume(load(spark, data_dir, "event_topic"), first_day)


BASELINE_FORECAST_SQL = f"""
WITH counts AS (SELECT partition_id, ms // 3600000 - {date_to_epoch_ms(FORECAST_FROM) // 3_600_000} AS hour, count(*) AS n
                FROM {sql.RECORDS} GROUP BY ALL),
grid AS (SELECT partition_id, unnest(range(48)) AS ahead FROM (SELECT DISTINCT partition_id FROM counts WHERE hour < 0))
SELECT partition_id, {date_to_epoch_ms(FORECAST_FROM)} + ahead * 3600000 AS hour_ms,
       coalesce(max(n) FILTER (hour = ahead), 0) AS actual,
       coalesce(sum(n) FILTER (hour < 0 AND (ahead - hour) % 24 = 0), 0) / (SELECT ceil(-min(hour) / 24) FROM counts)
       AS forecast
FROM grid JOIN counts USING (partition_id) GROUP BY partition_id, ahead"""


def _save_and_reload(model: DataFrame, path: str) -> DataFrame:
    model.write.parquet(path)
    return model.sparkSession.read.schema(model.schema).parquet(path)
