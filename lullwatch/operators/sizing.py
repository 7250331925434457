"""Join strategy selection based on input size and skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

_SALT_BUCKETS = 64
_HOT_KEY_FRACTION = 1 / 256
_SKETCH_COUNTERS = 1 << 14


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a file scan, it is based on the file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measured_bytes(df: DataFrame) -> int:
    """Return the size of ``df`` serialized as JSON. This triggers a full scan."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_by: str | None,
    how: str = "left",
    size_bytes: int | None = None,
) -> DataFrame:
    """Join batch or streaming ``facts`` to a dimension with few rows per key.

    The dimension is broadcast if its estimated or, failing that, its measured size is within the session's
    broadcast threshold. Otherwise, hot keys are salted with a hash of the column ``salt_by``, and only their
    dimension rows are replicated. Facts that are already aggregated by key do not need ``salt_by``.

    The estimate ignores rows added by an explode, so pass ``size_bytes`` for an exploded dimension.
    """
    broadcast_threshold = (
        dimension.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if broadcast_threshold >= 0:
        if (
            size_bytes is None
            and (size_bytes := estimated_bytes(dimension)) > broadcast_threshold
        ):
            size_bytes = measured_bytes(dimension)
        if size_bytes <= broadcast_threshold:
            return facts.join(broadcast(dimension), [*join_keys], how)
    if salt_by is None:
        return facts.join(dimension, [*join_keys], how)
    num_salts = when(_is_hot_key(facts, join_keys), _SALT_BUCKETS).otherwise(1)
    salted = facts.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    # Force a sort-merge join: the optimizer's estimate ignores the replication, so it might choose a broadcast.
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _is_hot_key(facts: DataFrame, join_keys: Sequence[str]) -> Column:
    """Flag potentially hot keys using a fixed-size sketch. On a stream, flag all keys, since any may become hot."""
    if facts.isStreaming:
        return lit(True)
    bucket = pmod(
        xxhash64(*(col(name).cast("string") for name in join_keys)), _SKETCH_COUNTERS
    )
    counts = dict(facts.groupBy(bucket).count().collect())
    hot_threshold = _HOT_KEY_FRACTION * sum(counts.values())
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > hot_threshold]
    )
