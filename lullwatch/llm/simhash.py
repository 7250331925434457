"""SimHash fingerprinting and near-duplicate detection (Manku, Jain and Das Sarma, 2007), without Python UDFs."""

import operator
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline_outer,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    when,
    xxhash64,
)

from lullwatch.llm.frames import text_or_empty
from lullwatch.session import checkpointed

FINGERPRINT_BITS = 64

_TERM_PATTERN = r"[^\s\p{Punct}]+"
_FULL_WEIGHT_BYTES = 8

# A text's total weight is bounded by its byte length, so one sum can pack the votes for two bits into 32-bit lanes.
_LANE_BITS = 32


def compute_fingerprints(
    docs: DataFrame,
    max_term_freq: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, fingerprint)`` with a 64-bit SimHash for each id. Only vote totals are shuffled, never terms.

    Text is lowercased and split into terms on ASCII whitespace and punctuation. Each term's hash votes for its set
    bits and against the others. Its weight is its frequency, capped at ``max_term_freq``, times its length, capped
    at eight bytes, so that short, frequent words common to all texts do not dominate.

    Null text and text without terms have the fingerprint 0. Rows with the same id, including null, are aggregated
    together, so duplicating a row has no effect. Other columns are ignored.
    """
    terms = sort_array(
        regexp_extract_all(lower(text_or_empty(text_col)), lit(_TERM_PATTERN), 0)
    )
    lagged_terms = concat(array_repeat(lit(""), max_term_freq), "terms")
    votes = (
        docs.select(col(id_col).alias("id"), terms.alias("terms"))
        .withColumn("earlier", lagged_terms)
        .select(
            "id", inline_outer(arrays_zip("terms", "earlier")).alias("term", "earlier")
        )
        .filter(~col("term").eqNullSafe(col("earlier")))
        .select(
            "id",
            xxhash64("term").alias("hash"),
            least(octet_length(text_or_empty("term")), lit(_FULL_WEIGHT_BYTES))
            .cast("long")
            .alias("weight"),
        )
    )
    bit_pair_mask = 1 << _LANE_BITS | 1
    lane_sums = (
        expr(
            f"sum((shiftright(hash, {bit}) & {bit_pair_mask}) * weight) AS votes_{bit}"
        )
        for bit in range(_LANE_BITS)
    )
    totals = votes.groupBy("id").agg(F.sum("weight").alias("total"), *lane_sums)
    majority_bits = (
        f"IF(2 * (shiftright(votes_{bit % _LANE_BITS}, {bit // _LANE_BITS * _LANE_BITS}) & {(1 << _LANE_BITS) - 1}) > total, "
        f"shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return totals.select(
        col("id").alias(id_col), expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def hamming_distance(left: str, right: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return bit_count(col(left).bitwiseXOR(col(right)))


def hamming_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits in two fingerprint columns: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: str) -> Column:
    """Format a fingerprint column as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, slice_size: int = 256
) -> DataFrame:
    """Return ``(low, high, distance)`` once per pair of distinct ``fingerprint`` values within ``radius`` bits.

    Such values differ in at most ``radius`` of the ``blocks``. Each combination of matching blocks has a table keyed
    by their bits, and a pair is emitted only by the first table that contains it. More blocks give longer keys for
    larger corpora. Fingerprints are deduplicated and nulls are dropped. Keys with more than ``slice_size`` values
    are salted to spread them across tasks.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}")
    masks = _build_table_masks(radius, blocks)
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    entries = distinct_fingerprints.select(
        "fingerprint", posexplode(array(*masks)).alias("table", "mask")
    )
    entries = entries.select(
        "fingerprint", "table", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )
    bucket_sizes = entries.groupBy("table", "key").count().filter("count > 1")
    bucket_sizes = checkpointed(
        bucket_sizes.select(
            "table", "key", ceil(col("count") / slice_size).alias("slices")
        )
    )
    candidates = checkpointed(entries.join(bucket_sizes, ["table", "key"]))

    salt = pmod(xxhash64("fingerprint"), "slices")
    all_salts = expr("explode(sequence(0, slices - 1))")
    salted = candidates.select(
        "table", "key", salt.alias("slice"), col("fingerprint").alias("low")
    )
    replicated = candidates.select(
        "table", "key", all_salts.alias("slice"), col("fingerprint").alias("high")
    )
    differing_bits = col("low").bitwiseXOR(col("high"))
    first_table = coalesce(
        *(
            when(differing_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
    )
    return (
        salted.join(replicated, ["table", "key", "slice"])
        .filter(
            (col("low") < col("high"))
            & (hamming_distance("low", "high") <= radius)
            & (col("table") == first_table)
        )
        .select("low", "high", hamming_distance("low", "high").alias("distance"))
    )


def with_near_duplicate_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``(id, fingerprint, n_close, least_close_id)`` for the output of ``compute_fingerprints``.

    ``n_close`` counts the other documents within ``radius`` bits, including exact duplicates, without expanding them
    into pairs. ``least_close_id`` is the minimum id among those documents and the document itself.
    """
    fingerprints = checkpointed(
        fingerprints.select(col(id_col).alias("id"), "fingerprint")
    )
    groups = checkpointed(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("size"), F.min("id").alias("least")
        )
    )
    symmetric_pairs = find_near_duplicate_pairs(groups, radius, blocks).selectExpr(
        "stack(2, low, high, high, low) AS (own, fingerprint)"
    )
    neighbours = symmetric_pairs.join(groups, "fingerprint").select(
        col("own").alias("fingerprint"), "size", "least"
    )
    totals = groups.union(neighbours).groupBy("fingerprint")
    totals = checkpointed(
        totals.agg(
            (F.sum("size") - 1).alias("n_close"), F.min("least").alias("least_close_id")
        )
    )
    with_counts = fingerprints.join(totals, "fingerprint", "left")
    return with_counts.select(
        col("id").alias(id_col), "fingerprint", "n_close", "least_close_id"
    )


def _build_table_masks(radius: int, blocks: int) -> list[Column]:
    """Return a mask of the leading bits of each table's permutation. A join key only needs them masked, not permuted."""
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = (
        reduce(operator.or_, combination)
        for combination in combinations(block_masks, blocks - radius)
    )
    return [
        lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")
        for mask in masks
    ]
