"""Allow or block URLs by host suffix and path prefix rules, using only built-in DataFrame functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from lullwatch.llm.frames import text_or_empty
from lullwatch.operators.sizing import join_dimension

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Match each page against ``rules`` of ``(host, path, verdict)`` and return ``(id, host, path, rule, verdict)``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, then the longer host, then
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is exploded into the host suffixes and path prefixes that a rule could match. These are joined to the
    rules on the first ``prefix_bytes`` of their SHA-256, and matches are verified against the full digest.

    Results are deduplicated by id, host and path, with a null id treated as a regular value. A null rule path is
    treated as empty. Rules without a host or a known verdict are ignored, as are other columns.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.select(
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    rule_name = concat("host", "path")
    hashed_rules = rules.select(
        _hash_host_and_path("host", "path").alias("rule_digest"),
        struct(
            F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
        ).alias("precedence"),
    ).withColumn("hash_prefix", substring("rule_digest", 1, prefix_bytes))

    url = text_or_empty(url_col)
    urls = pages.select(
        col(id_col).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    lookup_keys = _build_lookup_keys(urls, rules).withColumn(
        "hash_prefix", substring("digest", 1, prefix_bytes)
    )
    candidates = join_dimension(
        lookup_keys, hashed_rules, ["hash_prefix"], salt_by="id"
    )
    verified_match = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = candidates.groupBy("id", "host", "path").agg(
        F.max(verified_match).alias("winner")
    )
    verdict = coalesce("winner.verdict", lit(default))
    return best_matches.select(
        col("id").alias(id_col), "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _build_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row with a ``digest`` per host suffix and path prefix pair, and at least one row per URL.

    Only label counts and prefix lengths used by some rule are generated, so very long URLs cost no more than others.
    """
    host, path = col("host"), col("path")
    num_labels = size(split(host, r"\."))
    is_directory = path.endswith("/")
    rule_sizes = rules.agg(
        collect_set(num_labels),
        collect_set(when(is_directory, F.length(path))),
        collect_set(when(~is_directory, F.length(path))),
    ).first()
    label_counts, directory_lengths, other_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    prefix_lengths = array_union(
        F.filter(directory_lengths, lambda length: substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    return (
        urls.withColumn(
            "labels",
            explode_outer(F.filter(label_counts, lambda count: count <= num_labels)),
        )
        .withColumn("length", explode_outer(prefix_lengths))
        .withColumns(
            {
                "suffix": expr("substring_index(host, '.', -labels)"),
                "prefix": left(path, "length"),
            }
        )
        .select(
            "id",
            "host",
            "path",
            _hash_host_and_path("suffix", "prefix").alias("digest"),
        )
    )


def _hash_host_and_path(host: str, path: str) -> Column:
    # '#' is a safe delimiter because it cannot appear in a host.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
