"""Predefined queries that apply corpus operators to the full tables in a data directory, some with reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
)

from lullwatch.llm import backoff, byte_bpe
from lullwatch.llm.datasets import load
from lullwatch.llm.decontamination import find_leaks
from lullwatch.llm.frames import WORD_PATTERN, text_or_empty
from lullwatch.llm.lsh_forest import LSHForestConfig, group_near_duplicates
from lullwatch.llm.quality import classify_quality
from lullwatch.llm.repeated_spans import remove_repeated_spans
from lullwatch.llm.site_templates import extract_main_text
from lullwatch.llm.url_rules import apply_url_rules

# Default URL rules as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_RULE_ROWS = f"(VALUES {', '.join(map(repr, URL_RULES))}) AS rules(verdict, host, path)"
_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams and a Jaccard similarity threshold of 0.8."""
    return group_near_duplicates(
        load(spark, data_dir, "documents"), LSHForestConfig(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE.format("text")}, '{WORD_PATTERN}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w), 2)), lambda i: concat_ws(' ', w[i], w[i + 1]))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT source, target FROM common c JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reach JOIN links ON other = source)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the default rules allow or block each page's URL."""
    return apply_url_rules(
        load(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {_RULE_ROWS}")
    )


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id, {_LOWER_CASE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN {_RULE_ROWS}
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load()
    tokens = byte_bpe.encode(
        load(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return byte_bpe.decode(tokens, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


TEXT_DIGESTS_SQL = (
    "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest-overlap item."""
    docs = load(spark, data_dir, "documents")
    leaks_by_doc = find_leaks(docs, load(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    leak_summary = leaks_by_doc.agg(
        count("*").alias("n_items"), F.max(struct("overlap", "item_id")).alias("worst")
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            col("worst").isNotNull().alias("contaminated"),
            "n_items",
            "worst.overlap",
            "worst.item_id",
        )
        .fillna(0, ["n_items", "overlap"])
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "words", regexp_extract_all(text_or_empty("text"), lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH lists AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM lists),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words),
repeats AS (SELECT *, place + 50 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM lists LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of site template blocks removed."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


# Reference SQL for main_texts, valid for pages whose article element contains only a heading and paragraphs.
DECLARED_ARTICLES_SQL = r"""
WITH blocks AS (
    SELECT page_id, url, list_transform(
        regexp_split_to_array(regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1), '</?(p|h1)>'),
        lambda block: trim(regexp_replace(regexp_replace(block, '<[^>]*>', '', 'g'), '\s+', ' ', 'g'))) AS texts
    FROM pages)
SELECT page_id, url,
       array_to_string(list_filter(texts, lambda block: block <> ''), chr(10) || chr(10))
           .replace('&quot;', '"').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS text,
       length(text) AS n_chars
FROM blocks
"""


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a trigram model trained on all other documents."""
    return backoff.score_leave_one_out(load(spark, data_dir, "documents"))


BACKOFF_SCORES_SQL = f"""
WITH lists AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE.format("text")}, '{WORD_PATTERN}') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS c, unnest(range(len(w))) AS place FROM lists),
grams AS (
    SELECT *, lag(c, 2) OVER w AS a, lag(c) OVER w AS b FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
counts AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
           count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY doc_id, c) AS n1,
           count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
           count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM grams),
tokens AS (
    SELECT doc_id, n1, least(place + 1, 3) - CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 1 END AS backoffs,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER w WHEN n2 > 0 THEN n2 / lag(n1) OVER w
                WHEN n1 > 0 THEN n1 / n0 ELSE 1 / (n0 + 1) END AS ratio
    FROM counts WINDOW w AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(n1) AS n_tokens, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (n1 = 0) AS n_unknown, coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_tokens, 0)) AS perplexity
FROM lists LEFT JOIN tokens USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, with a quarter of the labels held out from training."""
    return classify_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
