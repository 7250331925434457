"""Corpus preprocessing: quality filtering, near-duplicate and substring removal, decontamination and tokenisation.

Every stage takes a SparkSession, the previous stage's output and the data directory. All stages but the last preserve
the input columns. Rows with a null ``doc_id`` cannot be tracked, so the first two stages drop them. Null text is
treated as empty, other nulls and extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, when

from lullwatch.llm import byte_bpe
from lullwatch.llm.datasets import load
from lullwatch.llm.decontamination import find_leaks
from lullwatch.llm.frames import unpack_rows, pack_row
from lullwatch.llm.lsh_forest import group_near_duplicates
from lullwatch.llm.quality import classify_quality
from lullwatch.llm.repeated_spans import remove_repeated_spans
from lullwatch.session import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a rule ensemble trained on ``labels``. Rows sharing an id are kept only if all pass."""
    predictions = classify_quality(docs, load(spark, sf_dir, "labels"))
    quality_by_doc = predictions.groupBy("doc_id").agg(F.min("predicted").alias("good"))
    return docs.join(quality_by_doc.filter("good = 1"), "doc_id", "left_semi").select(
        *docs.columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles, and drop duplicate rows."""
    canonical_docs = group_near_duplicates(docs).filter("kept")
    return (
        docs.join(canonical_docs, "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "text"])
        .select(*docs.columns)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and drop documents that become empty."""
    deduped = remove_repeated_spans(
        docs.select("doc_id", "text", struct(*docs.drop("text").columns).alias("row"))
    )
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduped.filter("n_removed = 0 OR text <> ''"), updated_cols
    ).select(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` dataset, along with any rows sharing their id."""
    leaked_ids = (
        find_leaks(docs, load(spark, sf_dir, "benchmark"))
        .select(col("doc_id").alias("leaked"))
        .distinct()
    )
    packed = docs.select(pack_row())
    return unpack_rows(
        packed.join(
            leaked_ids, col("row.doc_id").eqNullSafe(col("leaked")), "left_anti"
        ),
        {},
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, decoded_sha256)``; a lossless round trip preserves the text's hash."""
    vocabulary = byte_bpe.Vocabulary.load()
    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
