"""Test the corpus pipeline with injected cases for each stage. The low-quality texts are synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import when, xxhash64

import corpus_pipeline
from lullwatch.llm.datasets import load
from tests.builders import arrow_table
from tests.compare import collect_sorted
from tests.llm.corpus import with_conflicting_columns, replace_random_words, random_text

PASSAGE = random_text(60, "passage")
ITEM = random_text(25, "item")
CLEAN = {n: random_text(40 + 3 * n, n) for n in range(60)} | {
    60: None,
    61: "",
    62: random_text(30_000, 62),
}
JUNK = {100 + n: random_text(40 + 6 * n, -n).replace(" ", " $$$ ") for n in range(30)}
PLANTED = {
    200: CLEAN[50],
    201: replace_random_words(CLEAN[51], 1, 0),
    202: f"{random_text(90, 202)} {PASSAGE}",
    203: f"{PASSAGE} {random_text(90, 203)}",
    204: PASSAGE,
    205: f"{random_text(90, 205)} {ITEM} {random_text(9, 0)}",
}


def write_corpus(output_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": arrow_table(
            "doc_id long, text string, lang string, n_chars long",
            [
                (doc_id, text, None, len(text) if text else None)
                for doc_id, text in rows
            ],
        ),
        "labels": arrow_table(
            "doc_id long, quality int",
            [*((n, 1) for n in CLEAN), *((n, 0) for n in JUNK)],
        ),
        "benchmark": arrow_table("item_id long, text string", [(0, ITEM)]),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = CLEAN | JUNK | PLANTED
    data_dir = write_corpus(
        tmp_path, [*texts.items(), (7, CLEAN[7]), (None, random_text(50, "no id"))]
    )
    docs = with_conflicting_columns(load(spark, data_dir, "documents"))
    input_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, {200, 201}, {204}, {205}]
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in docs.collect()} == texts.keys(), name

    texts[203] = random_text(90, 203)
    expected = [
        (doc_id, text, len(text) if text else None, "extra")
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted(docs.select("doc_id", "text", "n_chars", "n_removed"))
        == expected
    )
    tokens = corpus_pipeline.tokenise(spark, docs, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert collect_sorted(tokens) == [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize("size", [0, 9])
def test_runs_end_to_end(spark, tmp_path, size):
    tokens = corpus_pipeline.run(
        spark, write_corpus(tmp_path, list(CLEAN.items())[:size])
    )
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert tokens.filter("n_tokens = size(token_ids) AND n_tokens > 0").count() == size


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, fitted_rows
):
    data_dir = write_corpus(
        tmp_path, [(0, ITEM), *((n, random_text(1_000, n)) for n in range(1, 500))]
    )
    clean_docs = corpus_pipeline.drop_benchmark_leaks(
        spark, load(spark, data_dir, "documents"), data_dir
    )
    assert sorted(row.doc_id for row in clean_docs.select("doc_id").collect()) == list(
        range(1, 500)
    )
    assert fitted_rows == [501]


def test_quality_filter_trains_on_all_labelled_documents(spark, tmp_path):
    is_high_quality = xxhash64("doc_id") < 0.95 * 2**63
    labels = (
        spark.range(72_000)
        .toDF("doc_id")
        .withColumn("quality", is_high_quality.cast("int"))
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = labels.withColumn(
        "text", when(is_high_quality, "plain words").otherwise("$$$ $$$")
    )
    filtered_docs = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert collect_sorted(filtered_docs.groupBy("quality").count()) == [
        (1, labels.filter(is_high_quality).count())
    ]
