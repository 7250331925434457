"""Compare corpus queries with their reference SQL, and check the query plans of DataFrame-only operators."""

import os
import re

import pytest

from lullwatch.llm import chat, queries, simhash
from lullwatch.llm.datasets import load
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["near_duplicates", "url_verdicts", "repeated_passages", "backoff_scores"]
)
def test_query_matches_reference_sql(spark, name):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    query = getattr(queries, name)
    reference_sql = getattr(queries, f"{name.upper()}_SQL")
    assert assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)


def test_decoded_tokens_match_source_text_digests(spark, corpus_dir):
    decoded = queries.token_round_trip(spark, corpus_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert assert_matches_sql(decoded, queries.TEXT_DIGESTS_SQL, corpus_dir)


def test_extracted_main_texts_match_declared_articles(spark, corpus_dir):
    texts = queries.main_texts(spark, corpus_dir)
    assert assert_matches_sql(
        texts.drop("n_template_blocks"), queries.DECLARED_ARTICLES_SQL, corpus_dir
    )
    assert not texts.where("n_template_blocks > 0").isEmpty()


def test_every_document_has_a_contamination_flag(spark, corpus_dir):
    rows = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert len(rows) == load(spark, corpus_dir, "documents").count()
    assert {(row.contaminated, row.n_items > 0, row.overlap > 0) for row in rows} == {
        (True,) * 3,
        (False,) * 3,
    }


def test_url_fingerprint_and_chat_plans_have_no_python_udfs(spark, corpus_dir, capsys):
    queries.url_verdicts(spark, corpus_dir).explain("formatted")
    simhash.compute_fingerprints(load(spark, corpus_dir, "documents")).explain(
        "formatted"
    )
    chat.parse_conversations(
        chat.format_conversations(load(spark, corpus_dir, "conversations"))
    ).explain("formatted")
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|html", capsys.readouterr().out
    )
