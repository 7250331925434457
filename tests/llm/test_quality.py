"""Evaluate the rule ensemble on held-out documents and unit test its components. Low-quality texts are synthetic."""

import math
import zlib

import pytest
from pyspark.sql.functions import col, expr, lit

from lullwatch.llm.datasets import load
from lullwatch.llm.quality import (
    FEATURE_COLUMNS,
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    classify_quality,
    extract_text_features,
    parse_tree_paths,
)
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.corpus import with_conflicting_columns, make_documents, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_without_label_leakage(spark, corpus_dir):
    labels = dict(
        load(spark, corpus_dir, "labels").select("doc_id", "quality").collect()
    )
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    docs = load(spark, corpus_dir, "documents")
    scored_rows = classify_quality(
        docs, make_df(spark, LABEL_SCHEMA, corrupted_labels)
    ).collect()
    assert {
        row.doc_id for row in scored_rows if row.held_out
    } & labels.keys() == held_out
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.doc_id in held_out and labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_lasso_selects_few_rules_and_tolerates_invalid_labels(spark):
    rows = [
        (
            n,
            (
                random_text(50 + n, n)
                if n % 3
                else random_text(50 + n, n).replace(" ", " $$$ ")
            ),
        )
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(100)] * 2 + [
        (None, 1),
        (100, None),
        (101, 7),
        (999, 1),
    ]
    features = extract_text_features(
        make_documents(spark, [*rows, rows[0], (None, None)])
    )
    model = fit_rule_ensemble(
        features,
        with_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels)),
        max_rows=90,
    )
    assert 0 < len(model.weights) <= 32
    scores = features.dropna().select("doc_id", model.probability())
    assert all(
        score > 0.7 if doc_id % 3 else score < 0.3 for doc_id, score in scores.collect()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (1, 1), (3, None)], 0.75), ([(0, 1), (1, 0)], 0.5)],
)
def test_falls_back_to_prior_without_separable_classes(spark, labels, score):
    docs = make_documents(
        spark, [(0, None), (1, ""), (1, ""), (None, "x"), (3, random_text(100_000, 3))]
    )
    predictions = classify_quality(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert [row.score for row in predictions.collect()] == pytest.approx([score] * 5)


def test_prior_uses_all_labels(spark):
    df = (
        spark.range(60_000)
        .toDF("doc_id")
        .withColumns(dict.fromkeys([*FEATURE_COLUMNS, "quality"], lit(1.0)))
    )
    assert fit_rule_ensemble(df, df) == RuleEnsemble(math.log(60_001))


def test_split_threshold_is_midpoint_between_classes_on_large_input(spark):
    value = expr(
        "CASE WHEN id < 2 THEN 6 + id WHEN id % 2 = 0 THEN (id - 2) / 1e5 ELSE 8 + id / 1e5 END"
    )
    features = spark.range(49_000).select(
        col("id").alias("doc_id"), *(value.alias(name) for name in FEATURE_COLUMNS)
    )
    model = fit_rule_ensemble(
        features, features.withColumn("quality", 1 - col("doc_id") % 2)
    )
    assert 6.5 in {condition.threshold for rule in model.weights for condition in rule}


def test_empty_input(spark):
    assert (
        collect_sorted(
            classify_quality(
                make_documents(spark, []), make_df(spark, LABEL_SCHEMA, [(1, 1)])
            )
        )
        == []
    )


def test_extracts_text_features(spark):
    null_row, text_row = collect_sorted(
        extract_text_features(make_documents(spark, [(1, None), (2, "Éa Éa | 7.\nb")]))
    )
    assert null_row == (1, *[0.0] * len(FEATURE_COLUMNS))
    assert text_row[1:] == pytest.approx(
        [math.log(6), 12 / 5, 5 / 2, 4 / 5, 1 / 5, 2 / 5, 2 / 12, 1 / 12, 1 / 12, 1 / 5]
    )


def test_parses_each_tree_path_into_a_rule():
    debug_string = """  If (feature 0 <= 2.5)
   Predict: 0.0
  Else (feature 0 > 2.5)
   If (feature 7 <= 1.0E-4)
    Predict: 1.0
   Else (feature 7 > 1.0E-4)
    Predict: 0.0
"""
    length_condition = Condition("log_words", True, 2.5)
    digit_rules = [
        (Condition("digits", above, 1e-4), length_condition) for above in (False, True)
    ]
    assert parse_tree_paths(debug_string) == [
        (Condition("log_words", False, 2.5),),
        (length_condition,),
        *digit_rules,
    ]


def test_rules_compile_into_a_logistic_expression(spark):
    model = RuleEnsemble(
        -1.0, {(Condition("digits", True, 1e-5), Condition("digits", False, 1.0)): 3.0}
    )
    scores = (
        spark.range(3)
        .select(col("id").cast("double").alias("digits"))
        .select("digits", model.probability())
    )
    assert [score for _, score in collect_sorted(scores)] == pytest.approx(
        [1 / (1 + math.exp(neg_logit)) for neg_logit in (1, -2, 1)]
    )
