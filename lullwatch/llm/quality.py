"""An interpretable text quality classifier (Friedman and Popescu, "Predictive learning via rule ensembles").

Shallow trees are trained on text features, each path from a root becomes a conjunctive rule, and lasso logistic
regression shrinks most rule weights to zero. The remaining rules compile into a single column expression.
"""

import math
import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    crc32,
    exp,
    expr,
    floor,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rint,
    size,
    when,
    xxhash64,
)

from lullwatch.llm.frames import WORD_PATTERN, text_or_empty
from lullwatch.session import checkpointed

FEATURE_COLUMNS = (
    "log_words",
    "word_length",
    "line_length",
    "distinct_words",
    "stutters",
    "lone_characters",
    "capitals",
    "digits",
    "symbols",
    "full_stops",
)

_ROWS_PER_TASK = 10_000
_MIN_BINS = 128
_FRACTION_BITS = 8
_TREE_SPLIT_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A predicate comparing a feature with a threshold: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return the probability of good quality as an expression over the ``extract_text_features`` columns."""
        terms = (
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' AND '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def classify_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.7
) -> DataFrame:
    """Fit a rule ensemble and return ``(doc_id, held_out, score, predicted)`` for each row of ``docs``.

    Labels for a quarter of the ids, selected by CRC-32, are held out for evaluation. Scores depend only on the text,
    and null text is scored as an empty string. ``held_out`` is null for a null id.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    features = checkpointed(extract_text_features(docs))
    model = fit_rule_ensemble(features, labels.filter(~is_held_out))
    scores = features.select(
        "doc_id", is_held_out.alias("held_out"), model.probability().alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= min_score).cast("int"))


def extract_text_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the ``FEATURE_COLUMNS`` computed from its full text.

    Null and duplicate ids are preserved. All features are 0 for null or empty text. Other columns are ignored.
    No shuffle is required, so streaming DataFrames are also supported.
    """
    text, words = col("text"), col("words")
    n_chars = greatest(length(text), lit(1))
    n_words = greatest(size(words), lit(1))

    def compute_char_ratio(pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / n_chars

    def count_occurrences(character: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(character)))

    feature_exprs = {
        "log_words": log1p(size(words)),
        "word_length": length(text) / n_words,
        "line_length": size(words) / (count_occurrences("\n") + 1),
        "distinct_words": size(array_distinct(words)) / n_words,
        "stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        )
        / n_words,
        "lone_characters": size(F.filter(words, lambda word: length(word) == 1))
        / n_words,
        "capitals": compute_char_ratio(r"\p{Lu}"),
        "digits": compute_char_ratio("[0-9]"),
        "symbols": compute_char_ratio(r"[^\p{L}\s.,\p{N}\p{M}]"),
        "full_stops": count_occurrences(".") / n_words,
    }
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    tokenized = texts.withColumn(
        "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    return tokenized.select(
        col("id").alias(id_col),
        *(feature_exprs[name].alias(name) for name in FEATURE_COLUMNS),
    )


def fit_rule_ensemble(
    features: DataFrame,
    labels: DataFrame,
    n_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 0.003,
    max_rows: int | None = None,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Learn thresholds, rules and weights from all labelled documents.

    Labels other than 0 and 1, null ids and duplicate rows are ignored. If either class is missing, the model is
    intercept-only and predicts the smoothed fraction of good documents, or 0.5 if there are no labels.
    For a trial fit, set ``max_rows`` to train on a deterministic sample selected by id hash.
    """
    labels = labels.select(id_col, col(label_col).cast("double").alias("label")).filter(
        "label IN (0, 1)"
    )
    labelled = (
        features.select(id_col, *FEATURE_COLUMNS)
        .join(labels.distinct(), id_col)
        .distinct()
    )
    if max_rows is not None:
        labelled = labelled.orderBy(xxhash64(id_col), *labelled.columns).limit(max_rows)
    labelled = checkpointed(labelled)
    n_rows, n_positive = labelled.agg(count("*"), count_if(col("label") == 1)).first()
    prior = RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    if n_positive in (0, n_rows):
        return prior
    labelled = _repartition_deterministically(labelled)

    # Spark uses all rows to find split thresholds only if the row count is at most maxBins squared. A single task then
    # holds a feature's distinct value counts, so quantize the features of larger tables to limit their cardinality.
    max_bins = max(_MIN_BINS, math.ceil(math.sqrt(n_rows)))
    feature_cols = (
        FEATURE_COLUMNS if max_bins == _MIN_BINS else map(_quantize, FEATURE_COLUMNS)
    )
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=3,
        seed=0,
    )
    forest_model = forest.fit(
        labelled.select(
            "label", array_to_vector(array(*feature_cols)).alias("features")
        )
    )
    rules = sorted(
        {
            rule
            for tree in forest_model.trees
            for rule in parse_tree_paths(tree.toDebugString)
        }
    )
    if not rules:
        return prior
    # Many documents match the same rules, so aggregate them into a few weighted rows to keep solver iterations cheap.
    rule_patterns = checkpointed(
        labelled.groupBy(
            "label", array(*map(_rule_indicator, rules)).alias("met")
        ).count()
    )
    rule_patterns = _repartition_deterministically(rule_patterns).withColumn(
        "features", array_to_vector(col("met"))
    )
    lasso = LogisticRegression(
        weightCol="count",
        elasticNetParam=1.0,
        regParam=l1_penalty,
        maxIter=60,
        tol=1e-5,
    )
    lasso_model = lasso.fit(rule_patterns)
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_paths(debug_string: str) -> list[Rule]:
    """Parse a Spark tree's ``toDebugString`` into one rule for the path to each non-root node."""
    rules, path = [], {}
    for indent, feature_index, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            FEATURE_COLUMNS[int(feature_index)], comparison == ">", float(threshold)
        )
        rules.append(tuple(sorted(path.values())))
    return rules


def _repartition_deterministically(df: DataFrame) -> DataFrame:
    """Hash-partition and sort rows by all columns so that training is reproducible."""
    n_partitions = math.ceil(df.count() / _ROWS_PER_TASK)
    return checkpointed(
        df.repartitionById(n_partitions, F.hash(*df.columns)).sortWithinPartitions(
            *df.columns
        )
    )


def _quantize(statistic: str) -> Column:
    """Round a feature to ``_FRACTION_BITS`` bits of precision after its most significant bit."""
    value = col(statistic)
    step = F.pow(2.0, floor(log2(F.abs(value))) - _FRACTION_BITS)
    return when(value == 0, 0.0).otherwise(rint(value / step) * step)


def _rule_indicator(rule: Rule) -> Column:
    return expr(" AND ".join(map(str, rule))).cast("double")
