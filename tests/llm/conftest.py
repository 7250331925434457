"""Fixtures for the corpus operators."""

import os

import pytest

from lullwatch.llm import decontamination
from lullwatch.session import overridden


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """The directory containing the corpus tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: no automatic broadcast joins, no partition coalescing, and many Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def fitted_rows(monkeypatch) -> list[int]:
    """Record the number of texts passed to each ``randomised_svd`` call."""
    counts = []
    original_svd = decontamination.randomised_svd

    def svd_spy(texts, *args):
        counts.append(texts.count())
        return original_svd(texts, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    return counts
