"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from lullwatch.plans.catalogue import all_queries
from lullwatch.streaming.runtime import ROCKSDB_STATE_CONF
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# The "odd" dataset exercises the large-input code paths: no broadcast joins, no partition coalescing, RocksDB state.
SPARK_CONFIGS = {
    "odd": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        **ROCKSDB_STATE_CONF,
    }
}


def compare(spark, name: str, dataset: str, data_dir: str) -> None:
    session = spark.newSession()
    for key, value in SPARK_CONFIGS.get(dataset, {}).items():
        session.conf.set(key, value)
    rows = assert_matches_sql(
        QUERIES[name](session, data_dir), SQL_STATEMENTS[name], data_dir
    )
    assert bool(rows) == (dataset != "empty")


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons concurrently, since on small inputs each mostly waits for Spark."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    yield {
        (name, dataset): pool.submit(compare, spark, name, dataset, datasets[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["recorded", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
