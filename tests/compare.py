"""Helpers for comparing Spark results with DuckDB results over the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_rows(df.collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match DuckDB, with a tolerance for floats only. Return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"
    return actual.num_rows


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
