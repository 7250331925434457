"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from lullwatch.session import checkpointed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up its upstream shuffle files so they do not accumulate on disk across steps."""
    checkpointed_df = checkpointed(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def unpack_rows(rows: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, replacing input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in result_cols.items()}
    return rows.select(*columns.values())
