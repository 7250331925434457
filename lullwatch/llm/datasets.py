"""Load corpus tables, each stored as a ``<name>.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents (doc_id, text)``, ``labels (doc_id, quality)``, ``benchmark (item_id, text)``,
    ``pages (page_id, url, html)`` or ``conversations (conv_id, turn, role, text)``, including any extra columns.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
