"""Reading the input tables of a data folder.

A data folder holds one parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a table with every column as text, as a CSV reader would give it."""
    df = read_table(spark, folder, name)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
