"""CSV readers and writers.

Writers and readers share one set of options so that a round trip keeps
text exact: double quotes are escaped by doubling, surrounding spaces are
kept, an empty string stays distinct from NULL, and timestamps keep whole
seconds.  Every writer replaces its target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Options that make text survive a write and a read unchanged.
_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# The writer puts NULL as an unquoted empty field and an empty string as
# "".  The reader's NULL marker is a NUL character, which a CSV field does
# not otherwise hold, so only the unquoted empty field reads as NULL.
READ_OPTIONS = {**_COMMON, "nullValue": "\u0000"}

# Rows per file of an export: each file is read back by one task.
_FILE_ROWS = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header.  Without a schema every column is text.

    A large file is read by several tasks.  ``multi_line`` accepts line
    breaks inside quoted values; each file is then read by one task.  For
    large files with line breaks there is ``csv_records.read_large_csv``.
    """
    reader = spark.read.options(**READ_OPTIONS, multiLine=multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header and infer column types (an extra pass).

    Values may hold line breaks; each file is read by one task.
    """
    return spark.read.options(**READ_OPTIONS, multiLine=True, inferSchema=True).csv(path)


def read_csv_dataset(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """Read an earlier export (``write_csv``) as one table, line breaks included.

    Pass the export's schema to skip inference; without one, types are
    inferred.
    """
    if schema is None:
        return read_csv_inferred(spark, folder)
    return read_csv(spark, folder, schema, multi_line=True)


def write_csv(df: DataFrame, folder: str, file_rows: int = _FILE_ROWS) -> None:
    """Replace ``folder`` with CSV part files, each with a header.

    Files hold at most ``file_rows`` rows, so that many tasks can read them back.
    """
    df.write.mode("overwrite").options(**_COMMON, maxRecordsPerFile=file_rows).csv(folder)


def write_single_csv(df: DataFrame, folder: str) -> None:
    """Replace ``folder`` with one CSV file; rows keep the frame's order.

    For bounded results only (a report after a limit): all rows pass
    through one task.
    """
    write_csv(df.coalesce(1), folder, file_rows=0)
