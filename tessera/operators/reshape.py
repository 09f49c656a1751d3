"""Reshaping: wide to long, row positions, aligning measures.

Row position is not a Spark concept, so it is derived explicitly:

* for a file scan, from each file's own row index (``_metadata.row_index``)
  plus the row counts of the files before it - no shuffle of the rows;
* for any other frame, by range-partitioning on a sort key and adding the
  sizes of the earlier partitions - the distributed form of zip-with-index.

Neither moves all rows into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import stored


def with_file_position(scan: DataFrame, name: str = "pos") -> DataFrame:
    """Add the 0-based position of each row across the files of a scan.

    Files are taken in path order and rows in stored order within a file.
    ``scan`` must be a direct parquet scan (it reads the hidden ``_metadata``
    column).  A single-file scan needs no join at all.
    """
    files = scan.inputFiles()
    base = scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    if len(files) <= 1:
        return base.withColumn(name, F.col("_row")).drop("_file", "_row")
    counts = base.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: a single-partition window over it is cheap.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = base.join(offsets, "_file", "left")
    return out.withColumn(name, F.col("_offset") + F.col("_row")).drop("_file", "_row", "_offset")


def add_row_index(df: DataFrame, order_by: Sequence[Column | str], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Number rows from 0 without gaps in ``order_by`` order.

    The sort key must be unique for the numbering to be deterministic.  Rows
    are range-partitioned on the key; each partition numbers its own rows and
    adds the row count of all earlier partitions.  The sorted rows are stored
    first: range bounds come from a sample, so a second run of the same plan
    (for the counts) could cut the rows elsewhere.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = stored(tagged, "row_index")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(offsets, "_pid", "left")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return out.withColumn(name, F.col("_offset") + local).drop("_pid", "_mid", "_offset")


def wide_to_long(
    df: DataFrame,
    ids: Sequence[str],
    name_col: str,
    value_col: str,
    value_cols: Sequence[str] | None = None,
    pos_col: str | None = None,
    value_type: str | None = None,
) -> DataFrame:
    """One row per input row and value column; NULL values are kept.

    Value columns default to every column not in ``ids``.  ``pos_col`` adds
    the 0-based position of the value column.  Uses ``posexplode`` over one
    array, which is much faster than ``unpivot`` on very wide rows.
    """
    cols = list(value_cols) if value_cols is not None else [c for c in df.columns if c not in ids]
    vtype = value_type or dict(df.dtypes)[cols[0]]
    # One SQL expression for the whole array: a wide row may have hundreds of
    # value columns, and one Column call per cell costs a driver round trip.
    items = ", ".join(
        "named_struct('n', '{}', 'v', CAST(`{}` AS {}))".format(c.replace("'", "''"), c.replace("`", "``"), vtype) for c in cols
    )
    exploded = df.select(*ids, F.posexplode(F.expr(f"array({items})")).alias("_p", "_cell"))
    out = [*ids]
    if pos_col:
        out.append(F.col("_p").cast("bigint").alias(pos_col))
    return exploded.select(*out, F.col("_cell.n").alias(name_col), F.col("_cell.v").alias(value_col))


def align_measures(left: DataFrame, right: DataFrame, measure: str, on: Sequence[str]) -> DataFrame:
    """Attach a second measure to ``left`` by key, keeping every left row.

    NULL counts as a key value: a country-level row has no province.
    """
    keyed = right.select(*[F.col(k).alias(f"_on_{k}") for k in on], measure)
    same = reduce(and_, [left[k].eqNullSafe(keyed[f"_on_{k}"]) for k in on])
    return left.join(keyed, same, "left").drop(*[f"_on_{k}" for k in on])
