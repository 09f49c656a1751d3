"""Running maxima in stored order, computed in parallel blocks.

A running maximum over a whole file as one window would put the file in
one task.  Rows are cut into fixed blocks of stored positions: each block
computes its own running maximum, a small table of block maxima gives each
block the maximum of all blocks before it, and one join combines the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def prior_max(df: DataFrame, part: str, order: str, value: str, out: str = "prior_max", block_rows: int = 1 << 20) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same ``part``.

    ``order`` is a dense 0-based position within ``part`` (a stored row
    index).  NULL values are ignored; the first row gets NULL.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)).cast("bigint"))
    in_block = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value).over(in_block))
    block_max = blocked.groupBy(part, "_blk").agg(F.max(value).alias("_bmax"))
    # One row per block: the window over a part's blocks is small.
    before = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(part, "_blk", F.max("_bmax").over(before).alias("_carry"))
    joined = local.join(carry, [part, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_blk", "_local", "_carry")
