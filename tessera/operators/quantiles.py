"""Exact medians per group without holding a group's values in one task.

Values are first reduced to (group, value, count).  Those rows are
range-partitioned on (group, value), so a group with many distinct values
spans several partitions.  Each partition ranks its rows with a running
count per group; the per-partition totals (one row per partition and group)
give each partition's offset; the rows holding the middle ranks give the
median.  Every window and aggregate holds at most one partition's share of
a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import stored

def exact_median(df: DataFrame, key: str, value: Column | str, out: str = "median", partitions: int | None = None) -> DataFrame:
    """One row per ``key`` with a non-NULL value: ``out`` is the median of its values.

    With an even count it is the mean of the two middle values.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = df.select(F.col(key), v.alias("_v")).where(F.col("_v").isNotNull()).groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since range bounds come from a sample: a second run of the same
    # plan (for the totals) could cut the rows elsewhere.
    ranged = stored(counts.repartitionByRange(n, key, "_v").withColumn("_pid", F.spark_partition_id()), "median")

    within = Window.partitionBy("_pid", key).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_upto", F.sum("_c").over(within))
    part_totals = ranged.groupBy("_pid", key).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_pid", key, F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"), F.sum("_pc").over(Window.partitionBy(key)).alias("_n")
    )
    offsets = offsets.withColumnsRenamed({"_pid": "_part", key: "_key"})
    placed = ranked.join(offsets, (F.col("_pid") == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key"))).withColumns(
        {"_hi": F.col("_off") + F.col("_upto"), "_lo": F.col("_off") + F.col("_upto") - F.col("_c") + 1}
    )
    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.floor(F.col("_n") / 2) + 1
    holds_low = (F.col("_lo") <= low_rank) & (low_rank <= F.col("_hi"))
    holds_high = (F.col("_lo") <= high_rank) & (high_rank <= F.col("_hi"))
    middle = placed.where(holds_low | holds_high)
    return middle.groupBy(key).agg(
        ((F.max(F.when(holds_low, F.col("_v"))) + F.max(F.when(holds_high, F.col("_v")))) / 2).alias(out)
    )
