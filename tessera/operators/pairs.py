"""Pairs of items that share a group, with big groups split into blocks.

Counting co-occurrences (items rated by the same user, bought in the same
basket) means visiting every pair inside each group.  A plain self-join on
the group key sends a big group to one task, which then emits all of its
pairs alone.  Here each group's items are spread over ``b`` blocks, with
``b`` growing with the group's size, and the join runs on (group, block,
block): every block pair of a big group is its own task, holding at most
about ``block_size`` squared pairs.  Small groups keep one block and cost no
more than the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(df: DataFrame, group: Sequence[str], item: str, carry: Sequence[str] = (), block_size: int = 2048) -> DataFrame:
    """All pairs (item_a < item_b) of distinct items within each group.

    ``df`` must hold each (group, item) once.  Columns listed in ``carry``
    come along as ``<name>_a`` and ``<name>_b``.
    """
    group = list(group)
    # Sizes are counted before the shuffle, and only groups of several blocks
    # need theirs: there are few, since each holds over ``block_size`` rows.
    big = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("_nb")).where("_nb > 1")
    sized = df.join(big, group, "left").withColumn("_nb", F.coalesce("_nb", F.lit(1)))
    tagged = sized.withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int"))
    # Each row meets every block of the other side: replicate it once per block.
    others = F.sequence(F.lit(0), F.col("_nb") - 1)
    left = tagged.select(
        *group, F.col(item).alias("item_a"), *[F.col(c).alias(f"{c}_a") for c in carry],
        F.col("_blk").alias("_ba"), F.explode(others).alias("_bb"),
    )
    right = tagged.select(
        *group, F.col(item).alias("item_b"), *[F.col(c).alias(f"{c}_b") for c in carry],
        F.explode(others).alias("_ba"), F.col("_blk").alias("_bb"),
    )
    pairs = left.join(right, [*group, "_ba", "_bb"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.drop("_ba", "_bb")


def frequent_pairs(df: DataFrame, group: Sequence[str], item: str, size: str, low: int, small: int = 32) -> DataFrame:
    """The pairs (item_a < item_b) found in at least ``low`` groups, with that number as ``n``.

    ``df`` holds each (group, item) once and the group's number of items in
    ``size``.  Pairing a big group costs the square of its size, so only groups
    of up to ``small`` items are paired in full.  A pair with few of them needs
    both items in many big groups: big groups are paired for the items found in
    ``low`` of them, and looked up for the other pairs that can still reach
    ``low``.
    """
    group = list(group)
    one = F.lit(1).cast("bigint").alias("n")
    enough = df.groupBy(item).agg(F.count(F.lit(1)).alias("_s")).where(F.col("_s") >= low)
    rows = df.join(enough, item, "left_semi").select(*group, item, size)
    big = rows.where(F.col(size) > small).select(*group, item)
    in_big = big.groupBy(item).agg(F.count(F.lit(1)).alias("_big"))

    paired = item_pairs(rows.where(F.col(size) <= small).select(*group, item), group, item)
    counted = paired.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        counted = counted.join(in_big.select(F.col(item).alias(f"item_{side}"), F.col("_big").alias(f"_big_{side}")), f"item_{side}", "left")
    rarer = F.least(F.coalesce("_big_a", F.lit(0)), F.coalesce("_big_b", F.lit(0)))
    hopeful = counted.withColumn("_rarer", rarer).where(F.col("n") + F.col("_rarer") >= low)

    common = item_pairs(big.join(in_big.where(F.col("_big") >= low), item, "left_semi"), group, item)
    a_rarer = F.col("_big_a") <= F.col("_big_b")
    sought = hopeful.where((F.col("_rarer") > 0) & (F.col("_rarer") < low)).select(
        "item_a", "item_b", F.when(a_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias(item),
        F.when(a_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("_other"),
    )
    found = sought.join(big, item).drop(item).withColumnRenamed("_other", item).join(big, [*group, item], "left_semi")

    parts = hopeful.select("item_a", "item_b", "n").unionByName(common.select("item_a", "item_b", one)).unionByName(found.select("item_a", "item_b", one))
    return parts.groupBy("item_a", "item_b").agg(F.sum("n").alias("n")).where(F.col("n") >= low)
