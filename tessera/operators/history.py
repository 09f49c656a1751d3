"""Running figures over strictly earlier events of the same key.

One window per key does the work, but would send all events of a busy key to
one task.  Busy keys are therefore cut into blocks of time: the window then
covers the events of one block, and what came before it is carried over from
one row per (key, block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_earlier_mean(
    df: DataFrame, key: str, ts: str, value: str, count: str, mean: str,
    block_seconds: int = 3600, busy_rows: int = 1_000_000, events: DataFrame | None = None,
) -> DataFrame:
    """Append the ``count`` and ``mean`` of ``value`` over the key's earlier rows.

    Only rows at a strictly earlier time with a non-NULL value count, so rows
    of the same instant never see each other and the stored order does not
    matter.  The mean is NULL where there are none.  Times must not be NULL; a
    NULL key is a key of its own.

    Keys with more than ``busy_rows`` rows are cut into blocks.  Pass the same
    rows as ``events`` where ``df`` is costly to compute again: busy keys are
    found and summed there.
    """
    # As a struct, a NULL key equals itself, and the window and the join share
    # one shuffle of the rows.
    at, one_key = F.unix_micros(ts), F.struct(key).alias("_key")
    block = F.floor(at / F.lit(block_seconds * 1_000_000))
    events = df if events is None else events
    # At most one key in ``busy_rows`` rows: a small table.
    busy = F.broadcast(events.groupBy(one_key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > busy_rows))

    blocks = events.select(one_key, block.alias("_block"), F.col(value).alias("_value")).join(busy, "_key")
    blocks = blocks.groupBy("_key", "_block").agg(F.count("_value").alias("_in_n"), F.sum("_value").alias("_in_sum"))
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_key", "_block", F.sum("_in_n").over(before).alias("_carried_n"), F.sum("_in_sum").over(before).alias("_carried_sum"))

    inside = Window.partitionBy("_key", "_block").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = df.select("*", at.alias("_at"), one_key).join(busy, "_key", "left").withColumn("_block", F.when(F.col("_rows").isNotNull(), block).otherwise(0))
    rows = rows.withColumns({"_n": F.count(value).over(inside), "_sum": F.sum(value).over(inside)})
    joined = rows.join(carried, ["_key", "_block"], "left")
    n = F.coalesce("_carried_n", F.lit(0)) + F.col("_n")
    total = F.coalesce("_carried_sum", F.lit(0.0)) + F.coalesce("_sum", F.lit(0.0))
    return joined.select(*df.columns, n.alias(count), F.when(n > 0, total / n).alias(mean))
