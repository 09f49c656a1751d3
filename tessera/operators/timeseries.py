"""Window operators over running totals.

A series is partitioned by its location key, so every window runs in
parallel across locations; one series holds one row per day (times any
copies), which bounds each window partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import difference


def series_window(keys: Sequence[str], order_by: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order_by)


def previous_value(df: DataFrame, cols: Mapping[str, str], order_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Add, for each ``source -> name``, the previous row's value in order; NULL on the first row."""
    w = series_window(keys, order_by)
    return df.withColumns({name: F.lag(src).over(w) for src, name in cols.items()})


def cumulative_to_delta(df: DataFrame, cols: Mapping[str, str], order_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Turn running totals into per-row increments, ``source -> name``.

    A missing previous total (first row, or a NULL) counts as 0, so such a
    row reports its whole total; a NULL total gives a NULL increment and a
    falling total a negative one.  One window specification serves all
    columns, so Spark computes them in a single pass.
    """
    w = series_window(keys, order_by)
    return df.withColumns({name: difference(F.col(src), F.coalesce(F.lag(src).over(w), F.lit(0))) for src, name in cols.items()})


def day_number(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 of a timestamp (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(86400)).cast("bigint")
