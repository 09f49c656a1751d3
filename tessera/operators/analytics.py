"""Joins, grouped aggregates, sorts and top-k.

Rating reports pre-aggregate the fact table by its join key before joining
the dimension: partial aggregation runs map-side, so a key holding a large
share of all rows never lands in one join task, and the join shrinks to one
row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Inner equi-join attaching dimension columns; NULL keys never match."""
    return fact.join(dim.select(key, *cols), key, "inner").select(*fact.columns, *cols)


def summarize(df: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column]) -> DataFrame:
    """Several named aggregates per group, in one pass."""
    return df.groupBy(*keys).agg(*aggs)


def count_present(col: Column | str) -> Column:
    """Number of non-NULL values."""
    return F.count(col)


def mean_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mean of non-NULL values per group; NULL when a group has none."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or f"avg_{col}"))


def sort_rows(df: DataFrame, cols: Sequence[Column | str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Global sort (range-partitioned, so it scales)."""
    return df.orderBy(*cols, ascending=ascending)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, by ``order`` (ties must be broken in it).

    The ``row_number() <= k`` filter lets Spark keep only k rows per group in
    each map task before the shuffle, so a large group sends at most k rows
    per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rating_totals(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-key partial sums of typed ratings that later regroupings can add up.

    ``n_rows`` counts rows, ``n_timed`` rows with a timestamp, ``n_rated``
    rows with a rating and ``sum_rating`` their sum.
    """
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("timestamp").alias("n_timed"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("sum_rating"),
    )


def mean_of(sum_col: Column | str, n_col: Column | str) -> Column:
    """sum / n as a double; NULL when n is 0."""
    s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    n = F.col(n_col) if isinstance(n_col, str) else n_col
    return F.when(n > 0, s / n)
