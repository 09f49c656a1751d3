"""Least-squares repair of series that should never fall.

Isotonic regression by pooling adjacent violators: whenever a value is lower
than the one before, both are replaced by their common mean, and so on back
to the start.  The result is the non-falling series with the least sum of
squared differences from the reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.shipping import ship_by_value

ship_by_value(__name__)


def pooled_means(totals: Sequence[float], counts: Sequence[int]) -> list[float]:
    """The non-falling fit of values given as sums and counts, one per place.

    Whole numbers are pooled exactly, so values that never fall stay as they are.
    """
    pools: list[tuple[float, int, int]] = []
    for total, count in zip(totals, counts, strict=True):
        places = 1
        while pools and pools[-1][0] * count > total * pools[-1][1]:
            before = pools.pop()
            total, count, places = total + before[0], count + before[1], places + before[2]
        pools.append((total, count, places))
    return [total / count for total, count, places in pools for _ in range(places)]


def never_falling(df: DataFrame, values: Mapping[str, str], keys: Sequence[str], order: str) -> DataFrame:
    """One row per series and place with each value repaired, ``source -> name``.

    ``keys`` name a series (NULL is a key like any other) and ``order`` the
    place in it; rows of one place are reports of the same value, each of
    which counts.  A place without a report takes the value before it, or NULL
    if there is none.  Reports are added up before the series are formed, so
    one task holds one row per place, however many reports there are.
    """
    sums = [f(source).alias(f"_{f.__name__}_{name}") for source, name in values.items() for f in (F.sum, F.count)]
    places = df.groupBy(*keys, order).agg(*sums)
    names = [*keys, order]
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in places.schema if f.name in names), *(f"`{name}` double" for name in values.values())])

    def repair(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(order)
        out = series[names].copy()
        for name in values.values():
            reported = series[f"_count_{name}"] > 0
            known = series[reported]
            fit = pooled_means(known[f"_sum_{name}"].tolist(), known[f"_count_{name}"].tolist())
            out[name] = pd.Series(fit, index=known.index, dtype="float64").reindex(series.index).ffill()
        return out

    return places.groupBy(*keys).applyInPandas(repair, fields)
