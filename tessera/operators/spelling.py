"""Near spellings among distinct values, without comparing all pairs.

Cut a text into one piece more than the edits allowed: at least one piece
comes through unchanged, and stands in the other text no further away than the
number of edits.  So only values that share such a piece are compared.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(value: Column, edits: int, moved: bool) -> Column:
    """Pieces of a text, or the places where pieces of a near text may stand in it."""
    shifts = range(-edits, edits + 1) if moved else [0]
    places = [f"({longer}, {i}, {shift})" for longer, i, shift in product(shifts, range(edits + 1), shifts)]

    def key(place: Column) -> Column:
        size = F.length(value) + place["col1"]
        base, first_longer = F.floor(size / (edits + 1)), edits + 1 - size % (edits + 1)
        start = place["col2"] * base + F.greatest(F.lit(0), place["col2"] - first_longer) + place["col3"]
        length = base + (place["col2"] >= first_longer).cast("int")
        fits = (size >= 0) & (start >= 0) & (start + length <= F.length(value))
        return F.when(fits, F.struct(size.alias("size"), place["col2"].alias("i"), F.substring(value, start + 1, length).alias("piece")))

    keys = F.transform(F.expr(f"array({', '.join(places)})"), key)
    return F.explode(F.filter(F.array_distinct(keys), lambda found: found.isNotNull()))


def likely_meant(counts: DataFrame, value: str, n: str, edits: int = 2) -> DataFrame:
    """For each value the more frequent one nearby that it probably stands for.

    ``counts`` has one row per non-NULL value.  Nearby means at most ``edits``
    characters inserted, deleted or replaced.  Of the more frequent values
    nearby, ``proposed`` is the most frequent, then the nearest, then the first
    in code-point order.  Values without one are left out.
    """
    common = counts.select(F.col(value).alias("_to"), F.col(n).alias("_n"), _keys(F.col(value), edits, moved=False).alias("_key"))
    rare = counts.select(value, n, _keys(F.col(value), edits, moved=True).alias("_key"))
    distance = F.levenshtein(F.col(value), F.col("_to"), edits)
    near = rare.join(common, "_key").where(F.col("_n") > F.col(n)).withColumn("distance", distance).where("distance >= 0")
    best = F.min(F.struct((-F.col("_n")).alias("n"), "distance", F.col("_to").alias("value"))).alias("best")
    found = near.groupBy(value, n).agg(best)
    return found.select(value, n, F.col("best.value").alias("proposed"), "best.distance", (-F.col("best.n")).alias(f"{n}_proposed"))
