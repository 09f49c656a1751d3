"""Repaired totals, case waves and ratings beside their history, on typed-in rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.history import with_earlier_mean
from tessera.operators.isotonic import never_falling, pooled_means

DAY = dt.datetime(2020, 3, 1)


def least_squares(values: list) -> list:
    """The non-falling fit from all means: greatest over starts, least over ends."""
    n = len(values)
    mean = lambda a, b: sum(values[a : b + 1]) / (b + 1 - a)
    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=12))
def test_pooled_means_are_the_least_squares_fit(values):
    fit = pooled_means(values, [1] * len(values))
    assert fit == pytest.approx(least_squares(values))
    assert fit == sorted(fit)
    assert pooled_means(fit, [1] * len(fit)) == fit


def test_repaired_totals_of_copies_gaps_and_null_keys(spark):
    # Location A is listed twice; the second row of NULL misses its first day.
    rows = [("A", 1, 5), ("A", 1, 7), ("A", 2, 3), ("A", 2, None), ("A", 3, None), ("A", 4, 9), (None, 1, None), (None, 2, 4), (None, 3, 4)]
    frame = spark.createDataFrame(rows, "place string, day int, total int")
    fixed = never_falling(frame, {"total": "fit"}, ["place"], "day")
    found = {(r.place, r.day): r.fit for r in fixed.collect()}
    assert found == {("A", 1): 5.0, ("A", 2): 5.0, ("A", 3): 5.0, ("A", 4): 9.0, (None, 1): None, (None, 2): 4.0, (None, 3): 4.0}
    again = never_falling(fixed, {"fit": "again"}, ["place"], "day")
    assert {(r.place, r.day): r.again for r in again.collect()} == found


def test_history_counts_strictly_earlier_rows(spark):
    at = lambda s: dt.datetime(2020, 1, 1) + dt.timedelta(seconds=s)
    rows = [("m", at(10), 4.0), ("m", at(10), 2.0), ("m", at(11), None), ("m", at(7200), 3.0), ("m", at(7200), 3.0), (None, at(5), 1.0), (None, at(9999), 5.0)]
    frame = spark.createDataFrame(rows, "movie string, ts timestamp, rating double")
    found = with_earlier_mean(frame, "movie", "ts", "rating", "n", "mean")
    assert sorted((str(r.movie), r.ts, str(r.rating), r.n, r.mean) for r in found.collect()) == sorted(
        [("m", at(10), "4.0", 0, None), ("m", at(10), "2.0", 0, None), ("m", at(11), "None", 2, 3.0), ("m", at(7200), "3.0", 2, 3.0), ("m", at(7200), "3.0", 2, 3.0), ("None", at(5), "1.0", 0, None), ("None", at(9999), "5.0", 1, 1.0)]
    )


def test_history_spreads_a_busy_movie_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("7").alias("movie"), F.timestamp_seconds(F.col("id") * 600).alias("ts"), F.lit(1.0).alias("rating"))
    found = with_earlier_mean(rows, "movie", "ts", "rating", "n", "mean")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_key") <= 4
    assert found.where("n <> unix_seconds(ts) / 600").count() == 0


def test_history_cuts_only_busy_keys(spark):
    # Movie 7 is busy (each hour is a block), the others and NULL are not.
    movie = F.when(F.col("id") % 2 == 0, "7").when(F.col("id") % 3 == 0, F.col("id").cast("string"))
    rows = spark.range(3000).select(movie.alias("movie"), F.timestamp_seconds(F.col("id") * 700).alias("ts"), (F.col("id") % 5).cast("double").alias("rating"))
    whole, cut = (with_earlier_mean(rows, "movie", "ts", "rating", "n", "mean", busy_rows=n) for n in (10**6, 1200))
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))
    assert whole.where("movie = '7' AND n <> unix_seconds(ts) / 1400").count() == 0
