"""Models and sketches against exact answers."""

import os

import numpy as np
from pyspark.sql import functions as F

from tests import oracle
from tessera.plans import purchases, ratings, series


def _jobs(spark, group, action):
    """The result of ``action`` and the number of Spark jobs that it ran."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        return action(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _taste_rows(spark):
    """Made-up ratings: each movie and each user has a level of its own."""
    pairs = spark.range(60).select(F.col("id").alias("u")).crossJoin(spark.range(40).select(F.col("id").alias("m"))).where("(u * 7 + m * 3) % 4 > 0")
    rating = F.lit(2.0) + F.col("m") % 3 + F.col("u") % 2 * 0.5
    return pairs.select(F.col("u").cast("string").alias("userId"), F.col("m").cast("string").alias("movieId"), rating.alias("rating"))


def test_distinct_raters_within_error_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.movieId: (r.n_raters, r.n_rows) for r in ratings.approx_distinct_raters_per_movie(spark, folder).collect()}
    _, exact = oracle.duck_rows(folder, ratings.EXACT_DISTINCT_RATERS_PER_MOVIE_SQL)
    errors = []
    for movie, n_raters, n_rows in exact:
        est, rows = got[movie]
        assert rows == n_rows
        if n_raters <= 100:
            assert abs(est - n_raters) <= 2
        errors.append(abs(est - n_raters) / n_raters)
    assert max(errors) <= 0.15 and np.mean(np.array(errors) <= 0.05) >= 0.95


def test_daily_buyers_within_error_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r.day: r.buyers for r in purchases.approx_daily_buyers(spark, folder).collect()}
    exact = purchases.timed(spark, folder).groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("user_id").alias("b"))
    for r in exact.collect():
        assert abs(est[r.day] - r.b) <= (2 if r.b <= 100 else 0.05 * r.b)


def test_increment_percentiles_are_close_in_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.Country: r for r in series.approx_increment_percentiles(spark, folder).collect()}
    values = {}
    for r in series.all_daily_increments(spark, folder).where("Confirm_today IS NOT NULL").collect():
        values.setdefault(r.Country, []).append(r.Confirm_today)
    for country, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[country], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n)


def test_basket_pairs_are_exact_for_any_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want = oracle.duck_rows(folder, purchases.ITEMS_BOUGHT_TOGETHER_SQL)[1]
    assert not oracle.diff(purchases.items_bought_together(spark, folder).collect(), want)
    few = purchases.items_bought_together(spark, folder, k=3).collect()
    assert sorted(r.baskets for r in few) == sorted(r.baskets for r in purchases.items_bought_together(spark, folder).orderBy(F.desc("baskets")).limit(3).collect())
