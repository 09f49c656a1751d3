"""How many different people rated, for any period, from stored daily summaries.

Distinct counts of days cannot be added up, as the same people come back.  A
small sketch of the raters of each day can: sketches are merged, and the merged
one counts each person once.  So ratings are read once, and reports over any
span of days read only the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ratings import joinable, movie_genres, movies_table, typed_ratings
from tessera.session import fresh_path

SKETCH_BITS = 12  # 4096 registers: a standard error of 1.6 %; small counts are exact


def _totals() -> list[Column]:
    return [F.sum("ratings").alias("ratings"), F.hll_union_agg("raters").alias("raters")]


def store_daily_audience(ratings: DataFrame, genres: DataFrame, target: str) -> DataFrame:
    """Replace the summaries at ``target``: genre, day, ratings and a sketch of the raters."""
    rated = joinable(ratings).where(F.col("timestamp").isNotNull()).select("movieId", "userId", F.to_date("timestamp").alias("day"))
    daily = rated.join(genres.select("movieId", "genre"), "movieId").groupBy("genre", "day")
    daily.agg(F.count(F.lit(1)).alias("ratings"), F.hll_sketch_agg("userId", SKETCH_BITS).alias("raters")).write.mode("overwrite").parquet(target)
    return ratings.sparkSession.read.parquet(target)


def audience_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Ratings and estimated raters per genre from one day to another, both included."""
    span = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.groupBy("genre").agg(*_totals()).withColumn("raters", F.hll_sketch_estimate("raters"))


def trailing_audience(daily: DataFrame, months: int = 12) -> DataFrame:
    """Ratings and estimated raters per genre and month, over the ``months`` up to it."""
    monthly = daily.groupBy("genre", F.trunc("day", "month").alias("month")).agg(*_totals())
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    spans = monthly.select("genre", "month", "ratings", "raters", later).withColumn("month", F.add_months("month", F.col("later")))
    # A month counts if something in it was rated; that is the row with no delay.
    totals = spans.groupBy("genre", "month").agg(*_totals(), F.min("later").alias("nearest")).where("nearest = 0")
    return totals.select("genre", "month", "ratings", F.hll_sketch_estimate("raters").alias("raters"))


def yearly_genre_audience(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """For each genre and month, how many people rated it in the past twelve months."""
    daily = store_daily_audience(typed_ratings(spark, folder), movie_genres(movies_table(spark, folder)), target or fresh_path(spark, "daily_audience"))
    return trailing_audience(daily)
