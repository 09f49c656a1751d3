"""Streaming jobs over rating files as they land (every column as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.analytics import mean_of, rating_totals
from tessera.plans.ratings import joinable, type_ratings
from tessera.session import use_utc
from tessera.streaming.common import read_partials, run_append, run_partials, stream_files

RAW_SCHEMA = "userId string, movieId string, rating string, timestamp string"

RATINGS_DAILY_COUNTS_SQL = r"""
WITH typed AS (
  SELECT movieId,
    CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN make_timestamp(CAST(CAST(trunc(CAST(regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) * 1000000 AS BIGINT)) END AS ts
  FROM ratings
)
SELECT CAST(ts AS DATE) AS day, movieId, count(*) AS n, avg(rating) AS avg_rating
FROM typed WHERE ts IS NOT NULL AND movieId IS NOT NULL AND movieId <> ''
GROUP BY CAST(ts AS DATE), movieId"""

_MOVIE_PARTIAL = "movieId string, n_rows bigint, n_timed bigint, n_rated bigint, sum_rating double, batch_id string"
_DAILY_PARTIAL = "day date, movieId string, n_rows bigint, n_timed bigint, n_rated bigint, sum_rating double, batch_id string"


def _movie_partials(batch: DataFrame) -> DataFrame:
    return rating_totals(joinable(type_ratings(batch)), ["movieId"])


def ratings_stream_most_rated(spark: SparkSession, landing: str, movies: DataFrame, root: str, k: int = 10) -> DataFrame:
    """The k most-rated titles over all rating files landed so far.

    Micro-batches append per-movie partial sums; the current top k joins
    their totals with the movie table, so late rows count like any other.
    """
    use_utc(spark)
    run_partials(stream_files(spark, landing, RAW_SCHEMA), f"{root}/partials", f"{root}/checkpoint", _movie_partials)
    parts = read_partials(spark, f"{root}/partials", _MOVIE_PARTIAL)
    per_movie = parts.groupBy("movieId").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_timed", "n_rated", "sum_rating")])
    totals = per_movie.join(movies.select("movieId", "title"), "movieId").groupBy("title").agg(
        F.sum("n_timed").cast("bigint").alias("qty_ratings"), mean_of(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating")
    )
    return totals.orderBy(F.col("qty_ratings").desc(), F.col("title").asc_nulls_last()).limit(k)


def _daily_partials(batch: DataFrame) -> DataFrame:
    typed = joinable(type_ratings(batch)).where(F.col("timestamp").isNotNull())
    return rating_totals(typed.withColumn("day", F.to_date("timestamp")), ["day", "movieId"])


def ratings_daily_counts_stream(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Ratings per UTC day (by rating time) and movie, late arrivals included."""
    use_utc(spark)
    run_partials(stream_files(spark, landing, RAW_SCHEMA), f"{root}/partials", f"{root}/checkpoint", _daily_partials)
    parts = read_partials(spark, f"{root}/partials", _DAILY_PARTIAL)
    return parts.groupBy("day", "movieId").agg(
        F.sum("n_rows").cast("bigint").alias("n"), mean_of(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating")
    )


def ratings_windowed_counts_watermark(spark: SparkSession, landing: str, root: str, delay: str = "1 day", files_per_batch: int = 1) -> DataFrame:
    """Hourly rating counts; an hour closes once the watermark (max time - 1 day) passes it.

    Closed hours are appended once; rows older than the watermark on arrival
    are dropped, which bounds the streaming state.  The watermark moves between
    micro-batches: ``files_per_batch`` is the number of files that make up one
    delivery.
    """
    use_utc(spark)
    typed = type_ratings(stream_files(spark, landing, RAW_SCHEMA, files_per_batch)).where(F.col("timestamp").isNotNull())
    hourly = (
        typed.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "n", "avg_rating")
    )
    run_append(hourly, f"{root}/hours", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/hours")

