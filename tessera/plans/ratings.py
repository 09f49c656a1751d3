"""Rating reports over the movie catalogue and the raw rating events.

Raw ratings carry every column as text.  ``type_ratings`` reads the rating
as a plain decimal number and the time as epoch seconds; ids stay text, so
``07`` never matches ``7``.

Reports that join ratings to movies first reduce ratings to one row of
partial sums per ``movieId`` (``rating_totals``).  The aggregation is
combined map-side, so the most-rated movie (which may hold a large share of
all rows) costs one row per task, and the join handles one row per movie.

Each job has the signature ``(spark, folder) -> DataFrame``, where ``folder``
holds the ``movies`` and ``ratings`` tables.  The ``*_SQL`` constants state
the same results in DuckDB SQL over views of those tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import (
    as_double,
    epoch_seconds,
    epoch_to_timestamp,
    strip_ws,
)
from tessera.functions.text import fold_title, split_genres
from tessera.operators.analytics import mean_of, rating_totals, top_k, top_k_per_group
from tessera.operators.current_state import CurrentStateTable
from tessera.operators.history import with_earlier_mean
from tessera.operators.ordering import prior_max
from tessera.operators.sessions import sessionize
import hashlib

from tessera.session import fresh_path, stored, use_utc, work_path
from tessera.sources.tables import read_table, read_text_table

# --------------------------------------------------------------------------
# DuckDB statements of the results, shared pieces first.

TYPED_RATINGS_CTE = r"""
typed AS (
  SELECT userId, movieId,
    CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN make_timestamp(CAST(CAST(trunc(CAST(regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) * 1000000 AS BIGINT)) END AS timestamp
  FROM ratings
)"""

JOINED_CTE = TYPED_RATINGS_CTE + """,
joined AS (
  SELECT t.userId, t.movieId, t.rating, t.timestamp, m.title, m.genres
  FROM typed t JOIN movies m ON t.movieId = m.movieId
  WHERE t.movieId <> ''
)"""

GENRES_CTE = r""",
movie_genres AS (
  SELECT DISTINCT movieId, g AS genre FROM (
    SELECT movieId, unnest(string_split(coalesce(genres, ''), '|')) AS raw FROM movies
  ) x, LATERAL (SELECT regexp_replace(raw, '^\s+|\s+$', '', 'g') AS g) y
  WHERE g <> '' AND g <> '(no genres listed)'
)"""

LOAD_RATINGS_SQL = "WITH " + TYPED_RATINGS_CTE + "\nSELECT userId, movieId, rating, timestamp FROM typed"

RATINGS_WITH_HISTORY_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT userId, movieId, rating, timestamp, count(rating) OVER m AS movie_n, avg(rating) OVER m AS movie_avg,
       count(rating) OVER u AS user_n, avg(rating) OVER u AS user_avg
FROM typed WHERE timestamp IS NOT NULL AND movieId <> ''
WINDOW m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""

MOST_RATED_TITLES_SQL = "WITH " + JOINED_CTE + """
SELECT title, count(timestamp) AS qty_ratings, avg(rating) AS avg_rating
FROM joined GROUP BY title
ORDER BY qty_ratings DESC, title ASC NULLS LAST
LIMIT 10"""

TITLE_RATING_SUMMARY_SQL = "WITH " + JOINED_CTE + """
SELECT title, count(timestamp) AS qty_ratings, count(*) AS n_rows, avg(rating) AS avg_rating,
       count(DISTINCT movieId) AS n_movies
FROM joined GROUP BY title"""

MOVIE_RATING_SUMMARY_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT m.movieId, m.title, count(t.movieId) AS n_ratings, count(t.timestamp) AS qty_ratings,
       avg(t.rating) AS avg_rating, min(t.timestamp) AS first_rated, max(t.timestamp) AS last_rated
FROM movies m LEFT JOIN typed t ON t.movieId = m.movieId
GROUP BY m.movieId, m.title"""

GENRE_RATING_SUMMARY_SQL = "WITH " + JOINED_CTE + GENRES_CTE + """
SELECT g.genre, count(DISTINCT g.movieId) AS n_movies, count(j.movieId) AS n_ratings, avg(j.rating) AS avg_rating
FROM movie_genres g LEFT JOIN joined j ON j.movieId = g.movieId
GROUP BY g.genre"""

GENRE_YEAR_TREND_SQL = "WITH " + JOINED_CTE + GENRES_CTE + """
SELECT g.genre, CAST(year(j.timestamp) AS INTEGER) AS year, count(*) AS n_ratings, avg(j.rating) AS avg_rating
FROM movie_genres g JOIN joined j ON j.movieId = g.movieId
WHERE j.timestamp IS NOT NULL
GROUP BY g.genre, year(j.timestamp)"""

RATINGS_BY_YEAR_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT CAST(year(timestamp) AS INTEGER) AS year, count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
       count(DISTINCT CASE WHEN movieId <> '' THEN movieId END) AS n_movies, avg(rating) AS avg_rating
FROM typed WHERE timestamp IS NOT NULL
GROUP BY year(timestamp)"""

RATING_DISTRIBUTION_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM typed) AS share
FROM typed GROUP BY rating"""

MOVIE_MONTHLY_RUNNING_COUNTS_SQL = "WITH " + TYPED_RATINGS_CTE + """,
monthly AS (
  SELECT movieId, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS n_month, avg(rating) AS avg_month
  FROM typed WHERE timestamp IS NOT NULL AND movieId <> ''
  GROUP BY movieId, date_trunc('month', timestamp)
)
SELECT movieId, month, n_month,
       CAST(sum(n_month) OVER (PARTITION BY movieId ORDER BY month) AS BIGINT) AS n_total, avg_month
FROM monthly"""

TOP_MOVIES_PER_GENRE_SQL = "WITH " + JOINED_CTE + GENRES_CTE + """,
per_movie AS (
  SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating FROM joined GROUP BY movieId
),
ranked AS (
  SELECT g.genre, p.movieId, m.title, p.n_ratings, p.avg_rating,
         row_number() OVER (PARTITION BY g.genre ORDER BY p.n_ratings DESC, p.movieId ASC) AS rank
  FROM movie_genres g JOIN per_movie p ON p.movieId = g.movieId JOIN movies m ON m.movieId = g.movieId
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, title, n_ratings, avg_rating FROM ranked WHERE rank <= 5"""

USER_RATING_PROFILE_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT userId, count(*) AS n_ratings, count(DISTINCT CASE WHEN movieId <> '' THEN movieId END) AS n_movies,
       avg(rating) AS avg_rating, min(timestamp) AS first_rated, max(timestamp) AS last_rated,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM typed GROUP BY userId"""

TOP_TITLES_BY_MEAN_SQL = "WITH " + JOINED_CTE + """
SELECT title, count(rating) AS n_rated, avg(rating) AS avg_rating
FROM joined GROUP BY title HAVING count(rating) >= 50
ORDER BY avg_rating DESC, n_rated DESC, title ASC NULLS LAST
LIMIT 20"""

MOVIE_RELEASE_YEARS_SQL = r"""
WITH t AS (SELECT movieId, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM movies)
SELECT movieId,
       CASE WHEN regexp_matches(t, ' \(([0-9]{4})\)$')
            THEN regexp_replace(regexp_extract(t, '^([\s\S]*) \([0-9]{4}\)$', 1), '^\s+|\s+$', '', 'g')
            ELSE t END AS name,
       CASE WHEN regexp_matches(t, ' \(([0-9]{4})\)$')
            THEN CAST(regexp_extract(t, ' \(([0-9]{4})\)$', 1) AS INTEGER) END AS year
FROM t"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(DISTINCT movieId) AS n_ids, list_sort(list(DISTINCT movieId)) AS movie_ids
FROM movies WHERE title IS NOT NULL
GROUP BY title HAVING count(DISTINCT movieId) >= 2"""

GENRE_COOCCURRENCE_SQL = "WITH " + GENRES_CTE.lstrip(",\n") + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.movieId) AS n_movies
FROM movie_genres a JOIN movie_genres b ON a.movieId = b.movieId AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

DISTINCT_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS copies
FROM ratings GROUP BY userId, movieId, rating, timestamp"""

APPROX_MEDIAN_RATING_PER_MOVIE_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT movieId, count(*) AS n, quantile_disc(rating, 0.5) AS p50, quantile_disc(rating, 0.9) AS p90
FROM typed WHERE rating IS NOT NULL AND movieId IS NOT NULL AND movieId <> ''
GROUP BY movieId"""

EXACT_DISTINCT_RATERS_PER_MOVIE_SQL = """
SELECT movieId, count(DISTINCT userId) AS n_raters, count(*) AS n_rows
FROM ratings WHERE movieId IS NOT NULL AND movieId <> ''
GROUP BY movieId"""

APPROX_TOP_MOVIES_SQL = """
SELECT movieId, count(*) AS est_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, movieId ASC) AS INTEGER) AS rank
FROM ratings WHERE movieId IS NOT NULL AND movieId <> ''
GROUP BY movieId
ORDER BY est_count DESC, movieId ASC
LIMIT 100"""

NORMALIZED_TITLE_SUMMARY_SQL = "WITH " + JOINED_CTE + """
SELECT regexp_replace(trim(lower(nfc_normalize(title)), ' \t\n\r'), '\\s+', ' ', 'g') AS norm_title,
       count(timestamp) AS qty_ratings, avg(rating) AS avg_rating, count(DISTINCT title) AS spellings
FROM joined WHERE title IS NOT NULL
GROUP BY 1"""

RATINGS_QUARANTINE_SQL = r"""
WITH r AS (
  SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS rs, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS ts
  FROM ratings
), checked AS (
  SELECT userId, movieId, rating, timestamp,
    movieId IS NULL OR movieId = '' OR movieId NOT IN (SELECT movieId FROM movies) AS bad_movie,
    NOT coalesce(regexp_full_match(rs, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 AND TRY_CAST(rs AS DOUBLE) BETWEEN 0.5 AND 5.0
                 AND TRY_CAST(rs AS DOUBLE) * 2 = floor(TRY_CAST(rs AS DOUBLE) * 2), false) AS bad_rating,
    NOT coalesce(regexp_full_match(ts, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 AND trunc(TRY_CAST(ts AS DOUBLE)) BETWEEN 788918400 AND 1735689599, false) AS bad_time
  FROM r
)
SELECT userId, movieId, rating, timestamp,
  list_filter([CASE WHEN bad_movie THEN 'unknown_movie' END,
               CASE WHEN bad_rating THEN 'bad_rating' END,
               CASE WHEN bad_time THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS reasons
FROM checked WHERE bad_movie OR bad_rating OR bad_time"""

RATING_SESSIONS_SQL = "WITH " + TYPED_RATINGS_CTE + """,
ordered AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR epoch(timestamp) - epoch(lag(timestamp) OVER w) > 1800
                 THEN 1 ELSE 0 END AS new
  FROM typed WHERE timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY timestamp)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM ordered)
SELECT userId, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_ratings,
       count(DISTINCT CASE WHEN movieId <> '' THEN movieId END) AS n_movies
FROM numbered GROUP BY userId, sid"""

RATINGS_LATE_ARRIVALS_SQL = "WITH " + TYPED_RATINGS_CTE.replace("FROM ratings", "FROM (SELECT row_number() OVER () AS rn, * FROM ratings)").replace("SELECT userId, movieId,", "SELECT rn, userId, movieId,") + """,
prior AS (SELECT *, max(timestamp) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM typed)
SELECT userId, movieId, rating, timestamp, CAST(epoch(pm) - epoch(timestamp) AS BIGINT) AS lateness_seconds
FROM prior WHERE timestamp IS NOT NULL AND epoch(pm) - epoch(timestamp) > 86400"""

RATING_RETENTION_SQL = "WITH " + TYPED_RATINGS_CTE + """,
raters AS (SELECT userId, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM typed WHERE timestamp IS NOT NULL GROUP BY userId)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS cohort, count(*) AS n_raters,
       avg(CASE WHEN last_ts >= first_ts + INTERVAL 30 DAYS THEN 1.0 ELSE 0.0 END) AS share_30d,
       avg(CASE WHEN last_ts >= first_ts + INTERVAL 90 DAYS THEN 1.0 ELSE 0.0 END) AS share_90d,
       avg(CASE WHEN last_ts >= first_ts + INTERVAL 365 DAYS THEN 1.0 ELSE 0.0 END) AS share_365d
FROM raters GROUP BY date_trunc('month', first_ts)"""

LATEST_RATING_PER_USER_MOVIE_SQL = "WITH " + TYPED_RATINGS_CTE + """
SELECT userId, movieId, rating, timestamp, count(*) OVER (PARTITION BY userId, movieId) AS n_versions
FROM typed WHERE movieId IS NOT NULL AND movieId <> '' AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC NULLS LAST) = 1"""

# --------------------------------------------------------------------------
# Typing and loading.


def type_ratings(raw: DataFrame) -> DataFrame:
    """Raw text ratings to ``userId, movieId, rating double, timestamp``.

    Ids are copied unchanged.  The rating must be a plain decimal number
    (surrounding white space ignored), else NULL.  The timestamp text is
    epoch seconds, the fraction dropped, else NULL.  No row is removed.
    """
    return raw.select(
        F.col("userId"),
        F.col("movieId"),
        as_double("rating").alias("rating"),
        epoch_to_timestamp("timestamp").alias("timestamp"),
    )


def typed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return type_ratings(read_text_table(spark, folder, "ratings"))


def movies_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "movies")


def store_tables(movies: DataFrame, ratings: DataFrame, target: str) -> tuple[str, str]:
    """Write the movies and typed ratings tables below ``target``, replacing both."""
    movies_path, ratings_path = f"{target}/movies", f"{target}/ratings"
    movies.write.mode("overwrite").parquet(movies_path)
    ratings.write.mode("overwrite").parquet(ratings_path)
    return movies_path, ratings_path


def load_ratings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read raw movies and ratings as text, type the ratings, store both tables.

    Returns the stored ratings table.  A rerun replaces both tables with the
    same content.
    """
    use_utc(spark)
    target = target or fresh_path(spark, "ratings_store")
    _, ratings_path = store_tables(movies_table(spark, folder), typed_ratings(spark, folder), target)
    return spark.read.parquet(ratings_path)


# --------------------------------------------------------------------------
# Title-keyed reports.


def joinable(ratings: DataFrame) -> DataFrame:
    """Ratings whose movieId can match a movie (non-NULL, non-empty)."""
    return ratings.where(F.col("movieId").isNotNull() & (F.col("movieId") != ""))


def title_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-title partial sums of joined ratings, plus the number of movie ids.

    Each rating joins every movie row with an equal movieId; titles shared by
    several movies form one group and a NULL title is a group of its own.
    """
    per_movie = rating_totals(joinable(ratings), ["movieId"])
    joined = per_movie.join(movies.select("movieId", "title"), "movieId", "inner")
    return joined.groupBy("title").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_timed").alias("qty_ratings"),
        F.sum("n_rated").alias("n_rated"),
        F.sum("sum_rating").alias("sum_rating"),
        F.countDistinct("movieId").alias("n_movies"),
    )


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the most timed ratings, and their mean rating.

    Ties go to the title in ascending order, NULL last.
    """
    totals = title_totals(ratings, movies).select(
        "title", F.col("qty_ratings").cast("bigint").alias("qty_ratings"), mean_of("sum_rating", "n_rated").alias("avg_rating")
    )
    return top_k(totals, [F.col("qty_ratings").desc(), F.col("title").asc_nulls_last()], k)


def most_rated_titles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most-rated titles with their count of timed ratings and mean rating."""
    return most_rated(typed_ratings(spark, folder), movies_table(spark, folder), k)


def title_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts and mean for every title (the full table behind the top ten)."""
    totals = title_totals(typed_ratings(spark, folder), movies_table(spark, folder))
    return totals.select(
        "title",
        F.col("qty_ratings").cast("bigint").alias("qty_ratings"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        mean_of("sum_rating", "n_rated").alias("avg_rating"),
        F.col("n_movies").cast("bigint").alias("n_movies"),
    )


def top_titles_by_mean(spark: SparkSession, folder: str, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """The k best-rated titles by mean, among titles with at least ``min_ratings`` ratings."""
    totals = title_totals(typed_ratings(spark, folder), movies_table(spark, folder))
    rated = totals.where(F.col("n_rated") >= min_ratings).select(
        "title", F.col("n_rated").cast("bigint").alias("n_rated"), mean_of("sum_rating", "n_rated").alias("avg_rating")
    )
    return top_k(rated, [F.col("avg_rating").desc(), F.col("n_rated").desc(), F.col("title").asc_nulls_last()], k)


def normalized_title_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts per title after folding case, spacing and Unicode form.

    Titles are folded after grouping by raw title, so the Python folding
    function sees each distinct title once.
    """
    movies = movies_table(spark, folder).where(F.col("title").isNotNull())
    totals = title_totals(typed_ratings(spark, folder), movies)
    folded = totals.withColumn("norm_title", fold_title("title"))
    return folded.groupBy("norm_title").agg(
        F.sum("qty_ratings").cast("bigint").alias("qty_ratings"),
        mean_of(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating"),
        F.count(F.lit(1)).alias("spellings"),
    )


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts, mean and first/last rating time per movie id, unrated movies included."""
    ratings = joinable(typed_ratings(spark, folder))
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("timestamp").alias("qty_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"),
    )
    movies = movies_table(spark, folder).select("movieId", "title")
    return movies.join(per_movie, "movieId", "left").select(
        "movieId",
        "title",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("qty_ratings", F.lit(0)).cast("bigint").alias("qty_ratings"),
        "avg_rating",
        "first_rated",
        "last_rated",
    )


# --------------------------------------------------------------------------
# Genre reports.


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie row, genre)."""
    return movies.select("movieId", "title", F.explode(split_genres("genres")).alias("genre"))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean per genre; a movie counts for each of its genres."""
    per_movie = rating_totals(joinable(typed_ratings(spark, folder)), ["movieId"])
    genres = movie_genres(movies_table(spark, folder))
    joined = genres.join(per_movie, "movieId", "left")
    return joined.groupBy("genre").agg(
        F.countDistinct("movieId").alias("n_movies"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_ratings"),
        mean_of(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating"),
    )


def genre_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings count and mean rating per genre and calendar year of rating."""
    ratings = joinable(typed_ratings(spark, folder)).where(F.col("timestamp").isNotNull())
    per_movie_year = rating_totals(ratings.withColumn("year", F.year("timestamp")), ["movieId", "year"])
    genres = movie_genres(movies_table(spark, folder))
    joined = genres.join(per_movie_year, "movieId", "inner")
    return joined.groupBy("genre", "year").agg(
        F.sum("n_rows").cast("bigint").alias("n_ratings"),
        mean_of(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_rating"),
    )


def top_movies_per_genre(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most-rated movies within each genre, ranked (ties by movieId text)."""
    per_movie = rating_totals(joinable(typed_ratings(spark, folder)), ["movieId"])
    genres = movie_genres(movies_table(spark, folder))
    joined = genres.join(per_movie, "movieId", "inner").select(
        "genre",
        "movieId",
        "title",
        F.col("n_rows").cast("bigint").alias("n_ratings"),
        mean_of("sum_rating", "n_rated").alias("avg_rating"),
    )
    ranked = top_k_per_group(joined, ["genre"], [F.col("n_ratings").desc(), F.col("movieId").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movieId", "title", "n_ratings", "avg_rating")


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How many movies hold each unordered pair of different genres.

    Pairs are built inside each movie's own (short, de-duplicated) genre
    list with array functions, so no join or shuffle is needed before the
    final count.
    """
    movies = movies_table(spark, folder)
    g = F.array_sort(split_genres("genres"))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    exploded = movies.select("movieId", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.countDistinct("movieId").alias("n_movies")
    )


# --------------------------------------------------------------------------
# Rater and time reports.


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, raters, rated movies and mean rating per UTC calendar year."""
    ratings = typed_ratings(spark, folder).where(F.col("timestamp").isNotNull())
    return ratings.groupBy(F.year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("userId").alias("n_users"),
        F.countDistinct(F.when(F.col("movieId") != "", F.col("movieId"))).alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of rating values; unreadable ratings form the NULL row."""
    counts = stored(typed_ratings(spark, folder).groupBy("rating").agg(F.count(F.lit(1)).alias("n")), "rating_counts")
    return counts.select("rating", "n", (F.col("n") / counts.select(F.sum("n")).scalar()).alias("share"))


def movie_monthly_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and month: that month's ratings and the running total so far."""
    ratings = joinable(typed_ratings(spark, folder)).where(F.col("timestamp").isNotNull())
    monthly = ratings.groupBy("movieId", F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_month"), F.avg("rating").alias("avg_month")
    )
    # One row per movie and month: each window partition is bounded by the months covered.
    w = Window.partitionBy("movieId").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("movieId", "month", "n_month", F.sum("n_month").over(w).cast("bigint").alias("n_total"), "avg_month")


def user_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater: ratings, movies, mean rating, first and last time, active days."""
    ratings = typed_ratings(spark, folder)
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct(F.when(F.col("movieId") != "", F.col("movieId"))).alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"),
        F.countDistinct(F.to_date("timestamp")).alias("active_days"),
    )


def ratings_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every timed rating beside what its movie and its rater had received and given until then.

    Ratings that break with the past stand out, and no figure depends on later
    ratings.
    """
    rows = stored(joinable(typed_ratings(spark, folder)).where(F.col("timestamp").isNotNull()), "timed_ratings")
    beside = with_earlier_mean(rows, "movieId", "timestamp", "rating", "movie_n", "movie_avg")
    return with_earlier_mean(beside, "userId", "timestamp", "rating", "user_n", "user_avg", events=rows)


def rating_retention(spark: SparkSession, folder: str, horizons: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Share of raters still rating 30, 90 and 365 days after their first rating, per first-rating month.

    A rater counts as retained at a horizon when any of their timed ratings
    is at least that many days after their first one.  Two aggregations:
    first and last time per rater, then shares per cohort month.
    """
    ratings = typed_ratings(spark, folder).where(F.col("timestamp").isNotNull())
    raters = ratings.groupBy("userId").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    kept = {
        f"share_{h}d": F.avg(F.when(F.col("_last") >= F.col("_first") + F.expr(f"INTERVAL {h} DAYS"), 1.0).otherwise(0.0))
        for h in horizons
    }
    return raters.groupBy(F.trunc(F.to_date("_first"), "month").alias("cohort")).agg(
        F.count(F.lit(1)).alias("n_raters"), *[c.alias(name) for name, c in kept.items()]
    )


# --------------------------------------------------------------------------
# Catalogue checks.


def movie_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Split each title into a bare name and the ``(YYYY)`` year at its end."""
    movies = movies_table(spark, folder)
    t = strip_ws("title")
    pattern = r"(?s)^(.*) \(([0-9]{4})\)$"
    has_year = t.rlike(pattern)
    return movies.select(
        "movieId",
        F.when(has_year, strip_ws(F.regexp_extract(t, pattern, 1))).otherwise(t).alias("name"),
        F.when(has_year, F.regexp_extract(t, pattern, 2).cast("int")).alias("year"),
    )


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by two or more movie ids, with the sorted list of those ids."""
    movies = movies_table(spark, folder).where(F.col("title").isNotNull())
    grouped = movies.groupBy("title").agg(
        F.countDistinct("movieId").alias("n_ids"), F.array_sort(F.collect_set("movieId")).alias("movie_ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ratings with exact repeats collapsed; ``copies`` counts them."""
    raw = read_text_table(spark, folder, "ratings")
    row = ["userId", "movieId", "rating", "timestamp"]
    # Few rows repeat: counting before the shuffle would hold a whole part of
    # the input in memory and save nothing.
    return raw.repartition(*row).groupBy(*row).agg(F.count(F.lit(1)).alias("copies"))


# --------------------------------------------------------------------------
# Validation.

VALID_FROM = 788918400  # 1995-01-01 00:00:00 UTC
VALID_TO = 1735689599  # 2024-12-31 23:59:59 UTC


def quarantine_reasons(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw ratings with the list of checks each row fails (empty when it passes).

    Checks, in order: ``unknown_movie`` (movieId NULL, empty or not in the
    catalogue), ``bad_rating`` (not a plain decimal, outside 0.5..5.0 or not
    a multiple of 0.5), ``bad_timestamp`` (not decimal seconds, or outside
    1995-01-01..2024-12-31 UTC).
    """
    known = movies.select("movieId").distinct().withColumn("_known", F.lit(True))
    checked = raw.join(known, "movieId", "left")
    value = as_double("rating")
    secs = epoch_seconds("timestamp")
    bad_movie = F.col("_known").isNull() | (F.col("movieId") == "")
    good_rating = value.between(0.5, 5.0) & ((value * 2) == F.floor(value * 2))
    bad_rating = ~F.coalesce(good_rating, F.lit(False))
    bad_time = ~F.coalesce(secs.between(VALID_FROM, VALID_TO), F.lit(False))
    reasons = F.filter(
        F.array(
            F.when(bad_movie, F.lit("unknown_movie")),
            F.when(bad_rating, F.lit("bad_rating")),
            F.when(bad_time, F.lit("bad_timestamp")),
        ),
        lambda x: x.isNotNull(),
    )
    return checked.select("userId", "movieId", "rating", "timestamp", reasons.alias("reasons"))


def ratings_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split raw ratings into a clean table and a quarantine table with reasons.

    Both tables are replaced on each run; the quarantined rows are returned.
    """
    use_utc(spark)
    target = target or fresh_path(spark, "ratings_validation")
    raw = read_text_table(spark, folder, "ratings")
    checked = quarantine_reasons(raw, movies_table(spark, folder))
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    # One pass writes both tables, split by status as a partition column.
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{target}/checked")
    stored = spark.read.parquet(f"{target}/checked")
    clean = stored.where(F.col("status") == "clean").drop("status", "reasons")
    type_ratings(clean).write.mode("overwrite").parquet(f"{target}/clean")
    return stored.where(F.col("status") == "quarantine").drop("status")


# --------------------------------------------------------------------------
# Sketches: fixed memory per group, merged across tasks.


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str, log_registers: int = 13) -> DataFrame:
    """Estimated distinct raters per movie, exact row count.

    The sketches stay as small as the ids themselves for rarely rated movies
    and never exceed 2 ** ``log_registers`` bytes (standard error 1 %).
    """
    raw = joinable(read_text_table(spark, folder, "ratings"))
    return raw.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", log_registers)).alias("n_raters"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_median_rating_per_movie(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile rating per movie (rank error n/accuracy)."""
    ratings = joinable(typed_ratings(spark, folder)).where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    agg = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("movieId", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_movies(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most-rated movie ids with their counts, in one aggregation pass.

    Counts are combined map-side, so each task sends one partial count per
    movie it saw; the counts are exact, which is within any error bound.
    """
    raw = joinable(read_text_table(spark, folder, "ratings"))
    counts = raw.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_count"))
    top = top_k(counts, [F.col("est_count").desc(), F.col("movieId").asc()], k)
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.orderBy(F.col("est_count").desc(), F.col("movieId").asc())
    return top.select("movieId", "est_count", F.row_number().over(w).cast("int").alias("rank"))



# --------------------------------------------------------------------------
# Order-dependent jobs.


def rating_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each rater's ratings grouped into sessions split by gaps over 30 minutes."""
    ratings = typed_ratings(spark, folder).where(F.col("timestamp").isNotNull()).select("userId", "movieId", "timestamp")
    rows = sessionize(ratings, "userId", "timestamp", gap_seconds, out="session_start")
    return rows.groupBy("userId", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct(F.when(F.col("movieId") != "", F.col("movieId"))).alias("n_movies"),
    )


def late_arrivals(scan: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Rows whose time is more than ``threshold_seconds`` before an earlier row of the same file.

    ``scan`` is a direct scan of raw ratings; stored order comes from each
    file's row index.
    """
    raw = scan.select(
        *[F.col(c).cast("string").alias(c) for c in ("userId", "movieId", "rating", "timestamp")],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    typed = raw.select(
        "_file",
        "_row",
        "userId",
        "movieId",
        as_double("rating").alias("rating"),
        epoch_to_timestamp("timestamp").alias("timestamp"),
    )
    secs = typed.withColumn("_s", F.unix_seconds("timestamp"))
    prior = prior_max(secs, "_file", "_row", "_s", out="_prior")
    lateness = F.col("_prior") - F.col("_s")
    return prior.where(F.col("_s").isNotNull() & (lateness > threshold_seconds)).select(
        "userId", "movieId", "rating", "timestamp", lateness.cast("bigint").alias("lateness_seconds")
    )


def ratings_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that arrive after rows at least a day newer, in stored order per file."""
    use_utc(spark)
    return late_arrivals(read_table(spark, folder, "ratings"))


# --------------------------------------------------------------------------
# Current state per (user, movie).


def _reduce_latest(rows: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the best version and the number of versions.

    Accepts raw typed rows or already-reduced rows (both carry ``_best`` and
    ``_n`` once reduced), so the reduction can be re-applied after a union.
    """
    if "_best" not in rows.columns:
        best = F.struct(
            F.col("timestamp").alias("t"), F.col("rating").isNotNull().alias("has"), F.col("rating").alias("r")
        )
        rows = rows.select("userId", "movieId", best.alias("_best"), F.lit(1).cast("bigint").alias("_n"))
    return rows.groupBy("userId", "movieId").agg(F.max("_best").alias("_best"), F.sum("_n").cast("bigint").alias("_n"))


def _publish_latest(stored: DataFrame) -> DataFrame:
    return stored.select(
        "userId", "movieId", F.col("_best.r").alias("rating"), F.col("_best.t").alias("timestamp"), F.col("_n").alias("n_versions")
    )


def latest_ratings_table(spark: SparkSession, path: str) -> CurrentStateTable:
    """The current-state table of ratings keyed by (userId, movieId) at ``path``."""
    return CurrentStateTable(spark, path, ["userId", "movieId"], _reduce_latest, _publish_latest)


def mergeable_ratings(typed: DataFrame) -> DataFrame:
    """Typed ratings that can enter the current-state table."""
    return joinable(typed).where(F.col("timestamp").isNotNull())


def fingerprint(df: DataFrame) -> str:
    """A content hash of a frame (row count and an order-free sum of row hashes).

    The hash function skips NULLs, so their places are hashed as well.
    """
    row = df.select(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns, *[df[c].isNull() for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def latest_rating_per_user_movie(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Upsert the ratings into the current-state table and return it.

    The whole table is merged as one batch, identified by its content; a
    repeated call finds the batch in the log and leaves the table unchanged.
    Without an explicit ``state`` path, the table lives in a folder named by
    the input's content, so different inputs never share state.
    """
    use_utc(spark)
    batch = mergeable_ratings(typed_ratings(spark, folder))
    batch_id = f"ratings-{fingerprint(read_text_table(spark, folder, 'ratings'))}"
    tag = hashlib.sha1(f"{folder}|{batch_id}".encode("utf-8")).hexdigest()[:16]
    table = latest_ratings_table(spark, state or work_path(spark, "latest_ratings", tag))
    table.merge(batch, batch_id)
    return table.read()
