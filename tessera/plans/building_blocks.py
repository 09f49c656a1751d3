"""Each building block applied to a whole table.

These small jobs run one operator or column function over a full input
table, so each block is exercised at table scale and can be compared with a
SQL statement of the same result (the ``*_SQL`` constants).  Job functions
take ``(spark, folder)`` like every other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tessera.functions import columns as fn
from tessera.operators import analytics, cleaning, reshape, timeseries
from tessera.plans import purchases as purchase_jobs
from tessera.plans import ratings as rating_jobs
from tessera.plans import series as series_jobs
from tessera.session import use_utc
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table, read_text_table

ship_by_value(__name__)

# ---------------------------------------------------------------- SQL

RENAME_PURCHASE_COLUMNS_SQL = "SELECT timestamp, user_id AS buyer_id, item_id, Country AS country, price FROM purchases"
DROP_PRICE_COLUMN_SQL = "SELECT timestamp, user_id, item_id, Country FROM purchases"
CORRECTED_COUNTRY_LAST_SQL = """
SELECT timestamp, user_id, item_id, price, CASE WHEN Country = 'Japane' THEN 'Japan' ELSE Country END AS Country FROM purchases"""
RATINGS_WITH_TITLES_SQL = "SELECT r.*, m.title FROM ratings r JOIN movies m ON r.movieId = m.movieId"
JAPAN_PURCHASES_SQL = "SELECT * FROM purchases WHERE Country = 'Japan'"
CORRECTED_COUNTRIES_SQL = "SELECT item_id, Country, CASE WHEN Country = 'Japane' THEN 'Japan' ELSE Country END AS fixed FROM purchases"
REPAIRED_BUYER_IDS_SQL = """
SELECT item_id, user_id, CASE WHEN user_id IS NULL THEN '00000000' WHEN user_id = 'ca86d17200' THEN 'ca86d172' ELSE user_id END AS fixed
FROM purchases"""
FILLED_PROVINCES_SQL = "SELECT coalesce(Province_State, '-') AS Province_State, Country_Region, Lat, Long FROM confirmed_wide"
FILLED_DEATH_CELLS_SQL = "SELECT Province_State, Country_Region, Lat, Long, coalesce(COLUMNS('^d_'), 0) FROM deaths_wide"
CONFIRMED_LONG_SQL = """
SELECT Province_State, Country_Region, Lat, Long, label AS day, value AS total
FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^d_')))"""
NUMBERED_MOVIES_SQL = "SELECT movieId, title, genres, CAST(row_number() OVER (ORDER BY movieId) - 1 AS BIGINT) AS index FROM movies"
TITLED_RATINGS_SQL = rating_jobs.LOAD_RATINGS_SQL.replace(
    "SELECT userId, movieId, rating, timestamp FROM typed",
    "SELECT t.userId, t.movieId, t.rating, t.timestamp, m.title FROM typed t JOIN movies m ON t.movieId = m.movieId",
)
ALIGNED_MEASURES_SQL = """
WITH c AS (SELECT Province_State, Country_Region, label, v AS Confirmed
           FROM confirmed_wide UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^d_')))),
d AS (SELECT Province_State, Country_Region, label, v AS Death
      FROM deaths_wide UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^d_'))))
SELECT c.Province_State, c.Country_Region, c.label, c.Confirmed, d.Death
FROM c LEFT JOIN d ON c.Province_State IS NOT DISTINCT FROM d.Province_State AND c.Country_Region = d.Country_Region AND c.label = d.label"""
MOVIE_RATING_STATS_SQL = rating_jobs.LOAD_RATINGS_SQL.replace(
    "SELECT userId, movieId, rating, timestamp FROM typed",
    "SELECT movieId, count(*) AS n_rows, count(timestamp) AS n_timed, avg(rating) AS avg_rating FROM typed GROUP BY movieId",
)
TIMED_RATINGS_PER_TITLE_SQL = rating_jobs.JOINED_CTE.join(["WITH ", "\nSELECT title, count(timestamp) AS n_timed FROM joined GROUP BY title"])
MEAN_RATING_PER_USER_SQL = rating_jobs.LOAD_RATINGS_SQL.replace(
    "SELECT userId, movieId, rating, timestamp FROM typed", "SELECT userId, avg(rating) AS avg_rating FROM typed GROUP BY userId"
)
PREVIOUS_TOTALS_SQL = "WITH " + series_jobs.STAGED_CTE + """
SELECT index, Province_and_State, Country, Date, Confirmed,
       lag(Confirmed) OVER (PARTITION BY Province_and_State, Country ORDER BY Date, index) AS prev_confirmed
FROM typed"""
MOVIES_BY_TITLE_SQL = "SELECT * FROM movies ORDER BY title NULLS FIRST, movieId"
PRICIEST_PURCHASES_SQL = """
SELECT * FROM purchases WHERE price IS NOT NULL
ORDER BY price DESC, item_id, user_id NULLS FIRST, timestamp NULLS FIRST, Country NULLS FIRST LIMIT 10"""
TYPED_BY_DERIVED_COLUMNS_SQL = rating_jobs.LOAD_RATINGS_SQL
STRICT_PURCHASE_TIMES_SQL = "SELECT timestamp AS raw, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS parsed FROM purchases"
RATING_VALUES_SQL = r"""
SELECT rating, CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                    THEN CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM ratings"""
WHOLE_PRICES_SQL = "SELECT price, TRY_CAST(trunc(price) AS INTEGER) AS whole FROM purchases"
PURCHASE_TIMES_SQL = "WITH " + purchase_jobs.CLEAN_CTE + "\nSELECT p.timestamp AS raw, c.timestamp FROM (SELECT row_number() OVER () AS rn, * FROM purchases) p JOIN (SELECT row_number() OVER () AS rn, * FROM clean) c USING (rn)"
RATING_TIMES_SQL = rating_jobs.LOAD_RATINGS_SQL.replace(
    "SELECT userId, movieId, rating, timestamp FROM typed",
    "SELECT r.timestamp AS raw, t.timestamp FROM (SELECT row_number() OVER () AS rn, * FROM ratings) r JOIN (SELECT row_number() OVER () AS rn, * FROM typed) t USING (rn)",
).replace("FROM ratings\n)", "FROM (SELECT * FROM ratings)\n)")
FIRST_GENRES_SQL = "SELECT movieId, split_part(genres, '|', 1) AS first_genre FROM movies"
STAGED_DATES_SQL = "WITH " + series_jobs.STAGED_CTE + """
SELECT s.index, s.Date AS label, t.Date AS day FROM staged s JOIN typed t USING (index)"""
ISO_LABELS_SQL = "WITH " + series_jobs.STAGED_CTE + """
SELECT index, Date AS label,
       '20' || split_part(Date, '/', 3) || '-' || lpad(split_part(Date, '/', 1), 2, '0') || '-' || lpad(split_part(Date, '/', 2), 2, '0') AS iso
FROM staged"""
OPEN_CASES_SQL = "WITH " + series_jobs.STAGED_CTE + "\nSELECT index, Confirmed, Death, Confirmed - Death AS gap FROM typed"
GENRE_PIECE_COUNTS_SQL = """
SELECT movieId, CASE WHEN genres IS NULL THEN NULL ELSE CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) END AS n_pieces
FROM movies"""

# ---------------------------------------------------------------- projections and repair


def rename_purchase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename columns in place (``user_id`` -> ``buyer_id``, ``Country`` -> ``country``)."""
    return cleaning.rename_columns(read_table(spark, folder, "purchases"), {"user_id": "buyer_id", "Country": "country"})


def drop_price_column(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a column from the purchase log."""
    return cleaning.drop_columns(read_table(spark, folder, "purchases"), ["price"])


def typed_by_derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the rating and time columns in place with their typed values."""
    use_utc(spark)
    raw = read_text_table(spark, folder, "ratings")
    return cleaning.derive_columns(raw, {"rating": fn.as_double("rating"), "timestamp": fn.epoch_to_timestamp("timestamp")})


def corrected_country_last(spark: SparkSession, folder: str) -> DataFrame:
    """Replace Country with its corrected value and move it to the end."""
    raw = read_table(spark, folder, "purchases")
    return cleaning.replace_column_last(raw, "Country", cleaning.correct_values("Country", {"Japane": "Japan"}))


def ratings_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """All rating columns plus the movie title, through aliased join sides."""
    r = read_text_table(spark, folder, "ratings").alias("r")
    m = read_text_table(spark, folder, "movies").alias("m")
    return cleaning.project_joined(r.join(m, F.col("r.movieId") == F.col("m.movieId")), "r", [F.col("m.title")])


def japan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose Country equals 'Japan' exactly."""
    return cleaning.filter_equals(read_table(spark, folder, "purchases"), "Country", "Japan")


def corrected_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's Country and its corrected value."""
    raw = read_table(spark, folder, "purchases")
    return raw.select("item_id", "Country", cleaning.correct_values("Country", {"Japane": "Japan"}).alias("fixed"))


def repaired_buyer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's buyer id and its repaired value."""
    raw = read_table(spark, folder, "purchases")
    return raw.select("item_id", "user_id", cleaning.repair_ids("user_id", {"ca86d17200": "ca86d172"}, "00000000").alias("fixed"))


def filled_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Location columns with a missing province filled with '-'."""
    wide = read_table(spark, folder, "confirmed_wide").select(*series_jobs.ID_COLUMNS)
    return cleaning.fill_text(wide, ["Province_State"], series_jobs.NO_PROVINCE)


def filled_death_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The deaths table with missing day cells filled with 0."""
    wide = read_table(spark, folder, "deaths_wide")
    return cleaning.fill_numeric(wide, series_jobs.day_columns(wide), 0)


# ---------------------------------------------------------------- reshaping and joins


def confirmed_long(spark: SparkSession, folder: str) -> DataFrame:
    """The confirmed table, one row per location and day column (NULLs kept)."""
    wide = read_table(spark, folder, "confirmed_wide")
    return reshape.wide_to_long(wide, series_jobs.ID_COLUMNS, "day", "total", series_jobs.day_columns(wide))


def numbered_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies numbered from 0 in movieId order, without a single-partition pass."""
    return reshape.add_row_index(read_text_table(spark, folder, "movies"), ["movieId"], "index")


def aligned_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Long confirmed totals with the deaths total of the same location and day attached."""
    def long(table: str, name: str) -> DataFrame:
        wide = read_table(spark, folder, table)
        return reshape.wide_to_long(wide, ["Province_State", "Country_Region"], "label", name, series_jobs.day_columns(wide))

    out = reshape.align_measures(long("confirmed_wide", "Confirmed"), long("deaths_wide", "Death"), "Death", ["Province_State", "Country_Region", "label"])
    return out.select("Province_State", "Country_Region", "label", "Confirmed", "Death")


def titled_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings with the title of every movie row of the same id."""
    return analytics.join_dimension(rating_jobs.typed_ratings(spark, folder), rating_jobs.movies_table(spark, folder), "movieId", ["title"])


# ---------------------------------------------------------------- aggregates, windows, order


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Several named aggregates per movie id in one pass."""
    typed = rating_jobs.typed_ratings(spark, folder)
    return analytics.summarize(
        typed, ["movieId"], [F.count(F.lit(1)).alias("n_rows"), analytics.count_present("timestamp").alias("n_timed"), F.avg("rating").alias("avg_rating")]
    )


def timed_ratings_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Count of ratings with a time per title (non-NULL values only)."""
    rated = rating_jobs.joinable(rating_jobs.typed_ratings(spark, folder))
    per_movie = rated.groupBy("movieId").agg(analytics.count_present("timestamp").alias("n_timed"))
    titled = per_movie.join(rating_jobs.movies_table(spark, folder).select("movieId", "title"), "movieId")
    return titled.groupBy("title").agg(F.sum("n_timed").alias("n_timed"))


def mean_rating_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean rating per rater; NULL when none is readable."""
    return analytics.mean_by(rating_jobs.typed_ratings(spark, folder), ["userId"], "rating", "avg_rating")


def previous_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed series row with the previous day's confirmed total of its location."""
    typed = series_jobs.typed_series(spark, folder)
    out = timeseries.previous_value(typed, {"Confirmed": "prev_confirmed"}, ["Date", "index"], series_jobs.SERIES_KEY)
    return out.select("index", "Province_and_State", "Country", "Date", "Confirmed", "prev_confirmed")


def movies_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue sorted by title (NULL first), then id."""
    return analytics.sort_rows(read_text_table(spark, folder, "movies"), [F.col("title").asc_nulls_first(), F.col("movieId")])


def priciest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-priced purchases (a top-k, not a full sort)."""
    raw = read_table(spark, folder, "purchases").where(F.col("price").isNotNull())
    order = [F.col("price").desc(), F.col("item_id"), F.col("user_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first(), F.col("Country").asc_nulls_first()]
    return analytics.top_k(raw, order, 10)


# ---------------------------------------------------------------- column functions


def rating_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw rating text with its numeric value (NULL when unreadable)."""
    return read_text_table(spark, folder, "ratings").select("rating", fn.as_double("rating").alias("value"))


def whole_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every price truncated to a 32-bit integer (NULL when out of range)."""
    return read_table(spark, folder, "purchases").select("price", fn.as_int("price").alias("whole"))


def purchase_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw purchase time with its typed value."""
    use_utc(spark)
    return read_table(spark, folder, "purchases").select(F.col("timestamp").alias("raw"), fn.as_timestamp("timestamp").alias("timestamp"))


def rating_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw epoch text with its instant."""
    use_utc(spark)
    return read_text_table(spark, folder, "ratings").select(F.col("timestamp").alias("raw"), fn.epoch_to_timestamp("timestamp").alias("timestamp"))


def staged_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged day label with its midnight timestamp."""
    staged = series_jobs.staged_series(spark, folder)
    return staged.select("index", F.col("Date").alias("label"), fn.parse_short_date("Date").alias("day"))


def strict_purchase_times(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase times parsed against one fixed pattern (invalid text gives NULL)."""
    use_utc(spark)
    raw = read_table(spark, folder, "purchases")
    return raw.select(F.col("timestamp").alias("raw"), fn.parse_timestamp("timestamp", "yyyy-MM-dd HH:mm:ss").alias("parsed"))


def first_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The first '|'-separated field of every genres text."""
    movies = read_text_table(spark, folder, "movies")
    return movies.select("movieId", fn.split_field("genres", "|", 0).alias("first_genre"))


def iso_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged day label rewritten as yyyy-MM-dd."""
    staged = series_jobs.staged_series(spark, folder)
    parts = F.split("Date", "/")
    return staged.select("index", F.col("Date").alias("label"), fn.format_iso_date(parts[2], parts[0], parts[1]).alias("iso"))


def open_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed minus deaths on every typed series row (NULL propagates)."""
    typed = series_jobs.typed_series(spark, folder)
    return typed.select("index", "Confirmed", "Death", fn.difference("Confirmed", "Death").alias("gap"))


def _piece_count(genres):
    return None if genres is None else genres.count("|") + 1


def genre_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A user's Python function over a column (Arrow-batched): pieces per genres text."""
    movies = read_text_table(spark, folder, "movies").select("movieId", F.col("genres").alias("n_pieces"))
    return fn.apply_scalar_udf(movies, "n_pieces", _piece_count, IntegerType())
