"""Jobs whose point is a sink or a source: CSV and database round trips, and
the two daily pipelines from raw files to reports.

Exports are written below the session's shared folder (``spark.checkpoint.dir``)
unless a target is given, and every write replaces its target, so a rerun on
the same input leaves the same files.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.timeseries import cumulative_to_delta
from tessera.plans import purchases as purchase_jobs
from tessera.plans import ratings as rating_jobs
from tessera.plans import series as series_jobs
from tessera.session import fresh_path, stored, use_utc
from tessera.sources.csv import read_csv_dataset, read_csv_inferred, write_csv, write_single_csv
from tessera.sources.csv_records import read_large_csv
from tessera.sources.jdbc import even_ranges, read_jdbc, read_partitioned, stage_indexed, write_jdbc, write_partitioned
from tessera.sources.landing import land_csv
from tessera.sources.tables import read_text_table
from tessera.sources.urls import read_csv_urls

MOVIES_SCHEMA = "movieId string, title string, genres string"
RATINGS_SCHEMA = "userId string, movieId string, rating double, timestamp timestamp"
REPORT_SCHEMA = "title string, qty_ratings bigint, avg_rating double"

# An embedded database that lives inside this process; on a cluster pass
# the URL of a shared database instead.
LOCAL_DATABASE = "jdbc:derby:memory:tessera;create=true"
LOCAL_DATABASE_PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}

MOVIES_CSV_ROUNDTRIP_SQL = "SELECT movieId, title, genres FROM movies"


def movies_csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the movie catalogue as CSV with a header (replacing the folder) and read it back as text."""
    target = target or fresh_path(spark, "movies_csv")
    write_csv(read_text_table(spark, folder, "movies"), target)
    return read_csv_dataset(spark, target, MOVIES_SCHEMA)


def multiline_import(spark: SparkSession, file: str, schema: str = MOVIES_SCHEMA) -> DataFrame:
    """Load one large CSV file whose values hold line breaks, in parallel.

    ``line`` is the line of the file where each record starts.
    """
    rows = read_large_csv(spark, file, schema)
    return rows.select(F.col("_line").alias("line"), *[c for c in rows.columns if c not in ("_file", "_line")])


def ratings_store_roundtrip(
    spark: SparkSession, folder: str, url: str = LOCAL_DATABASE, props: dict | None = None, table: str = "ratings", ranges: int = 8
) -> DataFrame:
    """Replace a database table with the typed ratings and read it back in ``ranges`` parallel ranges."""
    use_utc(spark)
    props = props or LOCAL_DATABASE_PROPS
    typed = rating_jobs.typed_ratings(spark, folder)
    write_partitioned(typed, url, table, props, ranges)
    return read_partitioned(spark, url, table, props, ranges).select(
        "userId", "movieId", F.col("rating").cast("double"), F.col("timestamp").cast("timestamp")
    )


def ratings_store_even_ranges(
    spark: SparkSession, folder: str, url: str = LOCAL_DATABASE, props: dict | None = None, table: str = "ratings_by_time", ranges: int = 16
) -> DataFrame:
    """Replace a database table with the typed ratings and read it back in time ranges of similar size.

    Each range is one query and one task.  Returns the first and last time and
    the rows of each, numbered by time; rows without a time are range 0.
    """
    use_utc(spark)
    props = props or LOCAL_DATABASE_PROPS
    typed = stored(rating_jobs.typed_ratings(spark, folder), "typed_ratings")
    write_jdbc(typed, url, table, props)
    back = spark.read.jdbc(url, table, predicates=even_ranges(typed, "timestamp", ranges), properties=props)
    read = back.select("timestamp", F.spark_partition_id().alias("part")).groupBy("part")
    read = read.agg(F.min("timestamp").alias("from_time"), F.max("timestamp").alias("to_time"), F.count(F.lit(1)).alias("n_rows"))
    # One row per range from here on.
    number = F.row_number().over(Window.orderBy(F.col("from_time").asc_nulls_last()))
    return read.select(F.when(F.col("from_time").isNull(), 0).otherwise(number).cast("int").alias("range_no"), "from_time", "to_time", "n_rows")


def ratings_report(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Daily job: raw movies and ratings -> stored typed tables -> one-file top-k report.

    The report is one CSV file with a header, rows in rank order, replacing
    any earlier report.  Returns the report as read back.
    """
    use_utc(spark)
    root = out or fresh_path(spark, "ratings_report")
    movies_path, ratings_path = rating_jobs.store_tables(
        rating_jobs.movies_table(spark, folder), rating_jobs.typed_ratings(spark, folder), f"{root}/tables"
    )
    report = rating_jobs.most_rated(spark.read.parquet(ratings_path), spark.read.parquet(movies_path), k)
    write_single_csv(report, f"{root}/report")
    return read_csv_dataset(spark, f"{root}/report", REPORT_SCHEMA)


def series_report(spark: SparkSession, folder: str, country: str = "Thailand", out: str | None = None) -> DataFrame:
    """Daily job: wide files -> staged long table -> global export -> country export.

    Each stage replaces its output.  The country export is computed from the
    global export read back with its declared schema.  Returns the country
    export as read back.
    """
    root = out or fresh_path(spark, "series_report")
    staged = series_jobs.stage_series(spark, folder, f"{root}/staged")
    write_csv(series_jobs.type_staged(staged), f"{root}/global")
    typed = read_csv_dataset(spark, f"{root}/global", series_jobs.TYPED_SCHEMA)
    result = series_jobs.country_increments(typed, country)
    write_csv(result, f"{root}/country")
    return read_csv_dataset(spark, f"{root}/country", result.schema)


def wide_series_from_urls(spark: SparkSession, sources: dict[str, str], schema) -> DataFrame:
    """The wide measure files at ``{measure: url}``, one task per URL.

    ``schema`` declares the files' columns (ids, then one bigint column per
    day).  Adds ``measure`` and the row's file position ``pos``.
    """
    return read_csv_urls(spark, sources, schema)


def published_series(spark: SparkSession, sources: dict[str, str], schema, country: str = "Thailand", out: str | None = None) -> DataFrame:
    """Daily job: measure files at ``{measure: url}`` -> global export -> country export.

    Takes any number of measures; the first gives the locations and days.
    Every file is fetched once.  Both exports are CSV with a header and
    replace the earlier ones; the country export adds the daily increment of
    each measure.  Returns the global export as read back.
    """
    use_utc(spark)
    root = out or fresh_path(spark, "published_series")
    files = stored(wide_series_from_urls(spark, sources, schema), "fetched")
    wide = {name: files.where(F.col("measure") == name).drop("measure") for name in sources}
    typed = series_jobs.type_staged(series_jobs.stage(wide, position="pos"))
    write_csv(typed, f"{root}/global")
    typed = read_csv_dataset(spark, f"{root}/global", typed.schema)
    increments = {name: f"{name}_today" for name in sources}
    write_csv(cumulative_to_delta(typed.where(F.col("Country") == country), increments, ["Date", "index"], series_jobs.SERIES_KEY), f"{root}/country")
    return typed


NUMBERED_MOVIES_STAGE_SQL = "SELECT CAST(row_number() OVER (ORDER BY movieId) - 1 AS BIGINT) AS index, movieId, title, genres FROM movies"


def purchases_csv_inferred(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the raw purchase log as CSV and read it back with inferred column types."""
    target = target or fresh_path(spark, "purchases_csv")
    write_csv(read_text_table(spark, folder, "purchases"), target)
    return read_csv_inferred(spark, target)


def numbered_movies_stage(
    spark: SparkSession, folder: str, url: str = LOCAL_DATABASE, props: dict | None = None, table: str = "movies_stage", ranges: int = 4
) -> DataFrame:
    """Replace a staging table with the catalogue and a leading 0-based ``index`` in movieId order.

    Reads the table back in ``ranges`` parallel ranges of the index.
    """
    props = props or LOCAL_DATABASE_PROPS
    movies = read_text_table(spark, folder, "movies")
    stage_indexed(movies, url, table, props, ["movieId"])
    n = movies.count()
    back = read_jdbc(spark, url, table, props, column="index", lower=0, upper=max(n, 1), partitions=ranges)
    return back.select(F.col("index").cast("bigint").alias("index"), "movieId", "title", "genres")


def _stored_size(df: DataFrame, output: str) -> DataFrame:
    nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
    return df.agg(F.lit(output).alias("output"), F.count(F.lit(1)).alias("n_rows"), reduce(add, nulls).alias("n_nulls"))


def daily_run(spark: SparkSession, files: str, out: str) -> DataFrame:
    """The three daily jobs from raw CSV files to their stored outputs.

    ``files`` holds ``<table>.csv`` with a header for movies, ratings,
    purchases, confirmed_wide and deaths_wide.  Everything is written below
    ``out`` and replaced by the next run.  Returns one row per output with
    the rows and NULL cells read back from it.
    """
    use_utc(spark)
    folder = f"{out.rstrip('/')}/raw"
    land_csv(spark, files, folder)
    report = ratings_report(spark, folder, f"{out}/ratings")
    clean = purchase_jobs.clean_purchases(spark, folder, f"{out}/purchases")
    country = series_jobs.country_daily_increments(spark, folder, out=f"{out}/series")
    outputs = {
        "movies": spark.read.parquet(f"{out}/ratings/tables/movies"),
        "ratings": spark.read.parquet(f"{out}/ratings/tables/ratings"),
        "most_rated_titles": report,
        "clean_purchases": clean,
        "type_series": read_csv_dataset(spark, f"{out}/series/global", series_jobs.TYPED_SCHEMA),
        "country_daily_increments": country,
    }
    return reduce(DataFrame.unionByName, [_stored_size(df, name) for name, df in outputs.items()])
