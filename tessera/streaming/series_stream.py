"""Daily increments kept current while each day's long rows arrive.

Rows of the typed long table land in batches of whole days, in index order.
The state holds the last running totals of every series (location).  Each
micro-batch puts them before its new rows, so that one window gives the
increments of all series at once, and then stores the state for the next one.
Rows and state are written under the batch id: a batch that was interrupted
reads the state before it again and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.timeseries import cumulative_to_delta
from tessera.session import use_utc
from tessera.streaming.common import BATCH_COLUMN, read_partials, run_batches, stream_files

SERIES_KEY = ["Province_and_State", "Country"]
TYPED_SCHEMA = (
    "index bigint, Province_and_State string, Country string, Lat double, Long double, "
    "Date timestamp, Confirmed int, Death int"
)
OUTPUT_SCHEMA = (
    "index bigint, Province_and_State string, Country string, Date timestamp, "
    "Confirmed int, Death int, Confirm_today int, Death_today int"
)
STATE_SCHEMA = "Province_and_State string, Country string, Confirmed int, Death int"


def advance_series(rows: DataFrame, last: DataFrame) -> DataFrame:
    """Increments of the new rows, continuing from each series' ``last`` totals."""
    both = rows.withColumn("_new", F.lit(True)).unionByName(last.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    increments = {"Confirmed": "Confirm_today", "Death": "Death_today"}
    return cumulative_to_delta(both, increments, ["_new", "Date", "index"], SERIES_KEY).where("_new").drop("_new")


def last_totals(rows: DataFrame, last: DataFrame) -> DataFrame:
    """The totals of each series' last row, or the ``last`` ones where no row is new."""
    totals = F.struct("Confirmed", "Death")
    new = rows.groupBy(*SERIES_KEY).agg(F.max_by(totals, F.struct("Date", "index")).alias("_t"), F.lit(True).alias("_new"))
    both = new.unionByName(last.select(*SERIES_KEY, totals.alias("_t"), F.lit(False).alias("_new")))
    return both.groupBy(*SERIES_KEY).agg(F.max_by("_t", "_new").alias("_t")).select(*SERIES_KEY, "_t.*")


def series_stream_increments(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Append each landed day's increments to ``root/increments``; returns the table so far."""
    use_utc(spark)

    def of_batch(table: str, batch_id: int) -> str:
        return f"{root}/{table}/{BATCH_COLUMN}={batch_id:012d}"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = session.read.schema(STATE_SCHEMA).parquet(of_batch("totals", batch_id - 1)) if batch_id else session.createDataFrame([], STATE_SCHEMA)
        done = of_batch("increments", batch_id)
        advance_series(batch.drop("Lat", "Long"), last).write.mode("overwrite").parquet(done)
        rows = session.read.schema(OUTPUT_SCHEMA).parquet(done)
        last_totals(rows, last).write.mode("overwrite").parquet(of_batch("totals", batch_id))

    run_batches(stream_files(spark, landing, TYPED_SCHEMA), f"{root}/checkpoint", write)
    return read_partials(spark, f"{root}/increments", OUTPUT_SCHEMA).drop(BATCH_COLUMN)
