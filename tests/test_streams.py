"""Streaming jobs: results after a stop and a restart equal the batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tessera.plans import purchases, series
from tessera.streaming import purchases_stream, ratings_stream, series_stream
from tessera.streaming.series_stream import TYPED_SCHEMA


def land(df, landing, chunk, ks):
    for k in ks:
        df.where(chunk == k).coalesce(1).write.mode("overwrite").parquet(f"{landing}/drop={k:04d}")


def run_twice(df, chunk, n, job, tmp_dir):
    landing, root = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "job")
    land(df, landing, chunk, range(n // 2))
    job(landing, root)
    land(df, landing, chunk, range(n // 2, n))
    job(landing, root)
    return job(landing, root)


def test_clean_purchases_stream_exactly_once(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "purchases.parquet"))
    chunk = F.pmod(F.xxhash64(*raw.columns), F.lit(4))
    out = run_twice(raw, chunk, 4, lambda l, r: purchases_stream.clean_purchases_stream(spark, l, r), tmp_dir)
    assert not oracle.diff(out.select(*purchases.cleaned(spark, folder).columns).collect(), oracle.duck_rows(folder, purchases.CLEAN_PURCHASES_SQL)[1])


def test_hourly_revenue_stream_counts_late_rows(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "purchases.parquet"))
    chunk = F.pmod(F.xxhash64(*raw.columns), F.lit(4))
    out = run_twice(raw, chunk, 4, lambda l, r: purchases_stream.hourly_revenue_stream(spark, l, r), tmp_dir)
    assert not oracle.diff(out.collect(), oracle.duck_rows(folder, purchases_stream.HOURLY_REVENUE_SQL)[1])


def test_ratings_daily_counts_stream(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "ratings.parquet"))
    chunk = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    out = run_twice(raw, chunk, 3, lambda l, r: ratings_stream.ratings_daily_counts_stream(spark, l, r), tmp_dir)
    assert not oracle.diff(out.collect(), oracle.duck_rows(folder, ratings_stream.RATINGS_DAILY_COUNTS_SQL)[1])


def test_series_stream_keeps_last_totals_between_batches(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    typed = series.typed_series(spark, folder)
    n_rows = spark.read.parquet(os.path.join(folder, "confirmed_wide.parquet")).count()
    chunk = F.floor(F.floor(F.col("index") / n_rows) / 100)
    df = typed.select(*[c.split()[0] for c in TYPED_SCHEMA.split(", ")])
    out = run_twice(df, chunk, 8, lambda l, r: series_stream.series_stream_increments(spark, l, r), tmp_dir)
    assert not oracle.diff(out.collect(), oracle.duck_rows(folder, series.ALL_DAILY_INCREMENTS_SQL)[1])


def test_series_stream_carries_totals_over_batches_without_the_series(spark, tmp_dir):
    def row(i, country, day, total):
        return i, "-", country, 1.0, 1.0, dt.datetime(2021, 1, day), total, None

    days = [[row(0, "A", 1, 5), row(1, "B", 1, 7)], [row(2, "A", 2, 6)], [row(3, "A", 3, None), row(4, "B", 3, 10)], [row(5, "A", 4, 9)]]
    for i, rows in enumerate(days):
        spark.createDataFrame(rows, TYPED_SCHEMA).write.parquet(f"{tmp_dir}/landing/drop={i}")
        out = series_stream.series_stream_increments(spark, f"{tmp_dir}/landing", f"{tmp_dir}/job")
    assert {r["index"]: r.Confirm_today for r in out.collect()} == {0: 5, 1: 7, 2: 1, 3: None, 4: 3, 5: 9}
    # The state is one row per series, and no Python runs for each of them.
    assert spark.read.parquet(f"{tmp_dir}/job/totals/batch_id=000000000003").count() == 2
    assert not os.path.exists(f"{tmp_dir}/job/checkpoint/state")


MANY_FILES = {
    "series": (TYPED_SCHEMA, series_stream.series_stream_increments),
    "daily_counts": (ratings_stream.RAW_SCHEMA, ratings_stream.ratings_daily_counts_stream),
    "most_rated": (
        ratings_stream.RAW_SCHEMA,
        lambda s, l, r: ratings_stream.ratings_stream_most_rated(s, l, s.createDataFrame([("1", "A")], "movieId string, title string"), r),
    ),
    "hourly_revenue": (purchases_stream.RAW_SCHEMA, purchases_stream.hourly_revenue_stream),
    "revenue_watermark": (purchases_stream.RAW_SCHEMA, lambda s, l, r: purchases_stream.hourly_revenue_watermark(s, l, r, files_per_batch=6)),
    "counts_watermark": (ratings_stream.RAW_SCHEMA, lambda s, l, r: ratings_stream.ratings_windowed_counts_watermark(s, l, r, files_per_batch=6)),
}


@pytest.mark.parametrize("name", MANY_FILES)
def test_a_delivery_of_many_files_is_one_batch(spark, tmp_dir, name):
    schema, job = MANY_FILES[name]
    times = {purchases_stream.RAW_SCHEMA: "2021-04-01 10:00:00", ratings_stream.RAW_SCHEMA: "1600000000"}
    rows = spark.range(0, 6, 1, 6).select(
        *[F.lit(times.get(schema) if c == "timestamp" else None).cast(kind).alias(c) for c, kind in map(str.split, schema.split(", "))]
    )
    rows.write.parquet(f"{tmp_dir}/landing/drop=0")
    job(spark, f"{tmp_dir}/landing", f"{tmp_dir}/job")
    # A watermark may close windows in one more batch, without rows.
    batches = [b for b in os.listdir(f"{tmp_dir}/job/checkpoint/offsets") if b.isdigit()]
    assert len(batches) <= (2 if "watermark" in name else 1)
