"""Sinks and sources: CSV, JDBC and URL round trips, and the current-state table."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tessera.operators import current_state
from tessera.operators.current_state import CurrentStateTable
from tessera.plans import io_jobs, ratings
from tessera.sources.csv import read_csv, write_csv, write_single_csv

SCHEMA = "movieId string, title string, genres string"
# Made-up titles with the awkward cases: commas, quotes, spaces, line breaks,
# non-Latin letters, an empty string beside NULL, a padded id.
ROWS = [
    ("1", None, "a"),
    ("2", "", "b"),
    ("3", ' lead, "quoted"\ttrail ', None),
    ("07", "x\ny", ""),
    ("4", "null", "Åsa|東京"),
]


def test_csv_round_trip_is_exact_and_overwrites(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = os.path.join(tmp_dir, "movies")
    write_csv(df, target)
    write_csv(df, target)
    back = read_csv(spark, target, SCHEMA, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_single_csv_keeps_order(spark, tmp_dir):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "n int, t string").orderBy(F.col("n").desc())
    target = os.path.join(tmp_dir, "report")
    write_single_csv(df, target)
    assert len(glob.glob(os.path.join(target, "part-*"))) == 1
    assert [r.n for r in read_csv(spark, target, "n int, t string").collect()] == list(range(49, -1, -1))


def test_current_state_merges_are_order_free_and_idempotent(spark, tmp_dir):
    raw = spark.createDataFrame(
        [
            ("u1", "m1", "4.0", "100"),
            ("u1", "m1", "2.0", "200"),
            ("u1", "m1", None, "200"),
            ("u1", "m2", "3.0", "50"),
            ("u1", "m2", "3.0", "50"),
            ("u2", "m1", "1.0", "10"),
        ],
        "userId string, movieId string, rating string, timestamp string",
    )
    typed = ratings.mergeable_ratings(ratings.type_ratings(raw)).withColumn("part", F.pmod(F.xxhash64("rating", "timestamp"), F.lit(3)))
    whole = ratings.latest_ratings_table(spark, os.path.join(tmp_dir, "whole"))
    whole.merge(typed.drop("part"), "all")
    pieces = ratings.latest_ratings_table(spark, os.path.join(tmp_dir, "pieces"))
    for p in (2, 0, 1):
        assert pieces.merge(typed.where(F.col("part") == p).drop("part"), f"part-{p}")
    assert not pieces.merge(typed.where(F.col("part") == 0).drop("part"), "part-0")
    expect = sorted(map(tuple, whole.read().collect()))
    assert sorted(map(tuple, pieces.read().collect())) == expect
    assert ("u1", "m1", 2.0, dt.datetime(1970, 1, 1, 0, 3, 20), 3) in expect
    assert isinstance(whole, CurrentStateTable)


def test_a_first_merge_stores_the_batch_once(spark, tmp_dir, monkeypatch):
    kept, store = [], current_state.stored
    monkeypatch.setattr(current_state, "stored", lambda df, *parts: kept.append(parts) or store(df, *parts))
    # Made-up ratings with missing ids and values, and a row that stands twice.
    rows = [(None, "m1", 4.0, 1), (None, "m1", None, 1), ("u1", "m1", None, 5), ("u1", "m1", None, 5), ("u1", "m1", 3.0, 2)]
    typed = spark.createDataFrame(rows, "userId string, movieId string, rating double, t long").withColumn("timestamp", F.timestamp_seconds("t"))
    at = lambda second: dt.datetime(1970, 1, 1, 0, 0, second)
    found = lambda table: sorted(map(tuple, table.read().collect()), key=str)
    table = ratings.latest_ratings_table(spark, os.path.join(tmp_dir, "first"))
    assert table.merge(typed, "all") and not table.merge(typed, "all") and kept == []
    assert found(table) == [("u1", "m1", None, at(5), 3), (None, "m1", 4.0, at(1), 2)]
    empty = ratings.latest_ratings_table(spark, os.path.join(tmp_dir, "empty"))
    assert empty.merge(typed.where("false"), "nothing") and empty.read().count() == 0
    assert empty.merge(typed, "all") and len(kept) == 1 and found(empty) == found(table)


def test_even_ranges_of_bunched_times(spark, tmp_dir):
    # Made-up ratings: a third at one second, most others within one day.
    at = lambda i: "1000000000" if i % 3 == 0 else None if i % 50 == 1 else str(1_500_000_000 + i * 7 if i % 20 else i * 10_000)
    rows = [(str(i), "7", "4.0", at(i)) for i in range(6000)]
    spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string").write.parquet(f"{tmp_dir}/ratings.parquet")
    found = sorted(map(tuple, io_jobs.ratings_store_even_ranges(spark, tmp_dir).collect()), key=lambda r: r[0])
    assert sum(r[3] for r in found) == 6000 and found[0][:3] == (0, None, None)
    assert found[0][3] == sum(r[3] is None for r in rows)
    timed = found[1:]
    assert [r[0] for r in timed] == list(range(1, len(timed) + 1)) and len(timed) <= 16
    assert all(a[2] < b[1] for a, b in zip(timed, timed[1:]))
    assert all(r[3] <= (6000 - found[0][3]) / 8 or r[1] == r[2] for r in timed)
