"""Values with line breaks stay whole in every CSV file that the jobs write and read.

All rows are made up for the tests.
"""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import io_jobs, purchases, series
from tessera.sources.csv import read_csv_inferred, write_csv
from tessera.sources.csv_records import read_large_csv
from tessera.sources.landing import land_csv

DAYS = "d_3_1_20 bigint, d_3_2_20 bigint"


@pytest.fixture()
def folder(spark, tmp_dir):
    """All tables of the daily jobs, with a line break in every kind of text."""
    wide = [("No\nrth", "Thai\nland", 1.0, 2.0, 3, 5), (None, "Thailand", 1.0, 2.0, 1, 2)]
    tables = {
        "movies": ([("7", 'Up,\n"down"', "A\nB"), ("8", "x\r\ny", None)], "movieId string, title string, genres string"),
        "ratings": ([("1", "7", "4.0", "100"), ("2", "7", "2.0", "200"), ("2", "8", "3.0", "300")], "userId string, movieId string, rating string, timestamp string"),
        "purchases": ([("2021-05-01 00:00:00", "aa\nbb", 1, "a\nb", 2.5)], "timestamp string, user_id string, item_id bigint, Country string, price double"),
        "confirmed_wide": (wide, f"Province_State string, Country_Region string, Lat double, Long double, {DAYS}"),
        "deaths_wide": (wide, f"Province_State string, Country_Region string, Lat double, Long double, {DAYS}"),
    }
    for name, (rows, fields) in tables.items():
        spark.createDataFrame(rows, fields).coalesce(1).write.parquet(f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def test_exports_keep_line_breaks(spark, folder):
    assert [(r.user_id, r.Country) for r in purchases.clean_purchases(spark, folder).collect()] == [("aa\nbb", "a\nb")]
    assert {(r.title, r.qty_ratings) for r in io_jobs.ratings_report(spark, folder).collect()} == {('Up,\n"down"', 2), ("x\r\ny", 1)}
    typed = series.type_series(spark, folder).collect()
    assert sorted((r["index"], r.Province_and_State, r.Country, r.Confirmed) for r in typed) == [(0, "No\nrth", "Thai\nland", 3), (1, "-", "Thailand", 1), (2, "No\nrth", "Thai\nland", 5), (3, "-", "Thailand", 2)]
    for job in (io_jobs.series_report, series.country_daily_increments):
        assert [(r.Confirmed, r.Confirm_today) for r in job(spark, folder, "Thai\nland").orderBy("index").collect()] == [(3, 3), (5, 2)]


def test_daily_run_reads_raw_files_with_line_breaks(spark, folder):
    for name in ("movies", "ratings", "purchases", "confirmed_wide", "deaths_wide"):
        write_csv(spark.read.parquet(f"{folder}/{name}.parquet"), f"{folder}/files/{name}.csv")
    found = {r.output: (r.n_rows, r.n_nulls) for r in io_jobs.daily_run(spark, f"{folder}/files", f"{folder}/out").collect()}
    assert found == {"movies": (2, 1), "ratings": (3, 0), "most_rated_titles": (2, 0), "clean_purchases": (1, 0), "type_series": (4, 0), "country_daily_increments": (2, 0)}
    land_csv(spark, f"{folder}/files", f"{folder}/landed")
    landed = spark.read.parquet(f"{folder}/landed/purchases.parquet")
    assert [tuple(r) for r in landed.collect()] == [("2021-05-01 00:00:00", "aa\nbb", 1, "a\nb", 2.5)]


def test_inferred_types_with_line_breaks(spark, tmp_dir):
    write_csv(spark.createDataFrame([("a\nb", 1, 2.5), ("c", None, 1.0)], "t string, n int, x double").coalesce(1), tmp_dir)
    found = read_csv_inferred(spark, tmp_dir)
    assert found.dtypes == [("t", "string"), ("n", "int"), ("x", "double")]
    assert sorted(map(tuple, found.collect())) == [("a\nb", 1, 2.5), ("c", None, 1.0)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_several_tasks(spark, tmp_path, end):
    rng = random.Random(9)
    pieces = ["a", "é", ",", '"', "\n", " ", "|", "longer text "] + (["\r"] if end == "\n" else [])
    rows = [(str(i), "".join(rng.choices(pieces, k=rng.randrange(1, 40)))) for i in range(6000)]
    rows[3000] = ("3000", "line\n" * 30_000)
    expected, line = [], 2
    with open(tmp_path / "big.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=end)
        writer.writerow(["id", "text"])
        for row in rows:
            writer.writerow(row)
            expected.append((line, *row))
            line += 1 + row[1].count("\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        assert spark.read.text(str(tmp_path / "big.csv")).rdd.getNumPartitions() > 8
        found = read_large_csv(spark, str(tmp_path / "big.csv")).orderBy("_line").drop("_file").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [tuple(r) for r in found] == expected


def test_files_are_landed_in_order_without_sampling_them(spark, tmp_path):
    # Three files with a header each, one of them empty; every fifth value has line breaks.
    rows = [(str(i), "a\nb\n" * 9 if i % 5 == 0 else "text") for i in range(9000)]
    for k, part in enumerate((rows[:4000], [], rows[4000:])):
        with open(tmp_path / f"{k}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([("id", "text"), *part] if part else [])
    changed = {"spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "1k"}
    previous = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        found = read_large_csv(spark, f"{tmp_path}/*.csv", in_order=True)
        plan = found._jdf.queryExecution().toString()
        assert "rangepartitioning" not in plan
        assert [tuple(r)[2:] for r in found.collect()] == rows
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_nulls_blanks_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n"",\n\n,"1"\n')
    (tmp_path / "b.csv").write_text("")
    found = read_large_csv(spark, str(tmp_path / "a.csv")).orderBy("_line").select("_line", "x", "y").collect()
    assert [tuple(r) for r in found] == [(2, "", None), (4, None, "1")]
    assert read_large_csv(spark, str(tmp_path / "b.csv"), "x string").where(F.col("x").isNotNull()).count() == 0
