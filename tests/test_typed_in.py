"""Results typed in by hand for cases that two programs could get wrong alike."""

import urllib.parse

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera import session
from tessera.functions.columns import as_double, epoch_to_timestamp
from tessera.operators import analytics, reshape
from tessera.plans import ratings, series
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.landing import typed_columns


def test_epochs_up_to_the_timestamp_range(spark):
    texts = ["1600000000000", "-9223372036854775808", "9223372036854", "9223372036855", "0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(F.unix_seconds(epoch_to_timestamp("t"))).collect()]
    assert found == [1600000000000, None, 9223372036854, None, 0]


def test_a_number_beyond_double_is_null(spark):
    rows = spark.createDataFrame([("9" * 400,), ("2.5",)], "t string")
    assert [r[0] for r in rows.select(as_double("t")).collect()] == [None, 2.5]


def test_row_index_over_many_rows_and_columns(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    found = reshape.add_row_index(rows, ["key"], "n", partitions=8).select("n", "key").orderBy("key").toPandas()
    assert found["n"].tolist() == list(range(200_000))


def test_missing_province_aligns(spark):
    left = spark.createDataFrame([(None, "A", 1), ("P", "A", 2)], "province string, country string, cases int")
    right = spark.createDataFrame([(None, "A", 7), ("Q", "A", 8)], "province string, country string, deaths int")
    found = reshape.align_measures(left, right, "deaths", ["province", "country"])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [(None, "A", 1, 7), ("P", "A", 2, None)]


def test_fingerprint_sees_where_nulls_stand(spark):
    one = spark.createDataFrame([("a", None)], "x string, y string")
    other = spark.createDataFrame([(None, "a")], "x string, y string")
    assert ratings.fingerprint(one) != ratings.fingerprint(other)


def test_large_csv_file_is_read_by_several_tasks(spark, tmp_dir):
    write_csv(spark.range(200_000).coalesce(1).select(F.sha2(F.col("id").cast("string"), 256).alias("text")), tmp_dir)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        tasks = read_csv(spark, tmp_dir).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert tasks > 4


def test_results_stay_readable_after_later_jobs(spark):
    assert session.fresh_path(spark, "job") != session.fresh_path(spark, "job")


def test_sorted_rows_come_in_order(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 3), ("b", 1)], "t string, n int")
    assert [tuple(r) for r in analytics.sort_rows(rows, ["t", "n"]).collect()] == [("a", 3), ("b", 1), ("b", 2)]


def test_wide_csv_columns_become_numbers(spark):
    raw = spark.createDataFrame([("P", "A", "1.5", None, "12", "x")], "Province_State string, Country_Region string, Lat string, Long string, d_3_1_20 string, d_3_2_20 string")
    assert [tuple(r) for r in typed_columns(raw, "confirmed_wide").collect()] == [("P", "A", 1.5, None, 12, None)]


def test_series_of_three_measures_with_given_positions(spark):
    ids = "Province_State string, Country_Region string, Lat double, Long double, pos long"
    sick = spark.createDataFrame([(None, "A", 1.0, 2.0, 1, 5, 7), ("P", "B", 3.0, 4.0, 0, 1, None)], f"{ids}, d_3_1_20 long, d_3_2_20 long")
    dead = spark.createDataFrame([("P", "B", 3.0, 4.0, 0, "8", "9"), ("P", "B", 3.0, 4.0, 1, "0", "0")], f"{ids}, d_3_1_20 string, d_3_2_20 string")
    well = spark.createDataFrame([(None, "A", 1.0, 2.0, 0, 2)], f"{ids}, d_3_2_20 long")
    long = series.stage({"sick": sick, "dead": dead, "well": well}, position="pos").orderBy("index")
    assert [tuple(r) for r in long.select("index", "Country", "Date", "sick", "dead", "well").collect()] == [
        (0, "B", "3/1/20", 1, 8, None), (1, "A", "3/1/20", 5, None, None), (2, "B", "3/2/20", None, 9, None), (3, "A", "3/2/20", 7, None, 2),
    ]
