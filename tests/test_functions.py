"""Typed parsing of raw text: each rule on ordinary and odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.columns import as_double, as_int, as_timestamp, epoch_to_timestamp, parse_short_date, split_field
from tessera.functions.text import fold_title, fold_value, split_genres
from tessera.operators.cleaning import RepairRules, correct_values, repair_ids


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_as_double_reads_plain_decimals_only(spark):
    values = ["3.5", " 4 ", "4.", ".5", "-1.0", "n/a", "?", "", None, "1e3", "NaN", "Infinity", "4.0d", "0x10"]
    got = [r[0] for r in one_column(spark, values).select(as_double("v")).collect()]
    assert got == [3.5, 4.0, 4.0, 0.5, -1.0, None, None, None, None, None, None, None, None, None]


def test_epoch_to_timestamp_drops_fraction_and_rejects_text(spark):
    values = ["964982703", "1000000000.0", " 0 ", "1.9", "-1.5", "", None, "abc", "12e3", "9" * 20]
    got = [r[0] for r in one_column(spark, values).select(F.unix_seconds(epoch_to_timestamp("v"))).collect()]
    assert got == [964982703, 1000000000, 0, 1, -1, None, None, None, None, None]


def test_as_timestamp_accepts_date_or_date_time(spark):
    values = [
        "2021-05-01 08:26:00",
        "2021-05-02",
        " 2021-05-03T10:00:00 ",
        "not a time",
        "31/05/2021 10:00",
        "2021-02-30 10:00:00",
        "2021-13-01 00:00:00",
        "2021-05-01 25:00:00",
        "--",
        None,
    ]
    got = [r[0] for r in one_column(spark, values).select(as_timestamp("v")).collect()]
    assert got[:3] == [dt.datetime(2021, 5, 1, 8, 26), dt.datetime(2021, 5, 2), dt.datetime(2021, 5, 3, 10)]
    assert got[3:] == [None] * 7


def test_parse_short_date(spark):
    values = ["11/22/21", "3/1/20", "03/01/20", "12/31/99", "2/30/21", "1/1/2021", "1/1/21/5", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_short_date("v")).collect()]
    assert got == [
        dt.datetime(2021, 11, 22),
        dt.datetime(2020, 3, 1),
        dt.datetime(2020, 3, 1),
        dt.datetime(2099, 12, 31),
        None,
        None,
        None,
        None,
        None,
    ]


def test_as_int_truncates_and_nulls_overflow(spark):
    got = [r[0] for r in one_column(spark, ["3.9", "-3.9", "2147483648", "x", None]).select(as_int("v")).collect()]
    assert got == [3, -3, None, None, None]


def test_split_field(spark):
    got = [r[0] for r in one_column(spark, ["a|b|c", "a", None]).select(split_field("v", "|", 1)).collect()]
    assert got == ["b", None, None]


def test_split_genres(spark):
    values = ["Comedy|Drama", " Drama | |Drama|comedy ", "(no genres listed)", None, ""]
    got = [r[0] for r in one_column(spark, values).select(split_genres("v")).collect()]
    assert got == [["Comedy", "Drama"], ["Drama", "comedy"], [], [], []]


def test_folding(spark):
    # Made-up spellings: composed and decomposed letters, odd spacing and case.
    values = [" Việt Nam ", "Việt Nam", "JAPAN", None]
    got = [r[0] for r in one_column(spark, values).select(fold_value("v")).collect()]
    assert got == ["việt nam", "việt nam", "japan", None]
    titles = ["  The  Big\tSleep (1946) ", "the big sleep (1946)"]
    folded = {r[0] for r in one_column(spark, titles).select(fold_title("v")).collect()}
    assert folded == {"the big sleep (1946)"}


def test_repairs_are_exact_and_idempotent(spark):
    df = spark.createDataFrame(
        [("Japane", "ca86d17200"), ("japane", None), (None, "ab12cd3400"), ("Japan", "ca86d172")], "Country string, user_id string"
    )
    out = df.select(correct_values("Country", {"Japane": "Japan"}).alias("c"), repair_ids("user_id", {"ca86d17200": "ca86d172"}, "00000000").alias("u"))
    assert [tuple(r) for r in out.collect()] == [
        ("Japan", "ca86d172"),
        ("japane", "00000000"),
        (None, "ab12cd3400"),
        ("Japan", "ca86d172"),
    ]
    rules = RepairRules.from_dict({"Country": {"replace": {"Japane": "Japan"}}, "user_id": {"replace": {"ca86d17200": "ca86d172"}, "null_default": "00000000"}})
    once = rules.apply(df)
    twice = rules.apply(once)
    assert once.collect() == twice.collect()
