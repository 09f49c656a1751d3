"""Small hand-worked examples: the rating report, the time series and the cleaning."""

import datetime as dt
import os

import pandas as pd

from tessera.plans import purchases, ratings, series

# Made-up catalogue and ratings: shared titles, unreadable values, orphan,
# padded and missing movie ids.
MOVIES = [
    ("1", "Alpha (1995)", "Comedy|Drama"),
    ("2", "Beta, The (2001)", "Action"),
    ("3", "Alpha (1995)", "Horror"),
    ("4", "Unrated (2010)", "Drama"),
    ("5", "Gamma (2005)", "Drama"),
]
RATINGS = [
    ("1", "1", "4.0", "964982703"),
    ("2", "1", "5.0", "964982704"),
    ("3", "3", "3.0", "964982705"),
    ("1", "2", "2.0", "1000000000"),
    ("2", "2", "n/a", "1000000001"),
    ("3", "2", "5.0", None),
    ("4", "5", "1.5", None),
    ("5", "99", "5.0", "0"),
    ("6", "01", "1.0", "0"),
    ("7", None, "1.0", "0"),
]


def test_most_rated_example(spark):
    movies = spark.createDataFrame(MOVIES, "movieId string, title string, genres string")
    raw = spark.createDataFrame(RATINGS, "userId string, movieId string, rating string, timestamp string")
    top = ratings.most_rated(ratings.type_ratings(raw), movies, 10)
    assert [tuple(r) for r in top.collect()] == [("Alpha (1995)", 3, 4.0), ("Beta, The (2001)", 2, 3.5), ("Gamma (2005)", 0, 1.5)]


def _wide(path, rows):
    cols = ["Province_State", "Country_Region", "Lat", "Long", "d_12_30_20", "d_12_31_20", "d_1_1_21", "d_1_2_21"]
    pd.DataFrame(rows, columns=cols).astype({c: "Int64" for c in cols[4:]}).to_parquet(path, index=False)


def test_series_example(spark, tmp_dir):
    # Made-up running totals: a NULL day, a fall, two provinces, NULL coordinates.
    _wide(
        os.path.join(tmp_dir, "confirmed_wide.parquet"),
        [
            (None, "Thailand", 15.0, 101.0, 2, 5, None, 9),
            ("North", "Exampleland", 10.0, 20.0, 10, 10, 12, 11),
            ("South", "Exampleland", None, None, 0, 1, 1, 4),
        ],
    )
    # Deaths list the locations in another order: matching is by location.
    _wide(
        os.path.join(tmp_dir, "deaths_wide.parquet"),
        [
            ("South", "Exampleland", None, None, 0, 0, 0, 1),
            (None, "Thailand", 15.0, 101.0, 0, 2, 1, 1),
            ("North", "Exampleland", 10.0, 20.0, 1, 1, 1, 2),
        ],
    )
    staged = series.staged_series(spark, tmp_dir)
    assert staged.count() == 12
    assert {r[0] for r in staged.where("Country = 'Thailand'").select("Province_and_State").collect()} == {"-"}
    typed = series.type_staged(staged)
    daily = series.country_increments(typed, "Thailand").orderBy("index")
    assert [tuple(r) for r in daily.collect()] == [
        (0, "Thailand", 15.0, 101.0, dt.datetime(2020, 12, 30), 2, 0, 2, 0),
        (3, "Thailand", 15.0, 101.0, dt.datetime(2020, 12, 31), 5, 2, 3, 2),
        (6, "Thailand", 15.0, 101.0, dt.datetime(2021, 1, 1), None, 1, None, -1),
        (9, "Thailand", 15.0, 101.0, dt.datetime(2021, 1, 2), 9, 1, 9, 0),
    ]
    inc = series.add_increments(typed)
    by_province = {}
    for r in inc.orderBy("index").collect():
        by_province.setdefault(r.Province_and_State, []).append(r.Confirm_today)
    assert by_province["North"] == [10, 0, 2, -1]
    assert by_province["South"] == [0, 1, 0, 3]


def test_cleaning_example(spark):
    # Made-up purchase rows with the known bad values.
    raw = spark.createDataFrame(
        [
            ("2021-05-01 08:26:00", "ca86d17200", 1, "Japane", 10.5),
            ("2021-05-01 08:27:00", None, 2, "Japan", 7.0),
            ("not a time", "ab12cd34", 3, "japane", 3.25),
            ("2021-05-02", "ab12cd3400", 4, None, 1.0),
        ],
        "timestamp string, user_id string, item_id bigint, Country string, price double",
    )
    out = purchases.clean_log(raw)
    assert out.columns == ["timestamp", "item_id", "price", "Country", "user_id"]
    assert [tuple(r) for r in out.collect()] == [
        (dt.datetime(2021, 5, 1, 8, 26), 1, 10.5, "Japan", "ca86d172"),
        (dt.datetime(2021, 5, 1, 8, 27), 2, 7.0, "Japan", "00000000"),
        (None, 3, 3.25, "japane", "ab12cd34"),
        (dt.datetime(2021, 5, 2), 4, 1.0, None, "ab12cd3400"),
    ]
