"""Near spellings and audiences from daily sketches against plain versions."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tessera.operators.spelling import likely_meant
from tessera.plans import audience, ratings


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_likely_meant_matches_all_pairs(spark):
    rng = random.Random(7)
    values = {"".join(rng.choices("abé", k=rng.randrange(0, 8))) for _ in range(150)} | {"Japan", "Japane", "japane", "x" * 300, "x" * 299 + "y"}
    counts = {v: rng.randrange(1, 9) for v in sorted(values)} | {"Japan": 100}
    found = likely_meant(spark.createDataFrame([*counts.items()], "v string, n bigint"), "v", "n")
    expected = {}
    for v, n in counts.items():
        near = [(-m, distance(v, w), w.encode(), w) for w, m in counts.items() if m > n and abs(len(v) - len(w)) < 3 and distance(v, w) <= 2]
        if near:
            expected[v] = (n, min(near)[3], min(near)[1], -min(near)[0])
    assert {r.v: tuple(r)[1:] for r in found.collect()} == expected
    assert expected["Japane"][1:] == ("Japan", 1, 100) and expected["japane"][1:] == ("Japan", 2, 100) and "Japan" not in expected


def test_audience_of_any_period(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.01")
    genres, typed = ratings.movie_genres(ratings.movies_table(spark, folder)), ratings.typed_ratings(spark, folder)
    genres = genres.where("genre in ('Drama', 'War')")
    daily = audience.store_daily_audience(typed, genres, tmp_dir)
    rows = ratings.joinable(typed).where("timestamp is not null").join(genres.select("movieId", "genre"), "movieId")
    rows = rows.select("genre", F.to_date("timestamp").alias("day"), "userId").toPandas()
    span = rows[(rows["day"] >= dt.date(2010, 3, 5)) & (rows["day"] <= dt.date(2012, 7, 1))].groupby("genre")["userId"]
    found = audience.audience_between(daily, "2010-03-05", "2012-07-01").toPandas().set_index("genre")
    assert found["ratings"].to_dict() == span.size().to_dict()
    assert all(abs(found["raters"][g] - n) <= max(2, 0.15 * n) for g, n in span.nunique().items())
    months = rows["day"].map(lambda d: d.year * 12 + d.month - 1)
    errors = []
    for r in audience.trailing_audience(daily).collect():
        at = r.month.year * 12 + r.month.month - 1
        people = rows[(rows["genre"] == r.genre) & (months > at - 12) & (months <= at)]["userId"]
        assert r.ratings == len(people)
        true = people.nunique()
        assert abs(r.raters - true) <= max(2, 0.15 * true)
        errors.append(abs(r.raters - true) / true)
    assert len(errors) == rows.assign(m=months).drop_duplicates(["genre", "m"]).shape[0]
    assert sum(e > 0.05 for e in errors) <= 0.05 * len(errors)
