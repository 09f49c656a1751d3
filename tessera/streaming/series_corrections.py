"""Daily increments sent as days arrive, and sent again when an earlier day comes late.

Rows of the typed long table land with the number of their ``delivery``.  A
day's increments go out at once, against the latest day known before it.  When
that turns out not to be the day before, because a missing one arrives later,
the corrected increments follow.  The state of a series (location) is its totals
so far: one entry per day.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tessera.session import use_utc
from tessera.shipping import ship_by_value
from tessera.streaming.common import run_append, stream_files

ship_by_value(__name__)

LANDED = "delivery int, index bigint, Province_and_State string, Country string, Date timestamp, Confirmed int, Death int"
SENT = "delivery int, index bigint, Province_and_State string, Country string, Date timestamp, Confirm_today int, Death_today int"
_INT = 2**31


def _increase(total: int | None, before: int | None) -> int | None:
    """The growth of a total; a missing one before counts as 0, overflow gives None."""
    change = None if total is None else total - (before or 0)
    return change if change is not None and -_INT <= change < _INT else None


def take_delivery(known: list[tuple], rows: list[tuple]) -> Iterator[tuple]:
    """Add rows (time, index, confirmed, death) to the known ones, which are in
    order, and give index, time and increments of all whose figures are new."""
    place = itemgetter(0, 1)
    rows = sorted(rows, key=place)
    latest = known[-1:]
    if all(place(a) < place(b) for a, b in pairwise([*latest, *rows])):
        # Days in order, as most arrive: only the new rows have new figures.
        before = latest[0] if latest else (None,) * 4
        for row in rows:
            yield row[1], row[0], _increase(row[2], before[2]), _increase(row[3], before[3])
            before = row
        known += rows
        return
    figures = lambda i: tuple(_increase(known[i][k], known[i - 1][k] if i else None) for k in (2, 3))
    # Of the known rows, only one that follows a new row can change.
    before = {}
    for row in rows:
        at = bisect_right(known, place(row), key=place)
        if at < len(known):
            before[known[at][1]] = figures(at)
    for row in rows:
        insort(known, row, key=place)
    for row in rows:
        i = bisect_left(known, place(row), key=place)
        yield row[1], row[0], *figures(i)
        if i + 1 < len(known) and before.get(known[i + 1][1], figures(i + 1)) != figures(i + 1):
            yield known[i + 1][1], known[i + 1][0], *figures(i + 1)


def correct_series(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Increments to send for one series' new rows, delivery by delivery."""
    known = [tuple(row) for row in json.loads(state.get[0])] if state.exists else []
    whole = lambda values: [None if missing else int(value) for value, missing in zip(values.tolist(), values.isna().tolist(), strict=True)]
    arrived = []
    for rows in batches:
        times = rows["Date"].to_numpy("datetime64[ns]").astype("int64").tolist()
        arrived += zip(rows["delivery"].tolist(), times, rows["index"].tolist(), whole(rows["Confirmed"]), whole(rows["Death"]), strict=True)
    arrived.sort(key=itemgetter(0))
    sent = []
    for delivery, part in groupby(arrived, key=itemgetter(0)):
        sent += [(delivery, *figures) for figures in take_delivery(known, [row[1:] for row in part])]
    state.update((json.dumps(known),))
    deliveries, indexes, times, confirmed, deaths = zip(*sent, strict=True)
    yield pd.DataFrame({
        "delivery": deliveries, "index": indexes, "Province_and_State": key[0], "Country": key[1], "Date": np.array(times, "datetime64[ns]"),
        "Confirm_today": pd.array(confirmed, "Int32"), "Death_today": pd.array(deaths, "Int32"),
    })


def late_day_corrections(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Send the increments of all that has landed; returns the first and last figures sent for each row."""
    use_utc(spark)
    rows = stream_files(spark, landing, LANDED).where(F.col("Date").isNotNull())
    sent = rows.groupBy("Province_and_State", "Country").applyInPandasWithState(
        correct_series, StructType.fromDDL(SENT), StructType.fromDDL("known string"), "append", GroupStateTimeout.NoTimeout
    )
    run_append(sent, f"{root}/sent", f"{root}/checkpoint")
    ends = spark.read.schema(SENT).parquet(f"{root}/sent").groupBy("index", "Province_and_State", "Country", "Date")
    # One number each, not a struct of both: only such a minimum can be hashed instead of sorted.
    return ends.agg(
        F.min_by("Confirm_today", "delivery").alias("first_confirm"), F.max_by("Confirm_today", "delivery").alias("Confirm_today"),
        F.min_by("Death_today", "delivery").alias("first_death"), F.max_by("Death_today", "delivery").alias("Death_today"),
    )
