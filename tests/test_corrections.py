"""Increments sent again when an earlier day comes late, against all rows at once."""

import datetime as dt
import random

from tessera.streaming import series_corrections
from tessera.streaming.series_corrections import take_delivery


def test_last_figures_equal_those_of_all_rows():
    rng = random.Random(3)
    for _ in range(300):
        # Days with up to two copies of a location; totals may be missing.
        rows = [(day, 100 * copy + day, rng.choice([None, day * 2]), rng.randrange(5)) for day in range(9) for copy in range(rng.randrange(1, 3))]
        days = rng.sample(range(9), 9)
        known, sent = [], {}
        for day in days:
            arrived = [r for r in rows if r[0] == day]
            out = list(take_delivery(known, arrived))
            assert {r[1] for r in arrived} <= {i for i, *_ in out}
            assert all(sent.get(i) != figures for i, _, *figures in out)
            sent |= {i: figures for i, _, *figures in out}
        rows.sort(key=lambda r: r[:2])
        grown = lambda a, b: None if a is None else a - (b or 0)
        assert sent == {r[1]: [grown(r[k], rows[i - 1][k] if i else None) for k in (2, 3)] for i, r in enumerate(rows)}


def test_a_late_day_looks_only_at_its_neighbours(monkeypatch):
    looked, increase = [], series_corrections._increase
    monkeypatch.setattr(series_corrections, "_increase", lambda *totals: looked.append(totals) or increase(*totals))
    known = [(day, day, day, 0) for day in range(10_000) if day != 50]
    assert list(take_delivery(known, [(50, 50, 50, 0)])) == [(50, 50, 1, 0), (51, 51, 1, 0)]
    assert len(looked) < 20


def test_days_in_order_look_only_at_the_latest(monkeypatch):
    monkeypatch.setattr(series_corrections, "insort", None)
    known = [(day, day, day, 0) for day in range(50)]
    assert list(take_delivery(known, [(50, 51, 60, None), (50, 50, None, 2)])) == [(50, 50, None, 2), (51, 50, 60, None)]
    assert known[-2:] == [(50, 50, None, 2), (50, 51, 60, None)]


def test_a_row_delivered_twice_keeps_one_figure():
    known = [(1, 1, 4, 0)]
    assert list(take_delivery(known, [(2, 2, 9, 1), (2, 2, 9, 1)])) == [(2, 2, 5, 1), (2, 2, 5, 1)]


def test_first_and_last_figures_over_two_runs(spark, tmp_dir):
    # Made-up totals: the second day comes last, and a location lacks its country.
    day = lambda n: dt.datetime(2020, 3, n)
    rows = lambda delivery, n, *totals: [(delivery, 2 * n, "-", "A", day(n), *totals), (delivery, 2 * n + 1, "-", None, day(n), None, totals[1])]
    land = lambda name, found: spark.createDataFrame(found, series_corrections.LANDED).coalesce(1).write.parquet(f"{tmp_dir}/landing/{name}")
    land("a", rows(1, 1, 5, 0) + rows(2, 3, 9, 4))
    assert series_corrections.late_day_corrections(spark, f"{tmp_dir}/landing", tmp_dir).count() == 4
    land("b", rows(3, 2, 7, None))
    found = series_corrections.late_day_corrections(spark, f"{tmp_dir}/landing", tmp_dir)
    assert sorted(tuple(r)[:1] + tuple(r)[4:] for r in found.collect()) == [
        (2, 5, 5, 0, 0), (3, None, None, 0, 0), (4, 2, 2, None, None), (5, None, None, None, None), (6, 4, 2, 4, 4), (7, None, None, 4, 4)
    ]
    # Sorting all sent figures is not needed to find the first and the last.
    assert "SortAggregate" not in found._jdf.queryExecution().toString()
