"""Operators against brute-force versions on generated inputs."""

import datetime as dt
import itertools
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.ordering import prior_max
from tessera.operators.pairs import item_pairs
from tessera.operators.reshape import add_row_index, with_file_position
from tessera.operators.timeseries import cumulative_to_delta

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2021, 1, 1)


def brute_sessions(events, gap):
    starts = {}
    by_user = {}
    for i, (user, t) in enumerate(events):
        by_user.setdefault(user, []).append((t, i))
    for user, rows in by_user.items():
        rows.sort()
        start, prev = None, None
        for t, i in rows:
            if prev is None or t - prev > gap:
                start = t
            starts[i] = start
            prev = t
    return starts


# Event times around the gap and bucket edges; one user holds most rows.
events_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 6 * 3600).map(lambda s: s - s % 300 + (s % 7))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-100, 100)), min_size=1, max_size=40))
def test_prior_max_in_blocks(spark, values):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "f string, pos long, v long")
    got = {r.pos: r.pm for r in prior_max(df, "f", "pos", "v", out="pm", block_rows=3).collect()}
    want = {}
    best = None
    for i, v in enumerate(values):
        want[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g1", "g2"]), st.integers(0, 30)), min_size=1, max_size=50))
def test_item_pairs_split_blocks(spark, rows):
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "g string, item int")
    got = sorted((r.g, r.item_a, r.item_b) for r in item_pairs(df, ["g"], "item", block_size=3).collect())
    groups = {}
    for g, item in rows:
        groups.setdefault(g, []).append(item)
    want = sorted((g, a, b) for g, items in groups.items() for a, b in itertools.combinations(sorted(items), 2))
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=80, unique=True))
def test_add_row_index_dense_and_ordered(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted((r["index"], r["k"]) for r in add_row_index(df, ["k"], partitions=4).collect())
    assert got == list(enumerate(sorted(keys)))


@SETTINGS
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=30))
def test_increments_sum_to_last_total(spark, totals):
    df = spark.createDataFrame([("x", i, t) for i, t in enumerate(totals)], "loc string, d int, total int")
    inc = cumulative_to_delta(df, {"total": "delta"}, ["d"], ["loc"])
    assert sum(r.delta for r in inc.collect()) == totals[-1]


def test_file_position_spans_files(spark, tmp_dir):
    # Four part files, each holding a consecutive run of values in file-name order.
    path = os.path.join(tmp_dir, "t.parquet")
    spark.range(0, 100, numPartitions=4).select(F.col("id").alias("v")).write.parquet(path)
    scan = spark.read.parquet(path)
    assert len(scan.inputFiles()) == 4
    got = with_file_position(scan, "pos").collect()
    assert all(r.pos == r.v for r in got) and len(got) == 100


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.one_of(st.none(), st.integers(-5, 40))), min_size=1, max_size=80))
def test_exact_median(spark, rows):
    import statistics

    from tessera.operators.quantiles import exact_median

    df = spark.createDataFrame(rows, "k string, v int")
    want = {}
    for k, v in rows:
        if v is not None:
            want.setdefault(k, []).append(v)
    want = {k: float(statistics.median(vs)) for k, vs in want.items()}
    got = {r.k: r.median for r in exact_median(df, "k", "v", partitions=5).collect()}
    assert got == want
