"""Near-duplicate groups of documents by word shingles.

1. Every text becomes a HyperMinHash sketch and a fingerprint of its whole
   shingle set.  Texts with equal sets form one class, whatever its size.
2. One document per class is banded: sketches that agree in a whole band meet
   in a bucket.  A pair at the threshold similarity of 0.8 misses all 32
   bands with a chance of about 3 in a million.
3. Buckets are chained into clusters through one member each, so a bucket of
   m documents gives m - 1 links, not all pairs.
4. Each cluster compares its members' whole shingle sets, after a look at the
   similarity that their registers suggest, until every document outside the
   cluster's largest group has been held against all others.  Wide clusters
   are divided into blocks, one task per pair of blocks.
5. Confirmed links are joined into groups by repeated contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import hyperminhash, shingles
from tessera.llm.batches import with_text_columns
from tessera.session import stored
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
_MIN_ESTIMATE = 0.55  # far below the threshold: eight standard errors
_BLOCK_SHINGLES = 1_000_000


def sketches(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the shingle set, and registers."""

    def compute(texts: list[str | None]) -> tuple[list, ...]:
        sizes, first, second, registers = [], [], [], []
        for hashes in shingles.shingle_sets(texts, width):
            sizes.append(len(hashes))
            first.append(int(np.sum(hashes, dtype=np.uint64).view(np.int64)))
            second.append(int(np.sum(shingles.mix64(hashes ^ np.uint64(width)), dtype=np.uint64).view(np.int64)))
            registers.append(hyperminhash.registers(hashes).tobytes() if len(hashes) else None)
        return sizes, first, second, registers

    fields = "n_shingles bigint, set_a bigint, set_b bigint, registers binary"
    return with_text_columns(docs.select("doc_id", "text"), compute, fields).drop("text")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of an undirected graph (a, b).

    Nodes of one component share a root.  In each round every node joins its
    neighbour of least random priority and the graph shrinks to the joined
    nodes, so the number of rounds grows with the logarithm of its size.
    """
    priority = lambda c: F.struct(F.xxhash64(c).alias("p"), F.col(c).alias("id"))
    edges, steps = edges.select("a", "b").where("a <> b"), []
    while True:
        edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(priority("b")).alias("best"))
        own = priority("a")
        steps.append(stored(nearest.select(F.col("a").alias("node"), F.least("best", own)["id"].alias("root")), "roots"))
        left, right = steps[-1].toDF("a", "_a"), steps[-1].toDF("b", "_b")
        edges = edges.join(left, "a").join(right, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).where("a <> b")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = steps[0]
    for step in steps[1:]:
        later = step.toDF("root", "_root")
        result = result.join(later, "root", "left").select("node", F.coalesce("_root", "root").alias("root"))
    return stored(result, "components")


def _groups(ids: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, percent: int) -> np.ndarray:
    """For each member of a cluster, the first member of its linked group."""
    n = len(ids)
    group, tested = np.arange(n), np.zeros(n, dtype=bool)
    sizes = np.array([len(s) for s in sets])
    terms, local = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(local, np.cumsum(sizes)[:-1])
    held = np.zeros(len(terms), dtype=bool)
    while True:
        largest = np.bincount(group).argmax()
        waiting = np.flatnonzero(~tested & (group != largest))
        if not len(waiting):
            return group
        for x in waiting[: max(1, len(waiting) // 4)]:
            tested[x] = True
            held[members[x]] = True
            likely = hyperminhash.similarity(registers[x], registers) >= _MIN_ESTIMATE
            for y in np.flatnonzero(likely & (group != group[x])):
                both = np.count_nonzero(held[members[y]])
                if group[y] != group[x] and 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    low, high = sorted((group[x], group[y]))
                    group[group == high] = low
            held[members[x]] = False


def _confirm(percent: int):
    """Links between documents of each (cluster, i, j), read in sorted order."""

    def flush(rows: list[tuple]) -> list[tuple[int, int]]:
        ids = np.array([r[0] for r in rows])
        registers = np.stack([np.frombuffer(r[1], dtype=np.uint16) for r in rows])
        group = _groups(ids, [np.frombuffer(r[2], dtype=np.uint64) for r in rows], registers, percent)
        return [(int(ids[g]), int(i)) for g, i in zip(group, ids, strict=True) if ids[g] != i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, links = None, [], []
        for batch in batches:
            for *at, doc_id, registers, hashes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != key:
                    if len(rows) > 1:
                        links += flush(rows)
                    key, rows = at, []
                rows.append((doc_id, registers, hashes))
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], pa.schema({"a": pa.int64(), "b": pa.int64()}))
            links = []
        if len(rows) > 1:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in flush(rows)], pa.schema({"a": pa.int64(), "b": pa.int64()}))

    return run


def _clusters(classes: DataFrame) -> DataFrame:
    """``node`` and ``root``: documents chained through shared bands."""
    size = 2 * hyperminhash.ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("registers", i * size + 1, size)) for i in range(hyperminhash.BANDS)]
    bands = classes.select("doc_id", F.explode(F.array(*keys)).alias("band"))
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_last")).where("a <> _last")
    return connected(bands.join(buckets, "band").select("a", F.col("doc_id").alias("b")))


def _hashed(docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of documents, as bytes."""
    compute = lambda texts: [[hashes.tobytes() for hashes in shingles.shingle_sets(texts, width)]]
    return with_text_columns(docs, compute, "hashes binary").drop("text")


def group_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents whose shingle sets share at least ``percent`` of their union
    are linked; ``component_id`` is the smallest doc_id reachable over links,
    and only that document is kept.  A text with fewer than ``width`` words
    is one shingle; null, empty and white-space texts have none, link with
    nothing and are kept.  Repeated rows of one doc_id get the same answer.
    """
    sketched = stored(sketches(docs, width), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy(*same_set).agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "classes")
    clusters = _clusters(classes)
    members = clusters.join(classes, clusters["node"] == classes["doc_id"]).select("doc_id", "root", "n_shingles", "registers")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = members.join(blocks, "root").withColumn("own", own)
    hashed = _hashed(docs.select("doc_id", "text").join(members, "doc_id"), width)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = hashed.select("root", "own", "doc_id", "registers", "hashes", other)
    pairs = pairs.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "registers", "hashes")
    ordered = pairs.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    links = ordered.mapInArrow(_confirm(percent), "a bigint, b bigint")
    linked = connected(links)
    smallest = linked.groupBy("root").agg(F.min("node").alias("component_id"))
    named = linked.join(smallest, "root").select(F.col("node").alias("doc_id"), "component_id")
    named = classes.drop("registers").join(named, "doc_id", "left").select(*same_set, F.coalesce("component_id", "doc_id").alias("component_id"))
    result = sketched.drop("registers").join(named, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return group_duplicates(read_table(spark, folder, "documents"), width=4)


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    Of rows that stand twice, as when a file was loaded twice, one stays.
    """
    dropped = group_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # Only rows whose doc_id is repeated have to be compared with each other.
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct())
