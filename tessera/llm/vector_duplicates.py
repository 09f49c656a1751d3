"""Near-duplicate groups of vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, so that a cosine is a distance.  A p-stable
hash (Datar et al., 2004) projects a vector on a random direction and rounds;
several such numbers name its bucket in one table, and several tables make it
unlikely that a close pair never meets.  With more vectors a bucket's name
takes more numbers and there are more tables, so that buckets stay small and
the chance of missing a pair at the threshold stays below ``MISSED``.

In a bucket every pair is checked by its exact cosine.  Equal vectors are one
class throughout.  Full buckets are cut into blocks, one run per pair of
blocks, and a pair counts in the first table that it meets in.  What leaves a
run is one row per vector, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import key_runs
from tessera.llm.near_duplicates import connected
from tessera.session import stored
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

MIN_COSINE = 0.9
MISSED = 0.01
WIDTH = 2.0
_BUCKET_VECTORS = 256  # unrelated vectors that share a bucket, on average
_BLOCK = 2048
_LINKS = "a bigint, b bigint, links bigint"


def agreement(cosine: float) -> float:
    """The chance that two vectors of this cosine share one hash number."""
    ratio = WIDTH / sqrt(2 - 2 * cosine)
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


def table_shape(n: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Hash numbers per bucket and number of tables for ``n`` vectors."""
    numbers = max(1, ceil(log(max(n / _BUCKET_VECTORS, 1)) / -log(agreement(0.0))))
    return numbers, ceil(log(missed) / log(1 - agreement(cosine) ** numbers))


def _buckets(numbers: int, tables: int, seed: int = 11):
    """Append each vector's bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        mixers = np.random.default_rng(seed).integers(1, 2**63, (tables, numbers), dtype=np.int64) | 1
        shifts = np.random.default_rng(seed + 1).uniform(0, WIDTH, (tables, numbers))
        for batch in batches:
            names = []
            for vector in batch["embedding"]:
                x = np.array(vector.as_py(), dtype=np.float64)
                if len(x) not in directions:
                    directions[len(x)] = np.random.default_rng([seed, len(x)]).normal(size=(tables * numbers, len(x)))
                x = x / np.abs(x).max()
                cells = np.floor((directions[len(x)] @ (x / np.linalg.norm(x))).reshape(tables, numbers) / WIDTH + shifts / WIDTH)
                names.append((cells.astype(np.int64) * mixers).sum(axis=1) + len(x))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.list_(pa.int64()))], names=[*batch.schema.names, "buckets"])

    return run


def _forest(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its group."""
    root = np.arange(len(near))
    waiting = near.any(axis=1)
    while waiting.any():
        first = int(waiting.argmax())
        front = np.array([first])
        waiting[first] = False
        while len(front):
            root[front] = first
            front = np.flatnonzero(near[front].any(axis=0) & waiting)
            waiting[front] = False
    return root


def _links(cosine: float):
    """Links and groups within each run of (table, bucket, i, j)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, 4):
            if len(rows) < 2:
                continue
            table, i, j = (rows[name][0].as_py() for name in ("at", "i", "j"))
            node, copies, own = (rows[name].to_numpy() for name in ("node", "copies", "own"))
            flat = lambda name: rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            vectors, buckets = flat("embedding").astype(np.float64), flat("buckets")
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= cosine
            np.fill_diagonal(near, False)
            if i != j:
                near &= own[:, None] != own
            if not near.any():
                continue
            for earlier in range(table):
                near &= buckets[:, earlier, None] != buckets[:, earlier]
            linked = near.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (node, node[_forest(near)], near @ copies)], names=["a", "b", "links"])

    return run


def group_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    ``vectors`` has vec_id and embedding; other columns are left aside.  Rows
    whose cosine is at least ``cosine`` are linked, in double precision.
    ``n_links`` counts the other rows linked directly, repeated rows included;
    ``component_id`` is the smallest vec_id reachable over links.  Vectors
    that are null, empty or zero, or hold null or non-finite components, link
    with nothing and are kept, as are vectors of different lengths.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    numbers, tables = table_shape(classes.count(), cosine)
    hashed = classes.select("node", "copies", "embedding")
    hashed = stored(hashed.mapInArrow(_buckets(numbers, tables), "node bigint, copies bigint, embedding " + classes.schema["embedding"].dataType.simpleString() + ", buckets array<bigint>"), "vectors")
    key = ["at", "bucket"]
    full = hashed.select(F.posexplode("buckets").alias(*key)).groupBy(*key).count().where(F.col("count") > _BLOCK)
    full = full.select(*key, F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks"))
    met = hashed.select("*", F.posexplode("buckets").alias(*key)).join(full, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    met = met.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    runs = met.select(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "embedding", "buckets")
    order = [*key, "i", "j"]
    links = stored(runs.repartition(*order).sortWithinPartitions(*order).mapInArrow(_links(cosine), _LINKS), "links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected(links)
    named = classes.join(counts, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    own = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    result = rows.join(named.join(smallest, "root").select("embedding", own, "component_id"), "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all vectors."""
    return group_vectors(read_table(spark, folder, "embeddings"))
