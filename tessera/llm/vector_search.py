"""Exact top-k search by inner product with vector-approximation files.

Every component is quantised into one of 256 cells (Weber et al., 1998).  A
scan of the cells bounds each vector's score from both sides; exact vectors
are then read in the order of their upper bounds until the k-th best score
found beats every bound left.

Queries and vectors are cut into blocks and each pair of blocks is one task,
so no side has to fit into memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

K = 5
SCALE = 256
QUERY_BLOCK, VECTOR_BLOCK = 4096, 16384
_CELLS = 256
_FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})


def best_in_block(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, width: np.ndarray, approximate: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The (score, id) of the ``k`` best vectors, ties to the smaller id.

    ``approximate`` holds the query's product with each vector's cell
    centres; the true score differs by at most half a cell per component.
    """
    slack = float(np.abs(query) @ width) / 2 * (1 + 1e-9) + 1e-6 * (1 + np.abs(approximate).max(initial=0))
    order = np.argsort(-approximate, kind="stable")
    best: list[tuple[int, int]] = []
    at, step = 0, 4 * k
    while at < len(order):
        if len(best) == k and approximate[order[at]] + slack < best[-1][0]:
            break
        part = order[at : at + step]
        part = part[ids[part] != own]
        scores = vectors[part] @ query
        best = sorted([*best, *zip(scores.tolist(), ids[part].tolist(), strict=True)], key=lambda found: (-found[0], found[1]))[:k]
        at, step = at + step, 2 * step
    return best


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = np.array(table["is_query"].to_pylist(), dtype=bool)
        ids = table["vec_id"].to_numpy()
        values = table["components"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        vectors, names = values[~asks], ids[~asks]
        if not len(vectors) or not asks.any():
            return _FOUND.empty_table()
        low = vectors.min(axis=0)
        width = np.maximum(-(-(vectors.max(axis=0) - low + 1) // _CELLS), 1)
        cells = ((vectors - low) // width).astype(np.uint8)
        queries = values[asks]
        centre = low + (width - 1) / 2
        # Sum of query * (centre + cell * width), one matrix product for all.
        scaled = (queries * width).astype(np.float64)
        offset = queries.astype(np.float64) @ centre
        approximations = cells.astype(np.float64)
        rows = []
        for query, own, weights, base in zip(queries, ids[asks], scaled, offset, strict=True):
            found = best_in_block(query, vectors, names, own, width, approximations @ weights + base, k)
            rows += [(own, name, score) for score, name in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.table([pa.array(c, type=pa.int64()) for c in columns], schema=_FOUND)

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """For each query row, its ``k`` highest integer inner products.

    ``vectors`` has vec_id and embedding; every component x counts as
    floor(scale * x).  A query meets every other vector of its own length.
    Null vectors, those with null or non-finite components and rows without a
    vec_id take no part; repeated rows count once, and of several query rows
    with one vec_id the smallest vector asks.  Equal vectors tie and go by the
    smaller vec_id.  Returns query_id, rank
    (from 1), vec_id and score.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    rows = rows.select("vec_id", "asks", F.size("embedding").alias("length"), F.transform("embedding", lambda x: F.floor(x * scale)).alias("components"))
    rows = rows.where("vec_id is not null").groupBy("vec_id", "length", "components").agg(F.bool_or("asks").alias("asks"))
    asking = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("asks"), "components")) == 1
    rows = stored(rows.withColumn("asks", F.col("asks") & asking), "vectors")
    totals = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    across, down = -(-totals["q"] // QUERY_BLOCK) or 1, -(-totals["n"] // VECTOR_BLOCK) or 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("length", place(across).alias("across"), blocks(down).alias("down"), F.lit(True).alias("is_query"), "vec_id", "components")
    held = rows.select("length", blocks(across).alias("across"), place(down).alias("down"), F.lit(False).alias("is_query"), "vec_id", "components")
    found = asked.unionByName(held).groupBy("length", "across", "down").applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
