"""Ranked lexical search for many queries at once, by bags of words.

A document matters to a set of queries only through the words that these
queries hold, and through its length.  So documents are reduced to their
counts of query words and a length factor.  Those that agree in both form one
class, which is scored once; its members follow by ascending doc_id.  A class
needs only its first ``k`` members, as no query can return more.

Queries are taken in blocks of bounded size, which are sent to all tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import with_text_columns
from tessera.session import stored
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

K = 50
QUERY_BYTES = 16 << 20
_CLASSES = 1 << 13
# Letters and digits, and every byte of a character beyond ASCII; A-Z in lower case.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_FOUND = "item_id bigint, score bigint, members array<bigint>"


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, in order, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _bags(vocabulary: dict[bytes, int]):
    """Length in words, and counts of the vocabulary's words, of each text."""

    def compute(texts: list[str | None]) -> tuple[list, list, list]:
        lengths, terms, counts = [], [], []
        for text in texts:
            found = words(text)
            bag = sorted(Counter(i for i in map(vocabulary.get, found) if i is not None).items())
            lengths.append(len(found))
            terms.append([i for i, _ in bag])
            counts.append([n for _, n in bag])
        return lengths, terms, counts

    return compute


def _best(queries: dict[int | None, np.ndarray], weights: np.ndarray, k: int):
    """The ``k`` best classes of a task for each query, with their members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int | None, list] = defaultdict(list)
        for batch in batches:
            for at in range(0, len(batch), _CLASSES):
                score_classes(batch.slice(at, _CLASSES), best)
        rows = [(name, -score, members) for name, found in best.items() for score, _, members in found]
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["item_id", "score", "members"])

    def score_classes(batch: pa.RecordBatch, best: dict) -> None:
        terms, tf = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
        row = np.repeat(np.arange(len(batch)), np.diff(batch["terms"].offsets.to_numpy()))
        impact = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 20 * batch["m"].to_numpy()[row]))
        order = np.argsort(terms, kind="stable")
        row, impact = row[order], impact[order]
        edges = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        first = batch["first"].to_numpy()
        for name, own in queries.items():
            scores = np.zeros(len(batch), dtype=np.int64)
            for term in own:
                part = slice(edges[term], edges[term + 1])
                scores[row[part]] += impact[part]
            least = max(1, np.partition(scores, -k)[-k] if len(scores) > k else 1, -best[name][-1][0] if len(best[name]) == k else 1)
            hits = np.flatnonzero(scores >= least)
            if len(hits):
                hits = hits[np.lexsort((first[hits], -scores[hits]))][:k]
                found = [(-int(scores[i]), int(first[i]), batch["members"][int(i)].as_py()) for i in hits]
                best[name] = sorted(best[name] + found)[:k]

    return run


def _search_block(docs: DataFrame, items: list[tuple[int | None, list[str | None]]], k: int) -> DataFrame:
    """The ``k`` best documents for each of a block of queries."""
    terms = {name: set(word for text in texts for word in words(text)) for name, texts in items}
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*terms.values())))}
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    compute = lambda texts: _bags(sent.value)(texts)
    bags = stored(with_text_columns(docs, compute, "n bigint, terms array<bigint>, counts array<bigint>").drop("text"), "bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    holding = bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in holding:
        weights[term] = floor(1000 * log((2 * total["documents"] + 2) / (2 * df + 1)))
    queries = {name: np.array(sorted(vocabulary[word] for word in own), dtype=np.int64) for name, own in terms.items()}
    m = F.expr(f"50 + (50 * n * {total['documents']}L) div {total['words'] or 1}L")
    same = ["bag", "m", "terms", "counts"]
    classes = bags.where("size(terms) > 0 and doc_id is not null").select("doc_id", m.alias("m"), "terms", "counts")
    classes = classes.withColumn("bag", F.xxhash64("m", "terms", "counts"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    classes = classes.withColumn("place", place).where(F.col("place") <= k)
    classes = classes.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
    return classes.select("m", "terms", "counts", F.col("members")[0].alias("first"), "members").mapInArrow(_best(queries, weights, k), _FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = K, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each query's ``k`` best documents.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    left aside.  Scores are integers of the BM25 kind over all documents;
    equal ones go by ascending doc_id, and documents that share no word with a
    query are not returned.  Null texts have no words.  Texts of one item_id
    are one query; repeated rows of a document are ranked one by one, and
    documents without a doc_id only count in the statistics.  Queries are
    collected in blocks of about ``query_bytes`` of text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // query_bytes) or 1
    items = stored(items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "items")
    found = []
    for block in range(blocks):
        texts = defaultdict(list)
        for name, text in items.where(F.col("block") == block).select("item_id", "text").toLocalIterator():
            texts[name].append(text)
        if texts:
            found.append(_search_block(docs, list(texts.items()), k))
    if not found:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    rows = reduce(DataFrame.unionByName, found).select("item_id", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
