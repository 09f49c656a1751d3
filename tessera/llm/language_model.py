"""Cross-entropy difference of documents under two language models.

A target model is trained on documents marked good, a background model on all
documents (Moore and Lewis, 2010).  Both are bigram models over every word of
the corpus and are smoothed alike, so their losses can be compared token by
token: the mean difference says how much more a document looks like the target
than like the corpus at large.  A document's own words are left out of the
counts that judge it, or each text would be recognised by its rare pairs.

The counts of words and pairs grow with the corpus, so they are never gathered
in one place: documents are dealt into blocks, each block sends its own counts
to the tasks that add them up, and gets back the sums for its own keys only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import shingles
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

BLOCK_WORDS = 1_000_000
_PRIOR = 20.0  # tokens' worth of single-word probability in each context
_MARK, _TOTAL = np.uint64(0), np.uint64(1)  # keys of the edge of a text and of all tokens
_LANE = np.uint64(0xD1342543DE82EF95)


def _hashes(text: str | None) -> np.ndarray:
    return shingles.word_hashes((text or "").encode("utf-8", "surrogatepass"))


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their highest bytes first, all of one rank
    together: small numbers then take little room once Spark compresses them."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _counts(data: list[bytes]) -> np.ndarray:
    """Counts in all and in target documents, one row each."""
    return np.concatenate([np.empty((2, 0), dtype=np.int64), *[_unpacked(d).view(np.int64).reshape(2, -1) for d in data]], axis=1)


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """How many words the texts have, and about how many different ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([np.empty(0, dtype=np.uint64), *map(_hashes, batch.column(0).to_pylist())])
            found, counts = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], names=["key", "n"])

    counted = texts.select("text").mapInArrow(run, "key bigint, n bigint")
    words, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.approx_count_distinct("key", 0.01)).first()
    return words, distinct


class _Block:
    """The tokens of some documents: a mark before each text, then its words.

    ``keys`` are the distinct words and pairs in order; ``single`` and
    ``pair`` say which key stands at each token (a mark ends no pair).
    """

    def __init__(self, docs: pa.Table, target: pa.ChunkedArray):
        words = [_hashes(text) for text in docs["text"].to_pylist()]
        self.sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.chosen = pc.is_in(docs["doc_id"], value_set=target, skip_nulls=True).to_numpy()
        marked = [part for w in words if len(w) for part in (np.array([_MARK]), w)]
        tokens = np.concatenate([np.empty(0, dtype=np.uint64), *marked])
        self.lengths = self.sizes + (self.sizes > 0)
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        inside = np.ones(len(tokens), dtype=bool)
        inside[(np.cumsum(self.lengths) - self.lengths)[self.sizes > 0]] = False
        self.words = np.flatnonzero(inside)
        pairs = shingles.mix64(shingles.mix64(tokens[self.words - 1]) * _LANE + tokens[self.words])
        self.keys, at = np.unique(np.concatenate((tokens, pairs)), return_inverse=True)
        self.single, self.pair = at[: len(tokens)], at[len(tokens) :]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key stands in all documents, and in target ones."""
        both, of_target = np.concatenate((self.single, self.pair)), self.chosen[np.concatenate((self.owner, self.owner[self.words]))]
        return np.bincount(both, minlength=len(self.keys)), np.bincount(both[of_target], minlength=len(self.keys))

    def own(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each token's word, and each pair, stands in its document."""
        owner = np.concatenate((self.owner, self.owner[self.words]))
        _, same, times = np.unique(owner * len(self.keys) + np.concatenate((self.single, self.pair)), return_inverse=True, return_counts=True)
        return times[same[: len(self.single)]], times[same[len(self.single) :]]


def _send_counts(parts: int):
    """A block's keys and counts, divided among ``parts`` ranges of keys."""

    def run(docs: pa.Table, target: pa.Table) -> pa.Table:
        block = _Block(docs, target["doc_id"])
        n, t = block.counts()
        part = ((block.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        rows = [(int(part[s.start]), _packed(np.diff(block.keys[s], prepend=_MARK)), _packed(np.concatenate((n[s], t[s])))) for s in spans]
        # The sums over all tokens travel as one more key, to the first range.
        totals = np.array([block.lengths.sum(), block.lengths[block.chosen].sum()])
        rows += [(-1, _packed(np.array([_TOTAL])), _packed(totals))] if docs.num_rows else []
        part, keys, counts = zip(*rows, strict=True) if rows else ((), (), ())
        at = docs["block"][0].as_py() if docs.num_rows else 0
        return pa.table({"block": pa.array([at] * len(rows), pa.int64()), "part": pa.array(part, pa.int64()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return run


def _add_up(sent: pa.Table) -> pa.Table:
    """The sums over all blocks, for each block in the order of its keys."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in sent["keys"].to_pylist()]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.stack([np.bincount(at, weights=c).astype(np.int64)[at] for c in _counts(sent["counts"].to_pylist())])
    ends = np.cumsum([len(k) for k in keys])
    return sent.select(["block", "part"]).append_column("counts", pa.array([_packed(s.ravel()) for s in np.split(sums, ends[:-1], axis=1)], pa.binary()))


def _score_block(distinct: int):
    """Losses of a block's documents, given the sums for its keys and, as rows
    without counts, the ids of its target documents."""

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block(docs, known.filter(pc.is_null(known["part"]))["doc_id"])
        sums = _counts(known.filter(pc.is_valid(known["part"])).sort_by("part")["counts"].to_pylist())
        (own_single, own_pair), words = block.own(), block.words
        owner, kinds, chance, out = block.owner[words], distinct + 1, 1 / (distinct + 1), []
        for counts, counted in zip(sums, (np.ones(len(block.chosen), dtype=bool), block.chosen), strict=True):
            total, counts = counts[:1], counts[1:]
            single = counts[block.single] - own_single * counted[block.owner]
            pair = counts[block.pair] - own_pair * counted[owner]
            others = (total - block.lengths * counted)[owner] if len(words) else owner
            chance = (single[words] + kinds * chance) / (others + kinds)
            loss = -np.log((pair + _PRIOR * chance) / (single[words - 1] + _PRIOR))
            out.append(np.bincount(owner, weights=loss, minlength=docs.num_rows) / np.maximum(block.sizes, 1))
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": block.sizes, "target_loss": out[1], "background_loss": out[0]})

    return run


def score_documents(docs: DataFrame, is_target: DataFrame) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss and their difference.

    ``is_target`` lists the doc_ids to train the target model
    on; the background model counts all documents.  ``difference`` is the
    background loss minus the target loss per token: higher means closer to
    the target.  Texts without words have losses and difference 0.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ids = is_target.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id is not null").distinct()
    words, distinct = corpus_size(texts)
    blocks = words // BLOCK_WORDS + 1
    own_id = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    dealt = texts.withColumn("block", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(blocks))).otherwise(own_id))
    chosen = ids.select(own_id.alias("block"), "doc_id")
    sent = dealt.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(_send_counts(blocks), "block bigint, part bigint, keys binary, counts binary")
    sums = sent.groupBy("part").applyInArrow(_add_up, "block bigint, part bigint, counts binary")
    known = sums.unionByName(chosen, allowMissingColumns=True)
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block(distinct), "doc_id bigint, n_tokens bigint, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("background_loss") - F.col("target_loss"))


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's losses; the target is what is labelled good."""
    good = read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return score_documents(read_table(spark, folder, "documents"), good)
