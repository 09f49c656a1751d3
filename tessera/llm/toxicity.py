"""Toxicity categories predicted by a chain of classifiers.

A chain (Read et al., 2011) decides one category after another.  Each link is
a logistic model over the words of a text and the probabilities of the
categories before it.  While training, these probabilities come from models
fitted without the row (out-of-fold), so later links learn from the kind of
mistakes that they will meet when scoring.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import with_text_columns
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

TRAINING_ROWS = 8000
FEATURES = 400
FOLDS = 4
# Words that tell the kind of a text already labelled toxic.
CATEGORY_WORDS = {
    "insult": ("clown", "fool", "idiot", "idiota", "idioten", "imbécile", "jerk", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "garbage", "pathetic", "scum", "trash", "vermin", "worthless"),
}
CATEGORIES = (*CATEGORY_WORDS, "toxic")
_WORD = re.compile(r"[^\W\d_]+")
_RIDGE, _STEPS = 0.1, 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last column is 1."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], _RIDGE)
    penalty[-1] = 1e-3
    for _ in range(_STEPS):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def _cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which to answer yes: the best F1 score on
    out-of-fold predictions, midway to the next lower one; 0.5 at most."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + max(y.sum(), 1))
    if not len(p) or not f1.max():
        return 0.5
    at = int(f1.argmax())
    odds = np.log(p[order] / (1 - p[order]))
    return min(0.5, float(_sigmoid((odds[at] + odds[min(at + 1, len(p) - 1)]) / 2)))


class Chain:
    """Linear models in a row over the presence of given words."""

    def __init__(self, words: list[str], links: int):
        self.words = {w: i for i, w in enumerate(words)}
        self.weights: list[np.ndarray] = []
        self.links = links
        self.threshold = 0.5

    def features(self, text: str | None) -> np.ndarray:
        out = np.zeros(len(self.words))
        found = self.words.keys() & set(_WORD.findall((text or "").lower()))
        out[[self.words[w] for w in found]] = 1
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray, seed: int = 11) -> Chain:
        """``labels`` has one column per link, in order."""
        fold = np.random.default_rng(seed).integers(0, FOLDS, len(x))
        x = np.hstack([x, np.ones((len(x), 1))])
        for k in range(self.links):
            y = labels[:, k]
            self.weights.append(_logistic(x, y))
            held = np.empty(len(x))
            for f in range(FOLDS):
                held[fold == f] = _sigmoid(x[fold == f] @ _logistic(x[fold != f], y[fold != f]))
            x = np.hstack([held[:, None], x])
        self.threshold = _cut(held, y)
        return self

    def predict(self, text: str | None) -> list[float]:
        """Probability of each category."""
        x, out = np.append(self.features(text), 1.0), []
        for weights in self.weights:
            out.append(float(_sigmoid(x @ weights)))
            x = np.concatenate(([out[-1]], x))
        return out


def telling_words(rows: DataFrame, label: str, limit: int = FEATURES) -> list[str]:
    """The words whose presence differs most between the labels' rows."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+)"), F.lit(1)))).alias("word")
    total = rows.agg(F.sum(label).alias("t"), F.sum(1 - F.col(label)).alias("n")).first()
    with_label, without = max(total["t"] or 0, 1), max(total["n"] or 0, 1)
    counts = rows.select(label, words).groupBy("word").agg(F.sum(label).alias("t"), F.sum(1 - F.col(label)).alias("n"))
    gap = F.abs(F.col("t") / with_label - F.col("n") / without) / F.sqrt((F.col("t") + F.col("n") + 5) / (with_label + without))
    return [r["word"] for r in counts.where("t + n >= 3").orderBy(gap.desc(), "word").limit(limit).collect()]


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Chain:
    """Fit the chain on at most ``limit`` labelled rows, picked by a hash of
    doc_id.  Only the presence of the telling words leaves the tasks."""
    picked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    kinds = [F.array(*map(F.lit, words)) for words in CATEGORY_WORDS.values()]
    chain = Chain(telling_words(rows, "toxic"), len(CATEGORIES))
    present = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+)"), F.lit(1))
    marks = [(F.arrays_overlap(present, kind) & (F.col("toxic") == 1)).cast("int").alias(f"k{i}") for i, kind in enumerate(kinds)]
    marked = rows.select("text", F.array(*marks, F.col("toxic").cast("int")).cast("array<bigint>").alias("y"))
    compute = lambda texts: [[np.flatnonzero(chain.features(t)).tolist() for t in texts]]
    sample = with_text_columns(marked, compute, "x array<bigint>").select("x", "y").toArrow()
    x = np.zeros((sample.num_rows, len(chain.words)))
    for row, columns in enumerate(sample["x"].to_pylist()):
        x[row, columns] = 1
    order = np.lexsort(x.T) if x.size else slice(None)  # the same folds in every run
    y = np.array([[v or 0 for v in r] for r in sample["y"].to_pylist()], dtype=float).reshape(-1, len(CATEGORIES))
    return chain.fit(x[order], y[order])


def with_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Append one probability per category.

    Null and empty texts have no words and get the lowest probabilities that
    the words' absence gives; repeated rows score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)
    compute = lambda texts: list(zip(*[model.value.predict(t) for t in texts], strict=True))
    return with_text_columns(docs, compute, ", ".join(f"{c} double" for c in CATEGORIES))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities and the verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = train(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs, chain).select("doc_id", *CATEGORIES, (F.col("toxic") >= chain.threshold).alias("is_toxic"))
