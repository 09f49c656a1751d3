"""A byte-level convolutional network that scores text quality.

Learned filters slide over overlapping windows of a text's bytes, across the
whole text; each filter keeps its strongest answer (max-pooling), and these
answers are combined into one probability.  As a filter's answer is a sum
over the bytes of a window, both training and scoring look weights up by
byte value instead of multiplying matrices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import with_text_columns
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

FILTERS, WIDTH, STRIDE = 16, 8, 3
TRAINING_ROWS = 4000
TRAINING_CHARS, _PIECES = 20_000, 40
_EPOCHS, _BATCH, _RATE = 14, 32, 0.01
_CHUNK = 1 << 16


def _windows(data: np.ndarray) -> int:
    return max(1, -(-max(0, len(data) - WIDTH) // STRIDE) + 1)


def _pool(data: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer over the text, and where it stands.

    ``filters`` has shape (WIDTH, 256, FILTERS).  Texts end in zero bytes up
    to a whole window; long ones are taken in chunks of windows.
    """
    count = _windows(data)
    data = np.pad(data, (0, (count - 1) * STRIDE + WIDTH - len(data)))
    best, where = np.full(FILTERS, -np.inf, dtype=np.float32), np.zeros(FILTERS, dtype=np.int64)
    for first in range(0, count, _CHUNK):
        rows = min(_CHUNK, count - first)
        answers = np.zeros((rows, FILTERS), dtype=np.float32)
        for i in range(WIDTH):
            start = first * STRIDE + i
            answers += filters[i].take(data[start : start + (rows - 1) * STRIDE + 1 : STRIDE], axis=0)
        at = answers.argmax(axis=0)
        top = answers[at, np.arange(FILTERS)]
        where = np.where(top > best, first + at, where)
        best = np.maximum(best, top)
    return best, where


class Network:
    """Filters, output weights and bias."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.out = rng.normal(0, 0.5, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)

    def score(self, data: bytes) -> float:
        """Probability that the text is good."""
        pooled, _ = _pool(np.frombuffer(data, dtype=np.uint8), self.filters)
        return float(1 / (1 + np.exp(-np.clip(np.tanh(pooled) @ self.out + self.bias[0], -30, 30))))

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 5) -> Network:
        """Train with Adam on the log loss, both classes weighing the same."""
        rng = np.random.default_rng(seed)
        data = [np.frombuffer(t, dtype=np.uint8) for t in texts]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        parameters = [self.filters, self.out, self.bias]
        means, squares = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
        step = 0
        for epoch in range(_EPOCHS):
            order = rng.permutation(len(data))
            for at in range(0, len(order), _BATCH):
                gradients = [np.zeros_like(p) for p in parameters]
                batch = order[at : at + _BATCH]
                for x in batch:
                    pooled, where = _pool(data[x], self.filters)
                    hidden = np.tanh(pooled)
                    error = weight[x] * (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.bias[0], -30, 30))) - labels[x]) / len(batch)
                    gradients[1] += error * hidden
                    gradients[2] += error
                    back = error * self.out * (1 - hidden**2)
                    for i in range(WIDTH):
                        place = where * STRIDE + i
                        value = np.where(place < len(data[x]), data[x].take(place, mode="clip") if len(data[x]) else 0, 0)
                        gradients[0][i, value, np.arange(FILTERS)] += back
                step += 1
                rate = _RATE * (1 - epoch / _EPOCHS)
                for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self


def train(rows: DataFrame, limit: int = TRAINING_ROWS) -> Network:
    """Fit on at most ``limit`` labelled rows (doc_id, text, quality).

    Rows are picked by a hash of doc_id.  Of a text beyond ``TRAINING_CHARS``
    characters the network learns from as many, in pieces spread evenly over
    the whole text, so the sample's size is bounded.  Without rows of both
    labels the network stays neutral.
    """
    size, length = TRAINING_CHARS // _PIECES, F.length("text")
    piece = lambda i: F.substring(F.col("text"), F.floor(i * (length - size) / (_PIECES - 1)).cast("int") + 1, F.lit(size))
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(_PIECES - 1)), piece), "\n")
    usable = rows.where(F.col("quality").isin(0, 1) & F.col("text").isNotNull())
    text = F.when(length <= TRAINING_CHARS, F.col("text")).otherwise(spread)
    sample = usable.select("quality", F.encode(text, "utf-8").alias("data"), F.xxhash64("doc_id").alias("order")).orderBy("order", "data").limit(limit).toArrow()
    labels = np.array(sample["quality"].to_pylist(), dtype=np.float32)
    network = Network()
    if len(set(labels)) < 2:
        network.out[:] = 0
        return network
    return network.fit(sample["data"].to_pylist(), labels)


def with_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Append ``score`` (0 to 1) for each whole text; null counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(network)
    compute = lambda texts: [[model.value.score((t or "").encode("utf-8", "surrogatepass")) for t in texts]]
    return with_text_columns(docs, compute, "score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a third of the ids is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out & F.col("quality").isin(0, 1))
    labels = labels.join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    labels = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_ROWS)
    scored = with_quality(docs, train(docs.join(F.broadcast(labels), "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
