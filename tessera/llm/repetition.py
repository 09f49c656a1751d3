"""Quality rules: reject documents made of repeated text.

Each document's words get a suffix array.  Neighbouring suffixes share their
longest common prefix, which gives, for every word, the longest passage that
starts there and stands elsewhere in the document too.  The union of these
passages is the repeated part; a document goes if that part, or one single
repeat, is too long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import shingles
from tessera.llm.batches import with_text_columns
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

MIN_REPEAT_WORDS = 8
MAX_COVERED_FRACTION = 0.3
MAX_LONGEST_FRACTION = 0.15  # decides on passages repeated back to back, whose copies overlap
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_BLANK = " \t\n\v\f\r"

FIELDS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, repeated_words bigint, longest_repeat bigint, base_failed boolean, kept boolean"


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage starting there
    that also starts at another position (0 if the word is unique)."""
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    order = np.argsort(words, kind="stable")
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    ordered = words[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    alone = first & np.concatenate((first[1:], [True]))
    tied, levels, step = order[~alone], [rank.copy()], 1
    # Prefix doubling: only suffixes still tied with another are sorted again.
    while len(tied):
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + step, n)] + 1
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        group = key // (n + 1)
        first = np.concatenate(([True], key[1:] != key[:-1]))
        start = np.concatenate(([True], group[1:] != group[:-1]))
        at = np.arange(len(tied))
        rank[tied] = group + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(start, at, 0))
        tied = tied[~(first & np.concatenate((first[1:], [True])))]
        step *= 2
        levels.append(rank.copy())
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        same = (a < n) & (b < n) & (levels[k][np.minimum(a, n)] == levels[k][np.minimum(b, n)])
        common += same * (1 << k)
    out = np.empty(n, dtype=np.int64)
    out[suffixes] = np.maximum(np.concatenate(([0], common)), np.concatenate((common, [0])))
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """How many of ``n`` positions the spans cover together."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(change[:n])))


def _measure(text: str | None) -> tuple:
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, dtype=np.uint8)
    words = shingles.word_hashes(data, lower=False)
    n = len(words)
    white = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word_chars = int(np.count_nonzero(~white & ((raw & 0xC0) != 0x80)))
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANK)]
    repeat_words = repeated = longest = 0
    if n >= 4:
        length = longest_repeats(words)
        threes = np.flatnonzero(length >= 3)
        repeat_words = covered(threes, np.full(len(threes), 3), n)
        spans = np.flatnonzero(length >= MIN_REPEAT_WORDS)
        repeated = covered(spans, length[spans], n)
        longest = int(length[spans].max(initial=0))
    failed = n < 50 or 100 * repeat_words > 50 * n
    kept = not failed and repeated <= MAX_COVERED_FRACTION * n and longest <= MAX_LONGEST_FRACTION * n
    return n, word_chars, int(np.count_nonzero(_SYMBOLS[raw])), len(lines) - len(set(lines)), repeat_words, repeated, longest, failed, kept


def _measure_all(texts: list[str | None]) -> list[tuple]:
    return list(zip(*map(_measure, texts), strict=True))


def with_repetition(docs: DataFrame) -> DataFrame:
    """Append the word, symbol and repetition figures and the verdict.

    ``repeated_words`` counts the words inside passages of at least
    ``MIN_REPEAT_WORDS`` words found twice or more in the document, and
    ``longest_repeat`` is the longest of them.  A null or empty text has no
    words and is rejected; repeated rows are each judged alike.
    """
    return with_text_columns(docs, _measure_all, FIELDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_repetition(docs).drop("text")


def keep_varied(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    verdict = with_repetition(docs.withColumn("_row", F.struct(*[docs[c] for c in docs.columns])).select("_row", F.col("text")))
    return verdict.where("kept").select("_row.*")
