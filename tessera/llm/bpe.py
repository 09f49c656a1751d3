"""Byte-pair encoding of whole texts to the ids of a given vocabulary.

A word is encoded by dynamic programming over its prefixes.  The encoding of
a prefix has exactly one possible last token: among the vocabulary entries
that end there (found by a suffix-matching automaton), the one that the
merges would leave beside the last token of the prefix before it.  Following
these last tokens back from the end of the word gives the same ids as
replaying the merges, in time linear in the word's length.

Reads tokenizer files of the ``tokenizers`` library whose model is a
byte-level BPE with a word-end suffix and whose pre-tokenizer keeps the
matches of one pattern.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from tessera.llm.batches import with_text_columns
from tessera.shipping import ship_by_value
from tessera.sources.tables import read_table

ship_by_value(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
_CACHED_WORDS = 150_000
_CACHED_LENGTH = 40
_WHITE = regex.compile(r"\p{White_Space}+")
_END = "\n"  # stands for the word end; the byte alphabet has no such character


def _newer_letters() -> tuple[str, dict[int, str]]:
    """Where the libraries' versions of Unicode differ: ranges of letters that
    ``regex`` knows and ``tokenizers`` does not, and small letters of capitals
    that ``tokenizers`` knows and Python does not.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    new = [c for c in regex.findall(r"\p{L}", every) if unicodedata.category(c) == "Cn"]
    known = {c for part, _ in Split(Regex(r"\P{L}+"), "removed").pre_tokenize_str("".join(new)) for c in part}
    points = np.array([ord(c) for c in new if c not in known] or [0xFFFF])
    runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
    small = Lowercase().normalize_str("\n".join(new)).split("\n")
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs), {ord(c): low for c, low in zip(new, small, strict=True) if low != c}


def _byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts with one tokenizer file's vocabulary and merges."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        suffix = model["end_of_word_suffix"]
        as_key = lambda token: token.removesuffix(suffix) + _END if token.endswith(suffix) else token
        self._text = {str(i): token for token, i in model["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._text |= {str(i): token for token, i in self._special.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        splitter = next(p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = splitter["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        no_letters, self._small = _newer_letters()
        self._ascii_pattern = regex.compile(pattern)
        self._pattern = regex.compile(pattern.replace(r"\p{L}", rf"[\p{{L}}--[{no_letters}]]"), regex.V1)
        self._bytes = _byte_alphabet()
        ids = {as_key(token): i for token, i in model["vocab"].items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[as_key(left)], ids[as_key(right)]
            self._rank[pair] = rank
            self._parts.setdefault(ids[as_key(left + right)], (*pair, rank))
        self._ends = ahocorasick.Automaton()
        for token, i in ids.items():
            self._ends.add_word(token, (i, len(token)))
        self._ends.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}
        self._words = _Recent(self._word)
        self._chunks = _Recent(self._chunk)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one edge of a token while it is being
        merged, each with the rank of the merge that ends it."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if token not in self._parts:
                return out
            until = self._parts[token][2]
            token = self._parts[token][side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens apart when they touch.

        They join if some merge across the border comes before the merges
        that end its two pieces; equal merges run from left to right.
        """
        fits = self._fits.get((left, right))
        if fits is None:
            fits = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in self._edge(right, 0):
                    rank = self._rank.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        fits = False
            if len(self._fits) >= 4 * _CACHED_WORDS:
                self._fits.clear()
            self._fits[left, right] = fits
        return fits

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word given in the byte alphabet."""
        text = word + _END
        size = len(text)
        tokens, lengths = [-1] * (size + 1), [0] * (size + 1)
        known, compatible = self._fits.get, self._compatible
        for end, (token, length) in self._ends.iter(text):
            end += 1
            if lengths[end]:
                continue
            if end > length:
                before = tokens[end - length]
                if before < 0:
                    continue
                fits = known((before, token))
                if fits is None:
                    fits = compatible(before, token)
                if not fits:
                    continue
            tokens[end], lengths[end] = token, length
        out = []
        while size:
            out.append(tokens[size])
            size -= lengths[size]
        out.reverse()
        return out

    def _word(self, word: str) -> str:
        """The ids of one match of the pre-tokenizer's pattern."""
        if not (word.isascii() and word.isprintable()):
            word = "".join([self._bytes[b] for b in word.encode("utf-8", "surrogatepass")])
        return " ".join(map(str, self.word_ids(word)))

    def _chunk(self, chunk: str) -> str:
        """The ids of a piece of text without white space, as decimals."""
        words = self._ascii_pattern.findall(chunk) if chunk.isascii() else self._pattern.findall(chunk.translate(self._small))
        return " ".join(map(self._words.__getitem__, words))

    def encode(self, text: str | None) -> str:
        """The ids of a text, as decimals joined by one space."""
        found: list[str] = []
        text = text or ""
        for part in self._split.split(text) if self._split and "<" in text else [text]:
            if part in self._special:
                found.append(str(self._special[part]))
                continue
            part = unicodedata.normalize("NFC", part)
            # Unlike str.lower, the vocabulary's rule does not look at neighbours.
            part = part.lower() if "Σ" not in part else "".join(map(str.lower, part))
            # str.split also cuts at four control characters that are no white space here.
            chunks = _WHITE.split(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
            found += map(self._chunks.__getitem__, chunks)
        return " ".join(filter(None, found))

    def decode(self, ids: str) -> str:
        """The tokens of the ids, joined by one space."""
        return " ".join(map(self._text.__getitem__, ids.split(" "))) if ids else ""


class _Recent(dict):
    """Remembers what ``compute`` gave for recent short keys.

    Two generations: when the young one is full it becomes the old one, so
    memory is bounded and frequent keys stay.
    """

    def __init__(self, compute: Callable[[str], str]):
        super().__init__()
        self._compute, self._old = compute, {}

    def __missing__(self, key: str) -> str:
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self._old = dict(self)
                self.clear()
            self[key] = value
        return value


_ENCODERS: dict[str, Encoder] = {}


def _encoder(spec: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(spec)
    return _ENCODERS[key]


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word-level vocabulary
    in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def with_token_ids(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Append ``token_ids`` (array of ids) and ``n_tokens`` for each text.

    A null or empty text, or one of white space only, has no ids.  The
    tokenizer file is read once where the job starts and sent to the tasks;
    its size is that of the vocabulary.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def compute(texts: list[str | None]) -> tuple[list, list]:
        ids = [_encoder(spec.value).encode(t) for t in texts]
        numbers = [np.fromstring(i, dtype=np.int64, sep=" ") if i else np.empty(0, dtype=np.int64) for i in ids]
        return numbers, list(map(len, numbers))

    return with_text_columns(docs, compute, "token_ids array<bigint>, n_tokens bigint")


def with_token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Append the number of ids and SHA-256 digests of the ids (decimals
    joined by one space) and of the decoded text."""
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def compute(texts: list[str | None]) -> tuple[list, list, list]:
        encoder = _encoder(spec.value)
        ids = [encoder.encode(t) for t in texts]
        return [i.count(" ") + bool(i) for i in ids], list(map(_sha256, ids)), [_sha256(encoder.decode(i)) for i in ids]

    return with_text_columns(docs, compute, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_digests(docs).drop("text")
