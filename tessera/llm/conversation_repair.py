"""Repair of conversations by the cheapest edits.

A conversation for training is an optional system turn and then user and
assistant in turns: ``(s?(ua)+)?`` by the initials of its roles.  Turns that
are blank, repeated or cut off, and roles out of order, are repaired by
keeping (K), re-roling (R) and deleting (D) turns and by inserting (I) empty
ones.  Edits are steps through a lattice of turns and speakers.  Dijkstra's
search runs from both of its ends until no other cheapest path can cross
between them; of all cheapest paths the one whose letters come first is taken.

Spark sorts each conversation, and its rows stream through one task: memory
holds two letters a turn, never the texts.  Long conversations are searched
block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import WHITE_SPACE
from tessera.shipping import ship_by_value

ship_by_value(__name__)

# Who spoke last; the speaker due next; what it costs to end here, and how.
START, SYSTEM, USER, ASSISTANT = range(4)
_DUE = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_END_COSTS, _END = (0, 4, 2, 0), ("", "II", "I", "")
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}  # "." marks a sound turn
_BLOCK = 4096
_REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
_TURNS = "conv_id bigint, place bigint, role string, text string"


def _kept_as(state: int, initial: str) -> int | None:
    """Who has spoken after a turn is kept, or None where it does not fit."""
    if state == START and initial == "s":
        return SYSTEM
    return _DUE[state] if initial == _ROLE[_DUE[state]][0] else None


def _edits(turns: str, faults: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost and next node of every edit before the turn ``at``."""
    yield "I", INSERT_COST, at, _DUE[state]
    yield "D", DELETE_COST, at + 1, state
    if faults[at] not in "bd":
        extra = TRUNCATED_COST if faults[at] == "t" else 0
        yield "R", REROLE_COST + extra, at + 1, _DUE[state]
        kept = _kept_as(state, turns[at])
        if kept is not None:
            yield "K", extra, at + 1, kept


class _Search:
    """Dijkstra's search from one end; ``done`` holds settled costs."""

    def __init__(self, starts: Iterable[tuple[int, int, int]], steps: Callable):
        self.heap, self.steps, self.done = list(starts), steps, {}
        heapify(self.heap)

    def nearest(self) -> float:
        while self.heap and self.heap[0][1:] in self.done:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: dict | None = None) -> float:
        """Settle the nearest node; the cost of the best path that it joins to ``other``."""
        cost, at, state = heappop(self.heap)
        self.done[at, state] = cost
        crossing, other = float("inf"), other or {}
        for step, i, q in chain([(0, at, state)], self.steps(at, state)):
            crossing = min(crossing, cost + step + other.get((i, q), float("inf")))
            if (i, q) not in self.done:
                heappush(self.heap, (cost + step, i, q))
        return crossing


def _backward(turns: str, faults: str, ahead: tuple) -> _Search:
    """A search from the goal, which the end of a block reaches at the costs ``ahead``."""

    def into(at: int, state: int) -> Iterator[tuple[int, int, int]]:
        if at > len(turns):
            yield from ((cost, len(turns), q) for q, cost in enumerate(ahead))
            return
        for i in range(max(0, at - 1), min(at, len(turns) - 1) + 1):
            for q in range(4):
                for _, cost, *node in _edits(turns, faults, i, q):
                    if node == [at, state]:
                        yield cost, i, q

    return _Search([(0, len(turns) + 1, START)], into)


def _costs(turns: str, faults: str, ahead: tuple) -> tuple:
    """What finishing costs at the start of a block, by who spoke last."""
    search = _backward(turns, faults, ahead)
    while search.nearest() < float("inf"):
        search.settle()
    return tuple(search.done[0, q] for q in range(4))


@lru_cache(maxsize=1 << 14)
def _walk(turns: str, faults: str, state: int, ahead: tuple) -> tuple[str, int, int]:
    """Letters of the cheapest edits of a block, who speaks last, and the cost to the end."""

    def steps(at: int, q: int) -> list[tuple[int, int, int]]:
        if at < len(turns):
            return [edit[1:] for edit in _edits(turns, faults, at, q)]
        return [(ahead[q], at + 1, START)] if at == len(turns) else []

    forward, backward = _Search([(0, 0, state)], steps), _backward(turns, faults, ahead)
    best = float("inf")
    # Paths of equal cost cross between the searches until their fronts add up to more.
    while forward.nearest() + backward.nearest() <= best and min(forward.nearest(), backward.nearest()) < float("inf"):
        side, other = (forward, backward) if forward.nearest() <= backward.nearest() else (backward, forward)
        best = min(best, side.settle(other.done))
    left = dict(backward.done)
    for cost, at, q in sorted(((c, *node) for node, c in forward.done.items() if node not in left), reverse=True):
        if any(cost + step + left.get((i, s), float("inf")) == best for step, i, s in steps(at, q)):
            left[at, q] = best - cost
    letters, at = [], 0
    while at < len(turns):
        cheapest = [e for e in _edits(turns, faults, at, state) if e[1] + left.get(e[2:], float("inf")) == left[at, state]]
        letter, _, at, state = min(cheapest)
        letters.append(letter)
    return "".join(letters), state, best


def cheapest_edits(turns: str, faults: str) -> tuple[str, int]:
    """The audit (a letter per edit) and cost of repairing a conversation.

    ``turns`` holds the initial of each role and ``faults`` a letter for each
    turn: b and d must be deleted, t costs extra to keep, anything else is sound.
    """
    blocks = [(turns[i : i + _BLOCK], faults[i : i + _BLOCK]) for i in range(0, len(turns), _BLOCK)]
    ahead = [_END_COSTS]
    for block in reversed(blocks[1:]):
        ahead.append(_costs(*block, ahead[-1]))
    state, letters, costs = START, [], []
    for block, left in zip(blocks, reversed(ahead), strict=False):
        part, state, cost = _walk(*block, state, left)
        letters.append(part)
        costs.append(cost)
    return "".join([*letters, _END[state]]), costs[0] if costs else 0


def _edited(texts: Iterable[tuple], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave."""
    state, texts = START, iter(texts)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(texts)
        if letter == "D":
            continue
        state = _kept_as(state, role[:1]) if letter == "K" else _DUE[state]
        yield (role if letter == "K" else _ROLE[state]), text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id, figures, audit and repaired turns, as a stream.

    Its rows come twice: first without texts, to plan the edits, then with
    them.  The turns have to be read before the next conversation is asked for.
    """
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    for name, own in groupby(rows, key=lambda row: row[0]):
        parts = groupby(own, key=lambda row: row[1])
        initials, faults, numbers, low, high, last = [], [], 0, 0, -1, None
        for _, _, turn, initial, fault, _, _ in next(parts)[1]:
            initials.append(initial or " ")
            faults.append(fault)
            if turn is not None and turn != last:
                low, high, last, numbers = (low if numbers else turn), turn, turn, numbers + 1
        turns, faults = "".join(initials), "".join(faults)
        audit, cost = cheapest_edits(turns, faults)
        illegal = sum(pair not in {("s", "u"), ("u", "a"), ("a", "u")} for pair in zip(turns, turns[1:]))
        figures = (high - low + 1 - numbers, *(faults.count(f) for f in FAULTS), illegal, cost, audit)
        texts = ((row[5], row[6]) for _, part in parts for row in part)
        yield name, figures, _edited(texts, audit)


def _written(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows, which end in two texts, as batches of about 4 MB."""
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])
    held, size = [], 0
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
            size += 100 + len(row[-2]) + len(row[-1])
        if held and (row is None or size > 4 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), fields, strict=True)], schema=fields)
            held, size = [], 0


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for name, figures, turns in _conversations(batches):
            digest = hashlib.sha256()
            for place, (role, text) in enumerate(turns):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield name, *figures, digest.hexdigest()

    yield from _written(rows(), _REPORT)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((name, place, role, text) for name, _, turns in _conversations(batches) for place, (role, text) in enumerate(turns))
    yield from _written(rows, _TURNS)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in order: all faults first, then all texts.

    Faults are found on digests of the turns, so texts are shuffled once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ends = F.rtrim(text, F.lit(WHITE_SPACE))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("key", F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256))
    marks = rows.select("conv_id", "turn", "key", F.left("role", F.lit(1)).alias("initial"), (ends == "").alias("blank"), F.right(ends, F.lit(1)).isin(".", "!", "?").alias("ended"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn"))
    marks = marks.withColumn("copy", copy)
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(~F.col("ended"), "t").otherwise(".")
    nothing = F.lit(None).cast("string")
    planned = marks.select("conv_id", F.lit(0).alias("part"), "turn", "initial", fault.alias("fault"), nothing.alias("role"), nothing.alias("text"), "key", "copy")
    spoken = rows.select("conv_id", F.lit(1).alias("part"), "turn", nothing.alias("initial"), nothing.alias("fault"), "role", "text", "key", F.lit(0).alias("copy"))
    ordered = planned.unionByName(spoken).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "key", "copy")
    return ordered.drop("key", "copy")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation with what is wrong and how it is repaired.

    ``turns`` has conv_id, turn, role and text; other columns are left aside.
    Rows go by turn, null first; different rows of one turn in an order fixed
    by their content.  Null roles and texts count as empty.  Each turn has one
    fault at most: blank, else duplicate (same role and text seen earlier),
    else truncated (no ``.``, ``!`` or ``?`` at its end).  ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles do not follow
    each other.  ``repaired_sha256`` digests the repaired ``role:text`` lines.
    """
    return _in_order(turns).mapInArrow(_report, _REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text.

    Conversations of which nothing is left give no rows.
    """
    return _in_order(turns).mapInArrow(_repaired, _TURNS)
