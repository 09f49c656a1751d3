"""Vector groups, ranked search and conversation repair against plain versions.

Vectors, texts and chat turns are made up here.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import conversation_repair, ranked_search, vector_duplicates

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def cheapest(turns: str, faults: str) -> tuple[str, int]:
    """Least cost and letters, worked out from the last turn to the first."""
    n, far = len(turns), (10**9, "")
    best = {(n, 0): (0, ""), (n, 1): (4, "II"), (n, 2): (2, "I"), (n, 3): (0, "")}
    for at in range(n - 1, -1, -1):
        best |= {(at, q): far for q in range(4)}
        for q in [0, 1, 2, 3] * 6:
            due, late = (2, 2, 3, 2)[q], int(faults[at] == "t")
            ways = [(2, "I", at, due), (3, "D", at + 1, q)]
            if faults[at] not in "bd":
                ways.append((2 + late, "R", at + 1, due))
                ways += [(late, "K", at + 1, due)] if turns[at] == " sua"[due] else []
                ways += [(late, "K", at + 1, 1)] if q == 0 and turns[at] == "s" else []
            best[at, q] = min([best[at, q], *((cost + best[i, s][0], letter + best[i, s][1]) for cost, letter, i, s in ways)])
    return best[0, 0][::-1]


@pytest.mark.parametrize("block", [4096, 3])
def test_edits_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "_BLOCK", block)
    conversation_repair._walk.cache_clear()
    rng = random.Random(1)
    for _ in range(2000):
        n = rng.randrange(12)
        turns, faults = "".join(rng.choices("suuaa ", k=n)), "".join(rng.choices("....bdt", k=n))
        assert conversation_repair.cheapest_edits(turns, faults) == cheapest(turns, faults)


TURNS = "conv_id long, turn long, role string, text string, audit int"


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be short."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 1, "user", " \t"), (2, 4, "assistant", "Well"), (2, 4, "assistant", "Well"),
        (3, None, None, None), (4, 5, "assistant", "é" * 70_000 + "!"), (None, 1, "user", "Hi?"),
    ]
    frame = spark.createDataFrame([(*r, 7) for r in rows], TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(frame).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be short.", "user:Hi?", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 7, "KDKD", digest("user:Hi?", "assistant:Well")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:" + "é" * 70_000 + "!")),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Hi?", "assistant:")),
    }
    turns = conversation_repair.repaired_turns(frame).where("conv_id in (2, 3)").orderBy("place")
    assert [tuple(r) for r in turns.collect()] == [(2, 0, "user", "Hi?"), (2, 1, "assistant", "Well")]
    assert conversation_repair.repair_report(frame.where("false")).count() == 0


def groups(vectors: list, cosine: float) -> dict:
    """Links and smallest reachable id from all pairs."""
    unit = lambda v: np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v)))
    usable = {i: unit(v) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    group, links = {i: i for i, _ in vectors}, Counter()
    for a, x in usable.items():
        for b, y in usable.items():
            if a < b and len(x) == len(y) and x @ y >= cosine:
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (links[i], group[i]) for i in group}


@pytest.mark.parametrize("block", [2048, 4])
def test_vector_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "_BLOCK", block)
    monkeypatch.setattr(vector_duplicates, "_BUCKET_VECTORS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + rng.normal(size=12) * rng.choice([0.02, 0.3])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(20)]
    rows += [(400, None), (401, []), (402, [0.0] * 12), (403, [None] * 12), (404, [float("nan")] * 12), (405, [1e300] * 12), (406, [1.0] * 12), (407, [1.0] * 3)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.group_vectors(frame).collect()}
    expected = groups(rows, 0.9)
    assert len(found) == len(rows)
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in expected.values())
    assert np.mean([found[i][1] == expected[i][1] for i in found]) > 0.98
    assert found[405] == (1, 405) and found[406] == (1, 405) and found[402] == (0, 402)
    assert vector_duplicates.group_vectors(frame.where("false")).count() == 0


def test_repeated_vectors_link_with_each_other(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [2.0, 4.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_duplicates.group_vectors(frame).collect()), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)]


def test_chance_of_missing_a_pair_stays_the_same():
    for n in (10, 10**5, 10**9):
        numbers, tables = vector_duplicates.table_shape(n, 0.9)
        assert (1 - vector_duplicates.agreement(0.9) ** numbers) ** tables <= vector_duplicates.MISSED


def ranking(docs: list, items: dict, k: int) -> set:
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
    bags = [(i, Counter(split(text))) for i, text in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df, out = Counter(w for _, b in bags for w in b), set()
    for name, text in items.items():
        scores = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m)) for w in set(split(text)))
            scores += [(-score, i)] if score > 0 and i is not None else []
        out |= {(name, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("query_bytes", [1 << 24, 40])
def test_ranked_documents_match_plain_scores(spark, query_bytes):
    rng = random.Random(3)
    pool = ["Ab", "c9", "été", "x_y", "日本", "de", "The", "the", "q", "r", "s", "t"]
    docs = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(200)]
    docs += [(1000 + i, "the Ab, c9") for i in range(30)] + [(2000, None), (2001, ""), (2002, "--"), (2003, "q " * 50_000), (None, "r s t")]
    items = {1: "The ab", 2: "été-日本! q", 3: None, 4: "none of these", 5: "", 6: "r S t x y", None: "c9"}
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string")
    asked = spark.createDataFrame([*items.items(), (1, "The ab")], "item_id long, text string")
    found = [tuple(r) for r in ranked_search.search(frame, asked, k=7, query_bytes=query_bytes).collect()]
    assert len(found) == len(set(found)) and set(found) == ranking(docs, items, 7)
    assert ranked_search.search(frame.where("false"), asked).count() == 0
    assert ranked_search.search(frame, asked.where("false")).count() == 0
