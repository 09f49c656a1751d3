"""Corpus operators against brute-force versions, over rows made up here.

Texts, addresses, card and account numbers are invented for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, fixity, hyperminhash, language_model, mixing, near_duplicates, personal_data, quality_network, repetition, shingles, toxicity, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, root int"


def texts(seed: int = 0, n: int = 60) -> list:
    """Made-up texts with copies, near copies, odd and very long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(300)]
    out = [" ".join(rng.choice(words) for _ in range(rng.randrange(60, 160))) for _ in range(n)]
    for i in range(0, n, 3):
        changed = out[i].split(" ")
        changed[rng.randrange(len(changed))] = "other"
        out += [out[i], " ".join(changed), " ".join(changed[: len(changed) // 2])]
    return [*out, None, "", " \t\n", "one", "One two", "same " * 9000, "x" * 50_000, "a b \x1c c", out[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 9 == 0 else f"s{i % 4}", "x", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_longest_repeats_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 25)).astype(np.uint64)
        n = len(words)
        common = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), 0)
        expected = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert repetition.longest_repeats(words).tolist() == expected


def test_repetition_figures_and_verdicts(docs, none):
    for row in repetition.with_repetition(docs).collect():
        words, lines = WORD.findall(row.text or ""), [x for x in (row.text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row.kept <= (not row.base_failed)
    kept = repetition.keep_varied(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 1").count() == 1
    assert repetition.keep_varied(none).count() == 0


@pytest.mark.parametrize(("paragraph", "copies", "kept"), [(220, 2, False), (55, 8, False), (10, 20, False), (100, 2, True), (0, 0, True)])
def test_texts_with_repeated_paragraphs_go(paragraph, copies, kept):
    # Made-up texts of 1000 words; none has half of its words in repeats.
    words = [f"w{i}" for i in range(1000 - paragraph * copies)] + [f"p{i}" for i in range(paragraph)] * copies
    figures = repetition._measure(" ".join(words))
    assert (figures[-2], figures[-1]) == (False, kept)


def shingle_groups(rows: list, width: int) -> dict:
    """Set sizes and components from all pairs."""
    sets, group = {}, {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        group[i] = i
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups_match_all_pairs(docs, width):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_duplicates(docs, width).collect()}
    assert found == shingle_groups([(r.doc_id, r.text) for r in docs.distinct().collect()], width)


def test_wide_clusters_are_divided_without_losing_links(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 100)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_duplicates(docs, 4).collect()}
    assert found == shingle_groups([(r.doc_id, r.text) for r in docs.distinct().collect()], 4)


def test_one_document_of_each_group_stays(docs, none):
    kept = near_duplicates.keep_first_copies(docs)
    assert kept.columns == docs.columns
    groups = shingle_groups([(r.doc_id, r.text) for r in docs.distinct().collect()], 5)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, group) in groups.items() if i == group)
    assert near_duplicates.keep_first_copies(none).count() == 0


def test_connected_components_of_a_chain(spark):
    edges = spark.range(200).where("id % 50 <> 49").select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = near_duplicates.connected(edges).groupBy("root").agg(F.min("node").alias("low"), F.count("*").alias("n"))
    assert sorted((r.low, r.n) for r in roots.collect()) == [(0, 50), (50, 50), (100, 50), (150, 50)]


def test_register_similarity_estimates_jaccard():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    near, far = hyperminhash.registers(pool[:2000]), hyperminhash.registers(pool[1000:])
    assert abs(hyperminhash.similarity(near, far) - 1 / 3) < 0.12
    assert len(next(shingles.shingle_sets(["a b c"], 4))) == 1


def test_personal_data_spans(spark, none):
    rows = [
        ("mail a.b@c.example or 10.0.0.256 and 10.0.0.1", ["email:5:18", "ip:37:45"]),
        ("é 4111 1111 1111 1111, 4111 1111 1111 1112", ["card:2:21"]),
        ("+1 (555) 010-9999 4111111111111111 end", ["phone:0:17", "card:18:34"]),
        ("GB82 WEST 1234 5698 7654 32 GB83 WEST 1234 5698 7654 32", ["iban:0:27"]),
        ("call 555-010-9999 but order 555-010-9998 x", ["phone:5:17"]),
        ("call 555-010-9999 or 555-010-9998", ["phone:5:17", "phone:21:33"]),
        ("tel" + ", 555-010-9999" * 6, [f"phone:{5 + 14 * i}:{17 + 14 * i}" for i in range(6)]),
        ("é🙂 555-010-9999 (mobile)", ["phone:3:15"]),
        ("order 555-010-9999, call 555-010-9998", ["phone:25:37"]),
        ("to GB38WEST12345698765448 now", ["iban:3:25", "card:11:25"]),
        (None, []),
        ("", []),
    ]
    found = personal_data.with_personal_data(spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)], "doc_id int, text string, pii string"))
    listed = found.orderBy("doc_id").select(F.transform("pii", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))).collect()
    assert [r[0] for r in listed] == [spans for _, spans in rows]
    masked = personal_data.mask_personal_data(spark.createDataFrame([("mail a.b@c.example!", 1), (None, 2), ("to GB38WEST12345698765448 now", 3)], "text string, n int"))
    assert sorted(map(tuple, masked.collect()), key=lambda r: r[1]) == [("mail [email]!", 1), (None, 2), ("to [iban] now", 3)]
    assert personal_data.mask_personal_data(none).count() == 0


def test_thousands_of_spans_in_one_text(spark):
    # Made-up addresses and numbers, over many blocks of the folds.
    kinds = {"email": "é{}@mail.example", "phone": "+1 555 010 {}", "ip": "10.0.0.{}"}
    pieces = [(kind, form.format(1000 + i if kind == "phone" else i % 250)) for i in range(3000) for kind, form in kinds.items()]
    text = "".join(f"{piece}; " for _, piece in pieces)
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    at, expected = 0, []
    for kind, piece in pieces:
        expected.append((kind, at + piece.startswith("é"), at + len(piece)))
        at += len(piece) + 2
    assert [(s.kind, s.start, s.end) for s in personal_data.with_personal_data(rows).first().pii] == expected
    assert personal_data.mask_personal_data(rows).first().text == "".join(f"{'é' * (kind == 'email')}[{kind}]; " for kind, _ in pieces)


def test_token_ids_match_the_library(docs, none):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    encoder = bpe.Encoder(bpe.read_tokenizer())
    rng = random.Random(2)
    odd = ["".join(rng.choice("abeinthor 'sT.1É漢🙂") for _ in range(rng.randrange(40))) for _ in range(500)]
    for text in [*odd, "I'm <|endoftext|> DON'T", "ΟΔΟΣ Σ", "aaaa" * 900, *("a" + chr(c) + "b" for c in range(0x550, 0x30000, 37) if not 0xD800 <= c < 0xE000), "a\u0558b"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == " ".join(map(str, ids))
        assert encoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)
    for row in bpe.with_token_ids(docs).collect():
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
    assert bpe.with_token_digests(none).count() == 0


def test_mix_reaches_targets_within_one_document(docs, none):
    taken = mixing.mix(docs.dropDuplicates(["doc_id"])).join(docs.dropDuplicates(["doc_id"]).select("doc_id", "source"), "doc_id").toPandas()
    words = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts())}
    assert all(words[r.doc_id] == r.size and r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size for r in taken.itertuples())
    for _, rows in taken.groupby(taken["source"].fillna("none")):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].max()
    assert abs(taken.groupby(taken["source"].fillna("none"))["target"].first().sum() - sum(words.values())) < 1
    assert mixing.mix(none).count() == 0


def test_drawn_documents_match_one_ordered_pass(spark, monkeypatch):
    # Made-up sizes; one source holds most documents, and no table is broadcast.
    monkeypatch.setattr(mixing, "_CELLS", 8)
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(30), rng.choice(["a", "b", None, "b", "b", "b"])) for i in range(600)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
        found = {r.doc_id: r for r in mixing.mix(frame).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17)), 11) + 0.5) / float(1 << 53)
    keys = {r.doc_id: r.key for r in frame.select("doc_id", (-F.log(uniform)).alias("key")).collect()}
    assert len(found) == len(rows)
    for source in ("a", "b", None):
        ids = sorted((i for i, _, s in rows if s == source), key=lambda i: (keys[i], i))
        total, target = sum(found[i].size for i in ids), found[ids[0]].target
        epochs, through = min(int(target // total), 3), 0
        rest = target - epochs * total
        for i in ids:
            before, through = through, through + found[i].size
            drawn = through <= rest or before < rest and through - rest < rest - before
            assert found[i].taken == (epochs + drawn) * found[i].size


def test_small_sources_stop_at_three_epochs(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0.0})


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.3, 8).round(1).tolist()) for i in range(300)]
    rows += [(300, rows[5][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if i < 301}
    expected = set()
    for q in range(0, 301, 25):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_products(frame, F.col("vec_id") % 25 == 0).collect()} == expected
    assert vector_search.top_products(frame.where("false"), F.lit(True)).count() == 0


def test_damaged_records_are_found(spark):
    pages = spark.range(400).select((F.col("id") % 3).alias("archive"), "id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 90).alias("record"))
    original = fixity.with_offsets(pages, "id")
    flipped = F.when(F.col("id") == 77, F.overlay("record", F.lit("?"), F.lit(5))).otherwise(F.col("record"))
    replica = original.where("id <> 200").withColumn("record", flipped)
    found = fixity.damaged(original, replica).join(original, ["archive", "offset"])
    assert sorted((r.id, r.status) for r in found.collect()) == [(77, "altered"), (200, "missing")]
    assert fixity.damaged(original, original).count() == 0
    assert fixity.damaged(original.where("false"), original.where("false")).count() == 0


def test_records_after_a_cut_or_lost_one_are_sound(spark):
    # Made-up records; the replica lacks two and has one cut short, so all later ones moved.
    uri = F.concat(F.lit("http://a.example/"), F.col("id").cast("string"))
    pages = spark.range(600).select((F.col("id") % 3).alias("archive"), "id", fixity.warc_record(uri, F.repeat(F.sha2(F.col("id").cast("string"), 256), 90)).alias("record"))
    cut = F.when(F.col("id") == 77, F.expr("left(record, length(record) - 9)")).otherwise(F.col("record"))
    original = fixity.with_offsets(pages, "id")
    replica = fixity.with_offsets(pages.where("id not in (30, 200)").withColumn("record", cut), "id")
    found = fixity.damaged(original, replica)
    assert found.count() == 3
    assert sorted((r.id, r.status) for r in found.join(original, ["archive", "offset"]).collect()) == [(30, "missing"), (77, "altered"), (200, "missing")]


def test_damage_in_unnamed_archives_and_long_records(spark):
    # Made-up records; one has 100,000 lines and no blank line.
    rows = [(None, 0, "WARC-Target-URI: http://a.example/\n" + "a: b\n" * 100_000), (None, 600_000, "x"), ("b", 0, "y"), ("b", None, None)]
    original = spark.createDataFrame(rows, "archive string, offset long, record string")
    replica = spark.createDataFrame([(None, 0, rows[0][2] + "?"), *rows[2:]], original.schema)
    found = fixity.damaged(original, replica).select("archive", "offset", "status").collect()
    assert sorted(map(tuple, found), key=str) == [(None, 0, "altered"), (None, 600_000, "missing")]


def test_repeated_queries_and_missing_ids_in_vector_search(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0]), (2, [0.25, 1.0]), (None, [9.0, 9.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_products(frame, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 32768), (0, 2, 2, 16384)]


def test_the_network_learns_from_long_texts(spark):
    # Made-up texts beyond the length that is learned from whole; marks stand all over.
    rng, rows = random.Random(6), []
    for i in range(80):
        words = ["".join(rng.choices("abcde", k=4)) for _ in range(6000)]
        rows.append((i, " ".join(w + " %%$$%%" * (i % 2) if k % 40 == 0 else w for k, w in enumerate(words)), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_network.train(frame.where("doc_id < 60"))
    scored = quality_network.with_quality(frame.where("doc_id >= 60"), network).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 19


def expected_losses(corpus: dict, target: set) -> dict:
    """Background and target loss of each text from plain counts of the other texts."""
    split, out = {i: (t or "").split() for i, t in corpus.items()}, {}
    kinds = len({w for words in split.values() for w in words}) + 1
    for i, words in split.items():
        chance, losses = lambda w: 1 / kinds, []
        for ids in (set(corpus) - {i}, target - {i}):
            marked = [["", *split[j]] for j in ids if split.get(j)]
            single, pairs = Counter(w for t in marked for w in t), Counter(p for t in marked for p in zip(t, t[1:]))
            chance = lambda w, base=chance, single=single: (single[w] + kinds * base(w)) / (single.total() + kinds)
            loss = [-np.log((pairs[a, b] + language_model._PRIOR * chance(b)) / (single[a] + language_model._PRIOR)) for a, b in zip(["", *words], words)]
            losses.append(sum(loss) / max(len(words), 1))
        out[i] = losses
    return out


@pytest.mark.parametrize("block_words", [5, 1000])
def test_losses_match_counts(spark, none, monkeypatch, block_words):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    corpus = {1: "a b a b x y x", 2: "b a y z", 3: None, 4: "a x b", 5: "a a b b a", 6: "x y x q"}
    rows = spark.createDataFrame(list(corpus.items()), "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [1, 4, 4, 999, None]], "doc_id long")
    found = {r.doc_id: r for r in language_model.score_documents(rows, ids).collect()}
    for i, (far, near) in expected_losses(corpus, {1, 4}).items():
        assert found[i].n_tokens == len((corpus[i] or "").split())
        assert (found[i].background_loss, found[i].target_loss) == pytest.approx((far, near))
    assert language_model.score_documents(none, none).count() == 0


def test_pairs_of_rare_words_count(spark):
    # Made-up texts: the last two hold the same rare words, only one in the order of the target.
    common = [" ".join(f"c{i}" for i in range(k, k + 400)) for k in range(0, 2800, 400)] * 3
    rare = [f"r{i}" for i in range(40)]
    texts = [*common, " ".join(rare), " ".join(rare), " ".join(rare[::-1])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.target_loss for r in language_model.score_documents(rows, rows.where("doc_id = 21")).collect()}
    assert found[22] < found[23] - 0.1


def test_odd_rows_have_finite_losses(spark, docs):
    scores = language_model.score_documents(docs, docs.where("doc_id % 2 = 0"))
    assert scores.count() == docs.count()
    assert scores.where("isnan(difference) or abs(difference) = double('inf') or difference is null").count() == 0


def labelled(spark, mark: str):
    """Made-up texts of which every third holds ``mark``."""
    rng = random.Random(4)
    rows = []
    for i in range(240):
        words = ["".join(rng.choice("abcde") for _ in range(4)) for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = mark
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, marked int")


def test_toxicity_chain_on_held_out_rows(spark, none):
    rows = labelled(spark, "idiot")
    chain = toxicity.train(rows, rows.where("doc_id % 2 = 0").select("doc_id", F.col("marked").alias("toxic")))
    scored = toxicity.with_toxicity(rows.where("doc_id % 2 = 1"), chain).toPandas()
    assert ((scored["toxic"] >= chain.threshold) == (scored["marked"] == 1)).mean() > 0.95
    empty = toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.with_toxicity(rows, empty).count() == 242


def test_quality_network_on_held_out_rows(spark, none):
    rows = labelled(spark, "%%$$%%").withColumn("quality", 1 - F.col("marked"))
    network = quality_network.train(rows.where("doc_id % 2 = 0"))
    scored = quality_network.with_quality(rows.where("doc_id % 2 = 1 and doc_id < 1000"), network).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["quality"] == 1)).mean() > 0.9
    neutral = quality_network.train(none.withColumn("quality", F.lit(1)))
    assert {r.score for r in quality_network.with_quality(rows, neutral).collect()} == {0.5}
