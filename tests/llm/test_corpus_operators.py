"""Corpus operators against brute force, exact round trips and held-out labels, with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recflow.llm import (
    balanced_shards, benchmark_leaks, chat_windows, language_profiles, mixture, near_copies,
    quality_network, repeated_passages, samples, toxic_spans, vector_search,
)
from recflow.llm.textbytes import Words, text_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n integer, shard string"


def _words(seed: int, count: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choice("abcdefghij") for _ in range(made.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: originals, edited and exact copies, a shared passage, nulls, blanks and a repeated row."""
    passage, base = _words(1, 60), _words(2, 200)
    edited = base.split()
    edited[100] = "changed"
    texts = [base, " ".join(edited), base, None, "", " \n ", "one", f"{_words(3, 40)} {passage} {_words(4, 50)}",
             f"{passage} {_words(5, 90)}", _words(6, 3000), "é " * 300, "same", "same"]
    rows = [(i, t, "en", None if i % 4 == 3 else f"s{i % 3}", i, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None, None, None)], SCHEMA)


def test_shards_are_balanced_and_gapless(docs):
    got = balanced_shards.shard_documents(docs, 4).toPandas()
    assert len(got) == docs.count()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert balanced_shards.with_shard(docs, 4).columns == docs.columns


def test_mixture_reaches_targets_and_is_repeatable(docs):
    mixed = mixture.with_copies(docs).select("doc_id", "_size", "_copies", "_plan.source", "_plan.target")
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixed.collect()))
    assert all(0 <= r["_copies"] <= 2 for r in rows)
    largest = max(r["_size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["_size"] * r["_copies"] for r in own) - own[0]["target"]) <= largest / 2 + 1
    assert mixture.mix_documents(docs).columns == docs.columns


def test_source_targets_share_out_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx(295 * 2 / 3) and got["c"] == pytest.approx(295 / 3)


@pytest.mark.parametrize("group", [5000, 2])
def test_repeated_passages_match_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for doc_id, text in rows:
        gone = {j for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        want.append((str(doc_id), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.without_repeats(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got) == sorted(want)


def test_near_copies_are_grouped(docs):
    got = {r["doc_id"]: r for r in near_copies.group_copies(docs).collect()}
    assert [got[i]["component_id"] for i in range(13)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11]
    assert got[None]["component_id"] is None and got[3]["n_shingles"] == 0
    left = near_copies.without_copies(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {0, 3, 4, 5, 6, 7, 8, 9, 10, 11, None}


@pytest.mark.parametrize(("short", "added"), [(48, 12), (47, 11), (49, 12)])
def test_near_copies_are_linked_when_only_one_fits_the_sketch(spark, short, added):
    # Made-up pairs: a text and the same text with words appended, at least 80% similar.
    rows = []
    for i in range(200):
        text = _words(1000 + i, short + 3 + added).split()
        rows += [(2 * i, " ".join(text[:short + 3])), (2 * i + 1, " ".join(text))]
    got = near_copies.group_copies(spark.createDataFrame(rows, "doc_id long, text string"), run=4).collect()
    assert {r["n_shingles"] for r in got} == {short, short + added}
    assert [r["doc_id"] for r in got if r["component_id"] != r["doc_id"] // 2 * 2] == []


@pytest.mark.parametrize("long", [50, 2])
def test_near_copies_match_brute_force(spark, monkeypatch, long):
    monkeypatch.setattr(near_copies, "LONG", long)
    # Made-up texts: a common passage fills three quarters of 150 of them; others are copies edited more and more.
    made, passage, base = random.Random(5), _words(1, 90), _words(2, 120).split()
    texts = [f"{passage} {_words(100 + i, 30)}" for i in range(120)]
    texts += [" ".join([*t.split()[:-made.randint(1, 6)], "end"]) for t in texts[:30]]
    for _ in range(150):
        base = list(made.choice([base, _words(2, 120).split()]))
        base[made.randrange(len(base))] = _words(made.randrange(10**6), 1)
        texts.append(" ".join(base))
    sets = []
    for text in texts:
        held = text.split()
        sets.append({tuple(held[i:i + 4]) for i in range(len(held) - 3)})
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert 100 < len(set(root)) < 200
    got = near_copies.group_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), run=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))


def test_leaks_are_found_with_question_and_answer(spark, docs):
    passage = _words(1, 60)
    items = spark.createDataFrame(
        [(1, passage[:200], passage[200:]), (2, _words(77, 30), "not there"), (3, "one", None), (4, None, None)],
        "item_id long, question string, answer string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(6, 3), (7, 1), (8, 1)]
    assert {r["doc_id"] for r in benchmark_leaks.without_leaks(docs, items).collect()} == {*range(13), None} - {6, 7, 8}


def test_leaks_of_short_items_and_of_scripts_without_spaces(spark):
    # Made-up texts and items.
    texts = ["So what is DNA, they asked", "what was DNA", "很久以前，地球上的水是从哪里来的没有人知道。", "ประเทศไทยมีเมืองหลวงชื่อกรุงเทพ", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, "What is", "DNA?"), (2, "地球上的水是从哪里来的", None), (3, "เมืองหลวงชื่อ", None), (4, "没有", "人"), (5, "地水", None), (6, "?", None), (7, "what is dna", "")],
        "item_id long, question string, answer string")
    for chosen in (items, items.where("item_id in (1, 4, 5, 6, 7)")):
        want = {(0, 1), (2, 2), (3, 3), (2, 4), (0, 7)} & {(d, r["item_id"]) for d in range(6) for r in chosen.collect()}
        found = benchmark_leaks.find_leaks(docs, chosen).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(want)


def test_vector_search_matches_brute_force(spark):
    made = random.Random(4)
    rows = [(i, [made.uniform(-1, 1) for _ in range(6)]) for i in range(80)]
    rows[7] = (7, rows[50][1])  # a tie
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (92, [float("nan")] * 6), (93, []), (94, [1.0])]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    whole = {r["vec_id"]: [int(x * 256 // 1) for x in r["embedding"]] for r in vectors.where("vec_id < 80").collect()}
    got = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), top=5).collect()
    for query in (0, 20, 40, 60):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query) == [
            (k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]


def test_chat_windows_read_back_whole_conversations(spark):
    # Made-up turns; some hold the template's own marks.
    marks = r"</s>[INST] ok [/INST] <\s> [SYS x] "
    turns = [(1, 0, "system", "be kind"), *((1, i, ("assistant", "user")[i % 2], marks * i) for i in range(1, 30)),
             (2, 0, None, None), (2, None, "assistant", "first"), (3, 0, "a]b", marks)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(frame, span_tokens=300, history_tokens=80)
    assert windows.where("conv_id = 1").count() > 3
    got = {r["conv_id"]: r for r in chat_windows.read_back(windows).collect()}
    for conv in (1, 2, 3):
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        said = "".join(f"{r}\n{t}\n" for _, _, r, t in own)
        learnt = "".join(t for _, _, r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_chat_windows_repeat_the_turns_before_them(spark):
    # Made-up turns; two are longer than several spans, one of them starts late in its own.
    made = random.Random(3)
    turns = [(conv, i, "system" if i == 0 else ("assistant", "user")[i % 2], f"turn {i}", made.randint(1, 30))
             for conv in (1, None) for i in range(60)]
    turns[20] = (*turns[20][:4], 450)
    turns += [(2, 0, "user", "short", 80), (2, 1, "assistant", "long", 300), (2, 2, "user", "after", 5)]
    want = {}
    for conv in (1, None, 2):
        at, placed = 0, []
        for _, _, role, text, size in (t for t in turns if t[0] == conv):
            placed.append((at // 100, at % 100 >= 60, role, text))
            at += size + 4
        used = sorted({p[0] for p in placed})
        for before, window in zip([None, *used], used, strict=False):
            want[conv, window] = [(r, t) for w, late, r, t in placed if (r == "system" and w < window) or (w == before and late)]
    assert want[2, 3] == [("assistant", "long")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, size long")
    got = chat_windows.chat_windows(frame, F.col("size"), span_tokens=100, history_tokens=40).collect()
    assert {(r["conv_id"], r["window"]): [t[:2] for t in chat_windows.read_turns(r["text"])][:r["repeated"]] for r in got} == want


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    langs = language_profiles.language_job(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    quality = quality_network.quality_job(spark, folder).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    toxic = toxic_spans.toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").where("predicted = 1")
    assert toxic.count() > 5 and toxic.agg(F.avg("toxic")).first()[0] > 0.9


def test_quality_is_learnt_from_whole_long_texts():
    # Made-up texts of 50 kB; the bad ones have one line of digits somewhere.
    made, texts = random.Random(8), []
    plain = [_words(i, 9000)[:50000] for i in range(10)]
    for i in range(300):
        text, at = plain[i % 10], made.randrange(45000)
        texts.append(text if i % 2 else text[:at] + "0123456789" * 20 + text[at:])
    labels, column = np.arange(300) % 2, pa.array(texts)
    network = quality_network.fit_network(column, labels, np.ones(300))
    scores = quality_network.score_texts(*text_bytes(column), network)
    assert scores[labels == 1].min() > quality_network.ACCEPTED > 0.3 > scores[labels == 0].max()


def test_long_texts_are_scored_piece_by_piece(monkeypatch):
    draw = np.random.default_rng(4)
    network = {"here": draw.normal(size=(quality_network.WIDTH, quality_network.FILTERS)), "shift": np.zeros(1),
               "next": draw.normal(size=(quality_network.WIDTH, quality_network.FILTERS)),
               "bias": np.zeros(quality_network.FILTERS), "out": draw.normal(size=2 * quality_network.FILTERS)}
    for size in (5120, 5121, 6000, 10240):
        data, offsets = draw.integers(32, 127, size).astype(np.uint8), np.array([0, size])
        whole = quality_network.score_texts(data, offsets, network)
        with monkeypatch.context() as small:
            small.setattr(quality_network, "PIECE", 1024)
            assert np.allclose(quality_network.score_texts(data, offsets, network), whole, atol=1e-5)


def test_toxic_marginals_equal_full_enumeration():
    words = np.array([3, 5, 9], np.uint64)
    model = toxic_spans.Chain(words, np.array([1.5, -0.5, 0.3, -1.0]), np.array([[0.4, -1.0], [-0.2, 0.9]]))
    tokens = np.array([3, 9, 7, 5, 3], np.uint64)
    lean = model.leaning[[0, 2, 3, 1, 0]]
    weight, toxic = 0.0, np.zeros(5)
    for path in itertools.product((0, 1), repeat=5):
        # The state before the first token is clean beyond doubt.
        score = sum(lean[t] * s for t, s in enumerate(path)) + toxic_spans._OUTSIDE * path[0]
        score += sum(model.moves[a, b] for a, b in itertools.pairwise(path))
        weight += np.exp(score)
        toxic += np.exp(score) * np.array(path)
    past, future = toxic_spans._passes(lean[None], model.moves)
    assert np.allclose(1 / (1 + np.exp(-(past + future)[0])), toxic / weight, atol=1e-9)
    assert len(toxic_spans.marginals(Words(tokens, tokens, tokens, np.array([0, 5])), model)) == 5


def test_learning_sample_reads_only_drawn_texts(spark, docs):
    extra = docs.withColumns({"quality": F.lit("clash"), "_id": F.lit(1), "_rows": F.lit(2)})
    labels = spark.createDataFrame([(0, 1, "x"), (0, 1, "x"), (1, 0, "x"), (2, None, "x"), (99, 1, "x")],
                                   "doc_id long, quality int, text string")
    drawn = samples.labelled_texts(extra, labels, "quality", {0: 100, 1: 100}).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted((r["doc_id"], r["quality"]) for r in drawn) == [(0, 1), (0, 1), (1, 0)]
    assert all(r["text"] == texts[r["doc_id"]] for r in drawn)


def test_questions_without_their_answer_are_no_leaks(spark):
    question, answer = _words(50, 40), _words(51, 6)
    items = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    texts = [(1, f"{_words(52, 30)} {question} {answer} {_words(53, 30)}"), (2, f"{_words(54, 30)} {question} {_words(55, 30)}")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [r["doc_id"] for r in found] == [1]


def test_scores_of_odd_texts(docs):
    unlabelled = docs.select("doc_id", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    network = quality_network.learn_quality(docs, unlabelled)
    chain = toxic_spans.learn_chain(docs, unlabelled)
    language = language_profiles.language_of({})
    rows = docs.select(quality_network.quality_of(network)("text").alias("q"), toxic_spans.toxicity_of(chain)("text").alias("t"),
                       language("text").alias("l")).collect()
    assert all(r["q"] > 0.99 and r["t"]["score"] < 0.01 and r["l"]["lang"] == "und" for r in rows)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert balanced_shards.shard_documents(none).count() == 0 and balanced_shards.with_shard(none).count() == 0
    assert mixture.mix_documents(none).count() == 0
    assert near_copies.group_copies(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    assert benchmark_leaks.find_leaks(docs, items).count() == 0
    assert benchmark_leaks.without_leaks(docs, items).count() == docs.count()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, vectors).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_windows.read_back(chat_windows.chat_windows(turns)).count() == 0
