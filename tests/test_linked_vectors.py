"""Sums and inner products over links, against plain loops."""

from __future__ import annotations

import numpy as np

from recflow.operators import linked


def _case(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=3) for i in range(40)}
    # Target 1 is linked with nearly everything; ids from 40 on have no vector; one link comes twice.
    links = [(1, i, 0.5) for i in range(45)] + [(t, int(s), 1.0 + t) for t in range(2, 30)
                                                 for s in rng.integers(0, 45, 4)] + [(1, 7, 0.5), (99, 44, 1.0)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vector array<double>")
    return vectors, links, frame


def _small_blocks(monkeypatch):
    monkeypatch.setattr(linked, "VECTOR_ROWS", 7)
    monkeypatch.setattr(linked, "LINKS_PER_BLOCK", 20)
    monkeypatch.setattr(linked, "LIST_ROWS", 5)


def test_linked_sums_equal_plain_sums(spark, monkeypatch):
    _small_blocks(monkeypatch)
    vectors, links, frame = _case(spark)
    table = spark.createDataFrame(links, "target long, source long, weight double")
    got = {r.target: r for r in linked.linked_sums(linked.packed_links(table), frame).collect()}
    want = {}
    for t, s, w in links:
        if s in vectors:
            total, n = want.get(t, (0.0, 0))
            want[t] = total + w * vectors[s], n + 1
    assert set(got) == set(want)
    for t, (total, n) in want.items():
        assert np.allclose(got[t].total, total, atol=1e-12) and got[t].links == n


def test_linked_products_equal_plain_products(spark, monkeypatch):
    _small_blocks(monkeypatch)
    vectors, links, frame = _case(spark)
    table = spark.createDataFrame([(t, s) for t, s, _ in links], "left long, right long")
    got = sorted((r.left, r.right, round(r.dot, 9)) for r in linked.linked_products(table, frame, frame).collect())
    assert got == sorted((t, s, round(float(vectors[t] @ vectors[s]), 9)) for t, s, _ in links
                         if t in vectors and s in vectors)


def test_links_carry_no_vectors_to_a_shuffle(spark, monkeypatch):
    """However many links a vector has, it is written once."""
    written = []
    keep = linked.materialize
    monkeypatch.setattr(linked, "materialize", lambda df: written.append(keep(df)) or written[-1])
    links = spark.range(3000).selectExpr("id % 50 target", "id % 60 source", "1.0D weight")
    vectors = spark.range(60).selectExpr("id", "array(1.0D, id * 0.5D) vector")
    assert linked.linked_sums(linked.packed_links(links), vectors).count() == 50
    assert sum(r.n for df in written if "vectors" in df.columns for r in df.selectExpr("size(ids) n").collect()) == 60


def test_pair_scores_write_each_vector_once(spark, monkeypatch):
    """Repeated pairs stay, pairs with an unknown end score 0, and no pair carries a vector."""
    from recflow.plans.ranking import pair_scores
    written = []
    keep = linked.materialize
    monkeypatch.setattr(linked, "materialize", lambda df: written.append(keep(df)) or written[-1])
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, 0.0])], "user_id long, vector array<double>")
    movies = spark.createDataFrame([(7, [3.0, 4.0]), (8, [0.0, 0.0])], "movie_id long, vector array<double>")
    pairs = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8), (3, 7), (1, None)], "user_id long, movie_id long")
    got = pair_scores(pairs, users, movies, users, movies).collect()
    found = sorted((r.user_id, r.movie_id or 0, r.collab_score, round(r.content_sim_score, 9)) for r in got)
    near = round(11 / 5 / 5 ** 0.5, 9)
    assert found == [(1, 0, 0.0, 0.0), (1, 7, 11.0, near), (1, 7, 11.0, near), (2, 7, 1.5, 0.6), (2, 8, 0.0, 0.0),
                     (3, 7, 0.0, 0.0)]
    # Both users and both movies for the inner product; the movie without length has no cosine.
    assert sum(r.n for df in written if "vectors" in df.columns for r in df.selectExpr("size(ids) n").collect()) == 7
