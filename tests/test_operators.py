"""Operators on small hand-built rows, including odd ones, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recflow.functions import genre_list, parse_decimal_text, parse_whole_text, tconst_of

UTC = dt.timezone.utc


def ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, day, 0, 0, sec, tzinfo=UTC)


def test_current_ratings_latest_then_highest(spark):
    from recflow.operators.ratings import current_ratings
    rows = [(1, 10, 3.0, ts(1)), (1, 10, 4.0, ts(2)), (1, 10, 2.0, ts(2)),  # tie on ts: higher wins
            (1, 11, 5.0, ts(3)), (1, 11, 5.0, ts(3)),                       # exact repeat
            (2, 10, 1.0, ts(5)), (2, 10, 4.5, ts(4))]                       # older re-rating
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts timestamp")
    got = {(r.user_id, r.movie_id): r.rating for r in current_ratings(df).collect()}
    assert got == {(1, 10): 4.0, (1, 11): 5.0, (2, 10): 1.0}


def test_genre_list_trims_and_drops_markers(spark):
    df = spark.createDataFrame([("Drama| Comedy ||Drama",), ("(no genres listed)",), (None,), ("",)], "g string")
    got = [r[0] for r in df.select(genre_list("g")).collect()]
    assert got == [["Drama", "Comedy", "Drama"], [], [], []]


def test_tconst_pads_but_never_truncates(spark):
    df = spark.createDataFrame([("114709",), ("0114709",), ("12345678",), ("7",)], "i string")
    assert [r[0] for r in df.select(tconst_of("i")).collect()] == ["tt0114709", "tt0114709", "tt12345678",
                                                                   "tt0000007"]


def test_number_parsing_rejects_junk(spark):
    vals = ["\\N", "", "n/a", "1,204", "12k", " 42 ", "7.5", "-3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    whole = [r[0] for r in df.select(parse_whole_text("v")).collect()]
    dec = [r[0] for r in df.select(parse_decimal_text("v")).collect()]
    assert whole == [None, None, None, None, None, 42, None, None]
    assert dec == [None, None, None, None, None, 42.0, 7.5, -3.0]


def test_event_classification(spark):
    from recflow.streaming.events import accepted_events, classify
    # Message bodies below are made up for the test.
    good = '{"user_id": 1, "movie_id": 10, "rating": 4.0, "timestamp": "2025-01-01T00:00:07Z"}'
    bodies = {
        1: '{"user_id": 1, "movie_id": 10, "rating": 4.0, "timestamp": "2025-01-01T00:00:07.123456+00:00"}',
        2: '{"user_id": 1, "movie_id": 10, "rating": 1.0, "timestamp": "2025-01-01T02:00:07+02:00", "client": "x"}',
        3: '{"user_id": 1, "movie_id": 10, "rating": 5.0, "timestamp": "2025-01-01T00:00:07Z"}',
        4: '{"user_id": 1, "movie_id": 10, "rat',
        5: "not json",
        6: '{"user_id": 1, "movie_id": 10, "rating": "4.0", "timestamp": "2025-01-01T00:00:07+00:00"}',
        7: '{"user_id": 1, "rating": 4.0, "timestamp": "2025-01-01T00:00:07+00:00"}',
        8: '{"user_id": 1.5, "movie_id": 10, "rating": 4.0, "timestamp": "2025-01-01T00:00:07+00:00"}',
        9: '{"user_id": 1, "movie_id": 10, "rating": 4.0, "timestamp": "2025-01-01T00:00:07"}',
        10: '{"user_id": 1, "movie_id": 10, "rating": 0.5, "timestamp": "2025-01-01T00:00:07+00:00"}',
        11: '{"user_id": 1, "movie_id": 10, "rating": 5.5, "timestamp": "2025-01-01T00:00:07+00:00"}',
        12: '{"user_id": 1, "movie_id": 10, "rating": null, "timestamp": "2025-01-01T00:00:07+00:00"}',
        13: "[1, 2]",
        14: good + " x",
        15: good + good,
        16: good + "," + good,
        17: good.replace('"', "'"),
        18: good + "}",
        19: good + "] [",
        20: good.replace("4.0", '"NaN"'),
        21: good.replace("4.0", '"Infinity"'),
        22: good.replace(":07Z", "+0000"),
        23: good.replace("Z", "+02"),
        24: " " + good.replace("4.0", "4e0") + "\n",
        25: None,
    }
    df = spark.createDataFrame([(k, ts(1), v) for k, v in bodies.items()], "seq long, arrived timestamp, body string")
    c = classify(df)
    status = {r.seq: r.status for r in c.collect()}
    assert status == {1: "accepted", 2: "accepted", 3: "accepted", 4: "malformed", 5: "malformed",
                      6: "incomplete", 7: "incomplete", 8: "incomplete", 9: "incomplete", 10: "out_of_range",
                      11: "out_of_range", 12: "incomplete", 13: "malformed", 14: "malformed", 15: "malformed",
                      16: "malformed", 17: "malformed", 18: "malformed", 19: "malformed", 20: "incomplete",
                      21: "incomplete", 22: "accepted", 23: "accepted", 24: "accepted", 25: "malformed"}
    acc = {r.seq: r for r in accepted_events(c).collect()}
    assert acc[2].ts.replace(tzinfo=None) == dt.datetime(2025, 1, 1, 0, 0, 7)
    assert acc[1].ts.microsecond == 123456
    assert acc[22].ts.replace(tzinfo=None) == dt.datetime(2025, 1, 1)
    assert acc[23].ts.replace(tzinfo=None) == dt.datetime(2024, 12, 31, 22, 0, 7)


def _brute_top(scores: dict, seen: set, n: int):
    out = {}
    for (u, i), s in scores.items():
        if (u, i) in seen:
            continue
        out.setdefault(u, []).append((-round(s, 6), i, s))
    return {u: [(i, s) for _, i, s in sorted(v)[:n]] for u, v in out.items()}


def test_ranked_prefix_matches_brute_force(spark):
    from recflow.operators.topn import ranked_prefix_top_n
    rng = random.Random(7)
    items = list(range(1, 40))
    score = {i: float(rng.choice([1.0, 2.0, 2.5, 3.0]) + rng.random() * (i % 3)) for i in items}
    ranked = sorted(items, key=lambda i: (-round(score[i], 6), i))
    ranked_df = spark.createDataFrame([(r + 1, i, score[i]) for r, i in enumerate(ranked)],
                                      "rank int, movie_id long, score double")
    users = list(range(1, 15))
    seen = {(u, i) for u in users for i in items if rng.random() < (0.9 if u == 1 else 0.3)}
    seen_df = spark.createDataFrame(sorted(seen) or [(0, 0)], "user_id long, movie_id long")
    got = ranked_prefix_top_n(spark.createDataFrame([(u,) for u in users], "user_id long"), ranked_df, seen_df, 5)
    want = _brute_top({(u, i): score[i] for u in users for i in items}, seen, 5)
    rows = got.collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.score))
    assert by_user == {u: v for u, v in want.items() if v}


def test_users_look_up_only_the_entries_they_get(spark):
    """A user who has seen 500 of 1000 entries looks up three of them, not 503."""
    from recflow.operators.topn import unseen_places
    ranked = spark.range(1, 1001).selectExpr("int(id) rank", "5000 - id movie_id")
    seen = spark.range(1, 1001, 2).selectExpr("1L user_id", "5000 - id movie_id")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = sorted(map(tuple, unseen_places(users, ranked, seen.unionAll(seen), 3).collect()))
    assert got == [(1, 0, 2), (1, 1, 4), (1, 2, 6), (2, 0, 1), (2, 1, 2), (2, 2, 3)]


def test_users_look_up_their_own_list_only(spark):
    """Movies seen in other genres take no place; users without a genre or with an unknown one get nothing."""
    from recflow.operators.topn import ranked_prefix_top_n, unseen_places
    ranked = spark.range(60).selectExpr("if(id < 30, 'Drama', 'Crime') genre", "int(id % 30) + 1 rank", "id movie_id",
                                        "100D - id score")
    users = spark.createDataFrame([(1, "Drama"), (2, "Crime"), (3, None), (4, "War")], "user_id long, genre string")
    seen = spark.range(1, 60).selectExpr("1L user_id", "id movie_id").unionAll(spark.range(29).selectExpr("2L", "id"))
    assert unseen_places(users.where("user_id < 3"), ranked, seen, 2, ("genre",)).count() == 4
    got = sorted(map(tuple, ranked_prefix_top_n(users, ranked, seen, 2, ("genre",)).collect()))
    assert got == [(1, "Drama", 0, 100.0, 1), (2, "Crime", 30, 70.0, 1), (2, "Crime", 31, 69.0, 2)]


def test_late_events_follow_running_maximum(spark, monkeypatch):
    from recflow.streaming import state
    monkeypatch.setattr(state, "SEQ_RANGE_ROWS", 3)
    days = [10, 11, 7, 12, 8, 9, 13, 9, 10]
    df = spark.createDataFrame([(s, 1, s, 4.0, dt.datetime(2025, 1, d, tzinfo=UTC), ts(1))
                                for s, d in enumerate(days)],
                               "seq long, user_id long, movie_id long, rating double, ts timestamp, arrived timestamp")
    late = {r.seq: r.late for r in state.late_flags(df).collect()}
    prior, want = None, {}
    for s, d in enumerate(days):
        want[s] = prior is not None and d < prior - 3
        prior = d if prior is None else max(prior, d)
    assert late == want


def test_merge_prefers_newest_then_live(spark):
    from recflow.plans.pipelines import merge_ratings
    hist = spark.createDataFrame([(1, 10, 3.0, ts(1)), (1, 10, 4.0, ts(1)), (1, 11, 2.0, ts(5)),
                                  (2, 10, 1.0, ts(1))], "user_id long, movie_id long, rating double, ts timestamp")
    live = spark.createDataFrame([(1, 10, 5.0, ts(1)), (1, 11, 4.0, ts(2)), (3, 12, 3.0, ts(9))],
                                 "user_id long, movie_id long, rating double, ts timestamp")
    got = {(r.user_id, r.movie_id): (r.rating, r.origin) for r in merge_ratings(hist, live).collect()}
    assert got == {(1, 10): (5.0, "live"), (1, 11): (2.0, "history"), (2, 10): (1.0, "history"),
                   (3, 12): (3.0, "live")}
    only_hist = {(r.user_id, r.movie_id): r.rating for r in merge_ratings(hist, live.limit(0)).collect()}
    assert only_hist == {(1, 10): 4.0, (1, 11): 2.0, (2, 10): 1.0}


def test_quality_label_thresholds(spark):
    from recflow.plans.text import quality_labels
    rows = [(1, 8.0, 100001), (2, 7.9, 100000), (3, 7.0, 25001), (4, 5.0, 25000), (5, 6.0, 5001),
            (6, 0.0, 5000), (7, 5.1, 10)]
    df = spark.createDataFrame(rows, "movie_id long, average_rating double, num_votes long")
    got = {r.movie_id: r.labels for r in quality_labels(df).collect()}
    assert got == {1: "highly rated very popular", 2: "well rated popular", 3: "well rated popular",
                   4: "low rated known", 5: "known", 6: "", 7: ""}


def test_weighted_rating_hand_computed(spark):
    from recflow.plans.features import weighted_rating
    movies = spark.createDataFrame([(1, "A", ["Drama"]), (2, "B", []), (3, "C", ["Drama"]), (4, "D", [])],
                                   "movie_id long, title string, genres array<string>")
    links = spark.createDataFrame([(1, "1", "tt0000001"), (2, "2", "tt0000002"), (3, "3", "tt0000003")],
                                  "movie_id long, imdb_id string, tconst string")
    tr = spark.createDataFrame([("tt0000001", 8.0, 100), ("tt0000002", 6.0, 300), ("tt0000003", None, 5)],
                               "tconst string, average_rating double, num_votes long")
    got = {r.movie_id: r for r in weighted_rating(movies, links, tr).collect()}
    c, m = 7.0, 100 + 0.7 * 200
    assert set(got) == {1, 2}
    assert math.isclose(got[1].weighted_rating, 100 / (100 + m) * 8.0 + m / (100 + m) * c)
    assert math.isclose(got[2].vote_quantile, m) and math.isclose(got[2].mean_rating, c)


def test_lexical_encoder_and_overlap_scorer():
    from recflow.plans.text import LexicalEncoder, TokenOverlapScorer
    import hashlib
    enc = LexicalEncoder()
    v = enc.encode(["Drama drama x", ""])
    j = int(hashlib.md5(b"drama").hexdigest()[:8], 16) % 64
    assert v[0, j] == pytest.approx(1.0) and np.allclose(v[1], 0.0)
    s = TokenOverlapScorer().logits(["Prefers Drama. likes actors: ann lee"], ["Drama, Comedy. starring ann lee"])
    assert s[0] == 3 - 3  # drama, ann, lee


def test_lsa_matches_numpy_svd(spark):
    from recflow.plans.content import lsa_embeddings, tfidf
    docs = spark.createDataFrame([(1, "drama comedy tag_a director_x"), (2, "drama thriller director_x"),
                                  (3, "comedy romance tag_b"), (4, ""), (5, "drama comedy tag_a director_x")],
                                 "movie_id long, token_doc string")
    w = tfidf(docs)
    emb = {r.movie_id: np.array(r.vector, dtype=float) for r in lsa_embeddings(w, docs, k=100).collect()}
    terms = sorted({r.term for r in w.collect()})
    x = np.zeros((5, len(terms)))
    for r in w.collect():
        x[r.movie_id - 1, terms.index(r.term)] = r.weight
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    k = np.linalg.matrix_rank(x)
    y = u[:, :k] * s[:k]
    n = np.linalg.norm(y, axis=1)
    y[n > 0] /= n[n > 0][:, None]
    e = np.stack([emb[i] for i in range(1, 6)])
    assert np.abs(e @ e.T - y @ y.T).max() < 1e-3
    assert np.allclose(e[3], 0.0)


def test_candidate_union_first_source_wins(spark):
    from recflow.plans.ranking import candidate_union
    a = spark.createDataFrame([(1, 10, 0.9), (1, 11, 0.8)], "user_id long, movie_id long, score double")
    b = spark.createDataFrame([(1, 11, 7.0), (1, 12, 6.0)], "user_id long, movie_id long, score double")
    got = {r.movie_id: (r.score, r.source_no) for r in candidate_union([a, b]).collect()}
    assert got == {10: (0.9, 1), 11: (0.8, 1), 12: (6.0, 2)}


def test_export_round_trip(spark, tmp_path):
    from recflow.plans.pipelines import export_ratings
    merged = spark.createDataFrame([(1, 10, 4.5, dt.datetime(2020, 1, 1, 0, 0, 1, 900000, tzinfo=UTC), "live")],
                                   "user_id long, movie_id long, rating double, ts timestamp, origin string")
    back = export_ratings(merged, str(tmp_path / "csv")).collect()
    assert [(r.user_id, r.movie_id, r.rating, r.timestamp) for r in back] == [(1, 10, 4.5, 1577836801)]
    header = [p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")][0].read_text().splitlines()[0]
    assert header == "userId,movieId,rating,timestamp"


def test_utc_day_ignores_session_zone(spark):
    from recflow.streaming.state import utc_day
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 0, tzinfo=UTC),)], "ts timestamp")
        assert df.select(utc_day("ts")).first()[0] == "2025-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_global_rank_within_groups(spark):
    from recflow.operators import topn
    rng = random.Random(5)
    rows = [(g, i, float(rng.randrange(20))) for g in ("a", "b") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, item long, s double").repartition(4)
    got = {(r.g, r.item): r.rank for r in
           topn.global_rank(df, [F.col("s").desc(), F.col("item").asc()], by=["g"]).collect()}
    for g in ("a", "b"):
        order = sorted([(-s, i) for gg, i, s in rows if gg == g])
        for n, (_, i) in enumerate(order, start=1):
            assert got[(g, i)] == n


def test_vectors_are_as_long_as_the_rank(spark):
    from recflow.plans.content import lsa_embeddings
    rng = np.random.default_rng(4)
    x = rng.random((60, 30)) @ rng.random((30, 140))
    w = spark.createDataFrame([(i, f"t{j:03}", float(x[i, j])) for i in range(60) for j in range(140)],
                              "movie_id long, term string, weight double")
    rows = lsa_embeddings(w, w.select("movie_id").distinct()).collect()
    assert {len(r.vector) for r in rows} == {30}


def test_dot_products_in_blocks_equal_brute_force(spark, monkeypatch):
    from recflow.operators import products
    from recflow.operators.topn import top_n_by_score
    rng = np.random.default_rng(4)
    uv = {u: np.round(rng.normal(size=4), 1) for u in range(1, 90)}
    iv = {i: np.round(rng.normal(size=4), 1) for i in range(100, 260)}
    iv.update({i: iv[100].copy() for i in range(260, 300)})  # exact ties, settled by the id
    uv[1] = uv[1] * 0.0  # every item ties
    seen = {(u, i) for u in uv for i in iv if rng.random() < 0.2} | {(2, i) for i in iv}
    users = spark.createDataFrame([(u, v.tolist()) for u, v in uv.items()], "user_id long, vector array<double>")
    items = spark.createDataFrame([(i, v.tolist()) for i, v in iv.items()], "movie_id long, vector array<double>")
    seen_df = spark.createDataFrame(sorted(seen), "user_id long, movie_id long")
    want = _brute_top({(u, i): float(uv[u] @ iv[i]) for u in uv for i in iv}, seen, 7)
    monkeypatch.setattr(products, "TILE_ROWS", 5)
    monkeypatch.setattr(products, "PAIRS_AT_ONCE", 11)
    for rows, held in ((8192, 8), (17, 2)):
        monkeypatch.setattr(products, "BLOCK_ROWS", rows)
        monkeypatch.setattr(products, "HELD_BLOCKS", held)
        found = products.top_dot_products(users, items, seen_df, 7)
        res = {}
        for r in sorted(top_n_by_score(found, 7).collect(), key=lambda r: (r.user_id, r.rank)):
            res.setdefault(r.user_id, []).append(r.movie_id)
        assert res == {u: [i for i, _ in v] for u, v in want.items() if v}


def test_dot_products_copy_no_vector_per_block(spark, monkeypatch):
    """A user's vector is written once, however many blocks of items there are."""
    from recflow.operators import products
    written = []
    keep = products.materialize
    monkeypatch.setattr(products, "materialize", lambda df: written.append(keep(df)) or written[-1])
    monkeypatch.setattr(products, "BLOCK_ROWS", 10)
    monkeypatch.setattr(products, "HELD_BLOCKS", 1)
    users = spark.range(40).selectExpr("id user_id", "array(1.0D, id * 0.5D) vector")
    items = spark.range(200).selectExpr("id movie_id", "array(id * 0.25D, 1.0D) vector")
    found = products.top_dot_products(users, items, None, 3)
    assert found.count() == 120
    assert sum(r.n for df in written if "u_ids" in df.columns or "ids" in df.columns
               for r in df.selectExpr("size(ids) n").collect()) == 240
