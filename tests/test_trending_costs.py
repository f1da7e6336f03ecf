"""What trending computes and keeps, apart from its results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from recflow.streaming import state
from recflow.streaming.events import accepted_events, classify


def test_messages_are_parsed_once(spark):
    """A filter on the status does not repeat the parsing for every field it reads."""
    # A message made up for the test.
    body = '{"user_id": 1, "movie_id": 2, "rating": 4.5, "timestamp": "2025-01-02T03:04:05Z"}'
    raw = spark.range(3).select(F.col("id").alias("seq"), F.current_timestamp().alias("arrived"),
                                F.concat(F.lit(body), F.repeat(F.lit(" "), F.col("id").cast("int"))).alias("body"))
    accepted = accepted_events(classify(raw))
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(user_id") == 1
    assert [(r.user_id, r.movie_id, r.rating) for r in accepted.collect()] == [(1, 2, 4.5)] * 3


def test_a_refresh_computes_its_counts_once(spark, tmp_path):
    calls = str(tmp_path / "calls")
    (tmp_path / "calls").mkdir()

    @F.udf("long")
    def noted(raters: int) -> int:
        tempfile.mkstemp(dir=calls)
        return raters

    counts = spark.createDataFrame([(7, 3), (8, 5)], "movie_id long, n long").select("movie_id", noted("n").alias("raters"))
    state.write_snapshot(counts, str(tmp_path), 0)
    ranked = spark.read.parquet(f"{tmp_path}/snapshots").orderBy("rank").collect()
    assert [(r.movie_id, r.raters) for r in ranked] == [(8, 5), (7, 3)]
    assert len(list((tmp_path / "calls").iterdir())) == 2


def test_movies_with_few_raters_take_little_room(spark):
    """Most movies have few raters; their counts are exact and small, those of popular ones nearly exact."""
    accepted = spark.range(40_000).selectExpr("id user_id", "1L movie_id").unionAll(
        spark.range(300).selectExpr("id % 3 user_id", "2 + id % 100 movie_id"))
    sizes = {r.movie_id: r.n for r in state.rater_sketches(accepted).selectExpr("movie_id", "octet_length(sketch) n").collect()}
    assert len(sizes) == 101 and max(n for movie, n in sizes.items() if movie > 1) < 100
    raters = {r.movie_id: r.raters for r in state.approx_raters(accepted).collect()}
    assert abs(raters.pop(1) - 40_000) < 1200 and set(raters.values()) == {3}
