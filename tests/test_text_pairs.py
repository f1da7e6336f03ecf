"""Descriptions beside each other for pairs of users and movies."""

from __future__ import annotations

import pytest

from recflow.plans import text


@pytest.mark.parametrize("sent", [text.SENT_BYTES, 0])
def test_few_movie_texts_are_sent_to_the_pairs(spark, monkeypatch, sent):
    """Repeated pairs and texts stay, unknown ends get their default, and users' texts stay where they are."""
    monkeypatch.setattr(text, "SENT_BYTES", sent)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        users = spark.createDataFrame([(1, "likes drama"), (2, None)], "user_id long, text string")
        movies = spark.createDataFrame([(7, "drama"), (8, "comedy"), (8, "horror"), (9, "never asked for")],
                                       "movie_id long, text string")
        pairs = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (3, 6), (1, None), (None, 7)],
                                      "user_id long, movie_id long")
        unknown = "focused on specific genres"
        found = text.text_pairs(pairs, users, movies)
        assert sorted((r.user_id or 0, r.movie_id or 0, r.user_text, r.movie_text) for r in found.collect()) == [
            (0, 7, unknown, "drama"), (1, 0, "likes drama", ""), (1, 7, "likes drama", "drama"),
            (1, 7, "likes drama", "drama"), (1, 8, "likes drama", "comedy"), (1, 8, "likes drama", "horror"),
            (2, 7, unknown, "drama"), (3, 6, unknown, "")]
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("SortMergeJoin") == (1 if sent else 2)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
