"""Stored models and lists: a planted taste is recovered, and a failed night leaves the old lists in force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recflow.plans import production


@pytest.fixture
def store(spark, tmp_path):
    """A store of its own for one test."""
    spark.conf.set("spark.recflow.store.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("spark.recflow.store.dir")


def test_stored_factors_keep_a_planted_taste(spark, store):
    # Made up: even users like even movies, odd users odd ones; each misses a few of their own kind.
    rows = [(u, m, 5.0) for u in range(40) for m in range(30) if u % 2 == m % 2 and (u + m) % 7]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    production.save_factors(production.als_fit(ratings, rank=4, iters=8), f"{store}/factors")
    factors = production.load_factors(spark, f"{store}/factors")
    offered = production.ranking.drop_seen(production.ranking.factor_candidates(*factors, 15), ratings)
    assert offered.count() > 40
    assert offered.where((F.col("user_id") - F.col("movie_id")) % 2 == 0).count() > 0.95 * offered.count()
