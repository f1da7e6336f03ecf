"""Current ratings, likes and seen sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKE_THRESHOLD = 4.0


def current_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the latest ts, then the highest rating.

    A single grouped ``max`` over ``struct(ts, rating)`` with a map-side
    partial aggregate, so at most one row per pair and map task crosses the
    shuffle.  Grouping is by the pair, so a hot movie or a heavy user is
    spread over many reducers.
    """
    return (valid.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("ts", "rating")).alias("_s"))
            .select("user_id", "movie_id", F.col("_s.rating").alias("rating"), F.col("_s.ts").alias("ts")))


def likes(current: DataFrame) -> DataFrame:
    """(user_id, movie_id) pairs whose current rating is a like."""
    return current.filter(F.col("rating") >= LIKE_THRESHOLD).select("user_id", "movie_id")


def seen(current: DataFrame) -> DataFrame:
    return current.select("user_id", "movie_id")
