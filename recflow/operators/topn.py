"""Top-n per key, and the ranked-prefix join for "best unseen items of a list".

Top-n is ``row_number`` over a window with a filter on the rank; Spark plans
it as a ``WindowGroupLimit`` that keeps only n rows per key and task before
the shuffle, so the exchange carries at most n rows per key and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.functions import round6
from recflow.session import materialize

# Copies of a list's first rows in the salted join; spreads a hot rank (rank 1
# is wanted by nearly every user) over this many reducers.
PREFIX_SALTS = 32


def score_order(score: str = "score", item: str = "movie_id") -> list[Column]:
    """Score descending (rounded to 6 decimals), then item id ascending."""
    return [round6(F.col(score)).desc_nulls_last(), F.col(item).asc()]


def top_n(df: DataFrame, by: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``by`` group in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_rank(df: DataFrame, order: list[Column], by: list[str] = (), rank_col: str = "rank") -> DataFrame:
    """Exact row number in ``order`` (within each ``by`` group).

    The rows are sorted in ranges and written once; the row ids that Spark
    gives hold the range and the place in it.  One row per range then says
    how many rows lie before it, and a group's numbers start from its first
    position.  No single task ever holds a whole group.
    """
    by = list(by)
    ordered = df.orderBy(*[F.col(c).asc() for c in by], *order)
    placed = materialize(ordered.withColumn("_id", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_id", 33)))
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead")))
    numbered = (placed.join(F.broadcast(starts), "_range")
                .withColumn("_pos", F.col("_ahead") + F.col("_id") - F.shiftleft("_range", 33))
                .drop("_id", "_range", "_ahead"))
    if not by:
        return numbered.withColumn(rank_col, F.col("_pos") + 1).drop("_pos")
    first = numbered.groupBy(*by).agg(F.min("_pos").alias("_first"))
    return (numbered.join(first, by).withColumn(rank_col, F.col("_pos") - F.col("_first") + 1)
            .drop("_pos", "_first"))


def top_n_by_score(df: DataFrame, n: int, user: str = "user_id", item: str = "movie_id",
                   score: str = "score") -> DataFrame:
    """Standard recommendation list: (user, item, score, rank) best first."""
    return top_n(df.select(user, item, score), [user], score_order(score, item), n)


def unseen_places(users: DataFrame, ranked: DataFrame, seen: DataFrame, n: int,
                  keys: tuple[str, ...] = (), item: str = "movie_id") -> DataFrame:
    """The first ``n`` places of each user's list that hold no seen item: ``place`` numbers them from 0.

    Places beyond the end of a list are among them.
    """
    readers, pairs = users.select("user_id", *keys), seen.select("user_id", item)
    if keys:
        pairs = pairs.join(readers, "user_id")
    taken = (pairs.join(ranked.select(*keys, item, F.col("rank").cast("int").alias("_rank")), [*keys, item])
             .groupBy("user_id", *keys).agg(F.collect_set("_rank").alias("_taken")))
    hidden = F.coalesce("_taken", F.array().cast("array<int>"))
    left = F.slice(F.array_except(F.sequence(F.lit(1), F.size(hidden) + n), hidden), 1, n)
    return (readers.join(taken, ["user_id", *keys], "left")
            .select("user_id", *keys, F.posexplode(left).alias("place", "rank")))


def ranked_prefix_top_n(users: DataFrame, ranked: DataFrame, seen: DataFrame, n: int,
                        keys: tuple[str, ...] = (), item: str = "movie_id",
                        score: str = "score") -> DataFrame:
    """For every user, the first ``n`` entries of a ranked list they have not seen.

    ``users``: ``user_id`` plus ``keys`` naming which list the user reads
    (none for a single global list).  ``ranked``: ``keys``, ``rank`` (1..len,
    unique per list), ``item``, ``score``.  ``seen``: (user_id, item).

    Of seen items only the places in the user's list matter.  The first ``n``
    other places hold the answer, so each user looks up ``n`` entries, however
    many items they have seen: no users x catalog product.
    """
    # Nearly every user looks up the first entries: copies spread these over tasks.
    copies = F.when(F.col("rank") <= n, PREFIX_SALTS).otherwise(1)
    entries = (ranked.select(*keys, F.col("rank").cast("int").alias("rank"), item, score)
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), copies - 1))))
    return (unseen_places(users, ranked, seen, n, keys, item)
            .withColumn("_salt", F.pmod(F.xxhash64("user_id"), copies).cast("int"))
            .join(entries, [*keys, "rank", "_salt"])
            .select("user_id", *keys, item, score, (F.col("place") + 1).alias("rank")))
