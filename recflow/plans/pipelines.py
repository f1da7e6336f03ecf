"""Batch pipelines: merging live ratings, export, retraining, feature store,
training every model, and the offline leaderboard.

Pipelines write under the store folder (see ``recflow.session``).  Each
run that must not repeat work keys its outputs by a fingerprint of its
inputs (file names, sizes and modification times), so a rerun on
unchanged inputs finds the finished result instead of redoing it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.plans.features import movie_features, user_features
from recflow.plans.persist import withdraw
from recflow.plans.serving import STORED_LISTS
from recflow.plans.sqlparts import compose
from recflow.session import materialize, store_path
from recflow.sources.catalog import Catalog
from recflow.sources.raw import raw_path, table_files
from recflow.streaming.events import EVENTS_CTES, validated_events
from recflow.streaming.state import latest_rating_batch

RATING_FILE_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def merge_ratings(history: DataFrame, live: DataFrame) -> DataFrame:
    """Newest row per (user, movie) across history and live ratings.

    Greatest ts wins; on equal ts a live row beats history, and among
    history rows the higher rating wins.  One grouped maximum over
    ``struct(ts, live?, rating)``, partially aggregated before the shuffle.
    """
    h = history.select("user_id", "movie_id", "rating", "ts", F.lit(0).alias("_live"))
    lv = live.select("user_id", "movie_id", "rating", "ts", F.lit(1).alias("_live"))
    best = (h.unionByName(lv).groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("ts", "_live", "rating")).alias("_b")))
    return best.select("user_id", "movie_id", F.col("_b.rating").alias("rating"), F.col("_b.ts").alias("ts"),
                       F.when(F.col("_b._live") == 1, "live").otherwise("history").alias("origin"))


def export_ratings(merged: DataFrame, path: str) -> DataFrame:
    """Write ratings as headered CSV (userId, movieId, rating, epoch seconds); return it read back."""
    out = merged.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating",
                        F.floor(F.unix_micros("ts") / F.lit(1_000_000)).cast("bigint").alias("timestamp"))
    out.write.mode("overwrite").option("header", True).csv(path)
    schema = "userId long, movieId long, rating double, timestamp long"
    back = merged.sparkSession.read.option("header", True).schema(schema).csv(path)
    return back.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating",
                       "timestamp")


def input_fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Fingerprint of input files: names, sizes and modification times."""
    parts = [f"{path}|{length}|{modified}" for t in tables
             for path, (length, modified) in table_files(spark, raw_path(data_dir, t)).items()]
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# --- jobs over a data folder ---------------------------------------------

def merged_of(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return merge_ratings(c.ratings, latest_rating_batch(validated_events(spark, data_dir)))


def merge_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and write the merged ratings table; return it read back."""
    path = store_path(spark, "merged_ratings")
    merged_of(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ratings(merged_of(spark, data_dir), store_path(spark, "exports", "ratings_csv"))


RUN_LOG_SCHEMA = T.StructType([T.StructField("run_ts", T.TimestampType()),
                               T.StructField("ratings_count", T.LongType()),
                               T.StructField("new_ratings_count", T.LongType()),
                               T.StructField("fingerprint", T.StringType())])


def retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live ratings, refit factors on the merge, invalidate stored lists, log the run.

    The run is keyed by the fingerprint of its inputs.  A run whose log row
    exists is finished and is not redone; a run that crashed before its log
    row repeats from the start, overwriting its own versioned outputs.
    """
    from recflow.plans.factors import als_fit

    fp = input_fingerprint(spark, data_dir, ("ratings", "rating_events"))
    log_path = store_path(spark, "retrain", "run_log")
    if _exists(spark, log_path):
        done = spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).filter(F.col("fingerprint") == fp)
        if done.take(1):
            return done.drop("fingerprint")
    run_ts = dt.datetime.now(dt.timezone.utc)
    base = store_path(spark, "retrain", fp)
    merged = merged_of(spark, data_dir)
    merged.write.mode("overwrite").parquet(f"{base}/training")
    training = spark.read.parquet(f"{base}/training")
    uf, mf = als_fit(training.select("user_id", "movie_id", "rating"))
    uf.write.mode("overwrite").parquet(f"{base}/model/user_factors")
    mf.write.mode("overwrite").parquet(f"{base}/model/movie_factors")
    withdraw(spark, STORED_LISTS)
    live = latest_rating_batch(validated_events(spark, data_dir))
    row = spark.createDataFrame([(run_ts, training.count(), live.count(), fp)], RUN_LOG_SCHEMA)
    row.write.mode("append").parquet(log_path)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).filter(F.col("fingerprint") == fp) \
        .drop("fingerprint")


def retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrain(spark, data_dir)


FEATURE_INPUTS = ("ratings", "movies", "links", "title_ratings", "title_basics", "tags")


def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or reuse) the user and movie feature tables keyed by an input fingerprint."""
    fp = input_fingerprint(spark, data_dir, FEATURE_INPUTS)
    c = Catalog(spark, data_dir)
    builders = {
        "user_features": lambda: user_features(c.current, c.movies),
        "movie_features": lambda: movie_features(c.movies, c.links, c.title_ratings, c.title_basics, c.current,
                                                 c.tags),
    }
    rows = []
    for name, build in builders.items():
        path = store_path(spark, "features", fp, name)
        rebuilt = not _exists(spark, f"{path}/_SUCCESS")
        if rebuilt:
            build().write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), rebuilt))
    return spark.createDataFrame(rows, "table_name string, row_count long, rebuilt boolean")


def train_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist every candidate model, then the ranker, from one shared feature build."""
    from recflow.plans import content, factors, graph, graph_fit, ranking
    from recflow.plans.features import genre_leaderboard, like_labels, weighted_rating
    from recflow.plans.text import embed_documents, movie_documents_of

    c = Catalog(spark, data_dir)
    current = materialize(c.current)
    uf_table = materialize(user_features(current, c.movies))
    wr = materialize(weighted_rating(c.movies, c.links, c.title_ratings))
    mf_table = materialize(movie_features(c.movies, c.links, c.title_ratings, c.title_basics, current, c.tags, wr))
    root = store_path(spark, "models", "train_all")
    written = []

    def save(name: str, df: DataFrame) -> None:
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))

    save("popularity", wr)
    save("genre", genre_leaderboard(wr, c.movies))
    ufac, mfac = factors.als_fit(current)
    save("factors_users", ufac)
    save("factors_movies", mfac)
    docs = materialize(movie_documents_of(c))
    weights = materialize(content.tfidf(docs))
    save("content_terms", weights)
    save("content_vectors", content.lsa_embeddings(weights, docs))
    semantic = materialize(embed_documents(docs))
    save("semantic_vectors", semantic)
    nodes = materialize(graph.graph_nodes(uf_table, mf_table))
    _, emb, _ = graph_fit.graph_fit(nodes, graph.graph_edges(current, nodes))
    save("graph_embeddings", emb)
    labels = like_labels(current)
    tastes = ranking.taste_of(current, semantic, c.movies)
    scores = ranking.pair_scores(labels.select("user_id", "movie_id"), spark.read.parquet(f"{root}/factors_users"),
                                 spark.read.parquet(f"{root}/factors_movies"), tastes, semantic)
    dataset = materialize(ranking.ranking_dataset(labels, uf_table, mf_table, c.movies, c.tags, scores))
    model, _, _ = ranking.ranker_fit(dataset)
    model.write().overwrite().save(f"{root}/ranker")
    written.append(("ranker", dataset.count(), f"{root}/ranker"))
    return spark.createDataFrame(written, "model string, rows long, path string")


def model_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from recflow.plans.leaderboard import leaderboard
    return leaderboard(spark, data_dir)


# --- reference SQL (DuckDB) ---------------------------------------------

MERGED_CTES = dict(EVENTS_CTES, live="""
SELECT user_id, movie_id, arg_max(rating, (ts, seq)) AS rating, max(ts) AS ts FROM acc GROUP BY user_id, movie_id""",
                   merged="""
SELECT user_id, movie_id, arg_max(rating, (ts, pri, rating)) AS rating, max(ts) AS ts,
       arg_max(origin, (ts, pri, rating)) AS origin FROM (
  SELECT user_id, movie_id, rating, ts, 0 AS pri, 'history' AS origin FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL
  UNION ALL SELECT user_id, movie_id, rating, ts, 1, 'live' FROM live)
GROUP BY user_id, movie_id""")
MERGE_RATINGS_SQL = compose("SELECT * FROM merged", extra=MERGED_CTES)
EXPORT_RATINGS_SQL = compose("""
SELECT user_id, movie_id, rating, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS timestamp FROM merged""",
                             extra=MERGED_CTES)
