"""Recommendation from fitted, stored models: factors and the boosted ranker as they run in production.

* The two-stage models are one version: the factors, and the ranker that was
  trained on their scores.  Both training and scoring read the stored factors.
* Candidates come from the factors and from text similarity; the ranker's
  probability of a like orders them.
* The nightly refresh merges live ratings into the history, refits the factors
  on them, replaces every user's stored list and serves from the stored table.
  Each step writes a version of its own and puts it in force when it is whole,
  so a night that fails leaves the lists of the night before to their readers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators.topn import top_n
from recflow.plans import ranking
from recflow.plans.content import blended_top_n, movie_neighbors, seed_candidates, taste_vectors
from recflow.plans.factors import als_fit
from recflow.plans.features import like_labels, movie_features, user_features, weighted_rating
from recflow.plans.persist import load_pipeline, publish, published, save_ml
from recflow.plans.pipelines import input_fingerprint, merge_ratings
from recflow.plans.serving import COLS, SERVED_N, STORED_N, stored_lists, write_stored
from recflow.plans.text import embed_documents, movie_documents_of
from recflow.session import materialize, store_path
from recflow.sources.catalog import Catalog
from recflow.streaming.events import validated_events
from recflow.streaming.state import latest_rating_batch

TWO_STAGE = "models/two_stage"
FACTORS = "models/factors"
TRAINING = "training/merged_ratings"
RUN_LOG = ("logs", "nightly_refresh")
TRAINING_INPUTS = ("ratings", "movies", "links", "title_ratings", "title_basics", "tags", "crew", "principals", "people")
FROM_FACTORS = FROM_TEXT = 25

Factors = tuple[DataFrame, DataFrame]


@dataclass
class Features:
    """What the ranker knows about users and movies at one state of the ratings."""

    current: DataFrame
    movies: DataFrame
    tags: DataFrame
    ratings: DataFrame
    by_user: DataFrame
    by_movie: DataFrame
    vectors: DataFrame
    tastes: DataFrame

    @classmethod
    def of(cls, c: Catalog, current: DataFrame) -> Features:
        """Features of a catalog under the ``current`` ratings given."""
        wr = materialize(weighted_rating(c.movies, c.links, c.title_ratings))
        vectors = materialize(embed_documents(movie_documents_of(c)))
        return cls(current, c.movies, c.tags, wr, materialize(user_features(current, c.movies)),
                   materialize(movie_features(c.movies, c.links, c.title_ratings, c.title_basics, current, c.tags, wr)),
                   vectors, materialize(taste_vectors(current, vectors)))

    def scores(self, pairs: DataFrame, factors: Factors) -> DataFrame:
        """The two model scores among the ranker's features."""
        return ranking.pair_scores(pairs, *factors, self.tastes, self.vectors)

    def like_probability(self, pairs: DataFrame, factors: Factors, ranker) -> DataFrame:
        """The ranker's ``score`` of pairs; movies without features drop out."""
        rows = ranking.inference_features(pairs, self.by_user, self.by_movie, self.movies, self.tags,
                                          self.scores(pairs, factors))
        return ranking.ranker_score(ranker, rows).withColumnRenamed("probability", "score")


def best(scored: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` rows of highest score, ties by movie."""
    order: list[Column] = [F.col("score").desc(), F.col("movie_id").asc()]
    return (top_n(scored, ["user_id"], order, n)
            .select("user_id", "movie_id", "score", F.col("rank").cast("int").alias("rank")))


def save_factors(factors: Factors, path: str) -> None:
    users, movies = factors
    users.write.parquet(f"{path}/users")
    movies.write.parquet(f"{path}/movies")


def load_factors(spark: SparkSession, path: str) -> Factors:
    return spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies")


def fit_two_stage(features: Features, path: str) -> None:
    """Fit factors, store them, and fit the ranker on the scores of the stored factors."""
    save_factors(als_fit(features.current), f"{path}/factors")
    factors = load_factors(features.current.sparkSession, f"{path}/factors")
    labels = like_labels(features.current)
    rows = ranking.ranking_dataset(labels, features.by_user, features.by_movie, features.movies, features.tags,
                                   features.scores(labels, factors))
    save_ml(ranking.ranker_fit(materialize(rows))[0], f"{path}/ranker")


def two_stage_models(spark: SparkSession, data_dir: str, features: Features | None = None) -> tuple[Factors, object]:
    """The stored factors and ranker for a folder's tables; they are fitted if these tables have none."""
    key = input_fingerprint(spark, data_dir, TRAINING_INPUTS)
    path = published(spark, TWO_STAGE, key)
    if path is None:
        c = Catalog(spark, data_dir, reuse=True)
        held = features or Features.of(c, c.current)
        path = publish(spark, TWO_STAGE, lambda new: fit_two_stage(held, new), key)
    return load_factors(spark, f"{path}/factors"), load_pipeline(f"{path}/ranker")


def two_stage_candidates(features: Features, factors: Factors) -> DataFrame:
    """Each user's best movies by the factors, seen ones included, and by text similarity, each once."""
    seeds = seed_candidates(features.current, movie_neighbors(features.vectors))
    return (ranking.factor_candidates(*factors, FROM_FACTORS).select("user_id", "movie_id")
            .union(blended_top_n(features.current, seeds, features.ratings, FROM_TEXT).select("user_id", "movie_id"))
            .distinct())


def refreshed_lists(features: Features, factors: Factors, ranker, n: int = STORED_N) -> DataFrame:
    """Every user's list to store: the best of 50 factor candidates, else of the 50 most highly rated movies."""
    def ranked(pairs: DataFrame, source: str) -> DataFrame:
        unseen = ranking.drop_seen(pairs.select("user_id", "movie_id"), features.current)
        return (best(features.like_probability(materialize(unseen), factors, ranker), n)
                .withColumn("source", F.lit(source)).select(*COLS))

    users = features.current.select("user_id").distinct()
    first = materialize(ranked(ranking.factor_candidates(*factors, ranking.N_CANDIDATES), "collaborative"))
    without = users.join(first, "user_id", "left_anti")
    return first.union(ranked(ranking.popularity_candidates(without, features.ratings, ranking.N_CANDIDATES), "popularity"))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production night over a folder's tables and return what is served from the stored table."""
    started = dt.datetime.now(dt.timezone.utc)
    c = Catalog(spark, data_dir)
    _, ranker = two_stage_models(spark, data_dir)
    live = latest_rating_batch(validated_events(spark, data_dir))
    merged = publish(spark, TRAINING, merge_ratings(c.ratings, live).write.parquet)
    features = Features.of(c, spark.read.parquet(merged))
    fitted = publish(spark, FACTORS, lambda path: save_factors(als_fit(features.current), path))
    lists = write_stored(refreshed_lists(features, load_factors(spark, fitted), ranker))
    counted = (features.current.count(), lists.select("user_id").distinct().count())
    spark.createDataFrame([(started, *counted, merged, fitted)],
                          "run_ts timestamp, ratings long, users long, training string, factors string") \
        .coalesce(1).write.mode("append").parquet(store_path(spark, *RUN_LOG))
    return served(spark)


def served(spark: SparkSession, n: int = SERVED_N) -> DataFrame:
    """The first ``n`` movies of every stored list in force."""
    return stored_lists(spark).where(F.col("rank") <= n).select(*COLS)


# --- jobs over a data folder ---------------------------------------------

def fitted_two_stage_top_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's ten best unseen movies by the stored factors, text similarity and the stored ranker."""
    c = Catalog(spark, data_dir, reuse=True)
    features = Features.of(c, c.current)
    factors, ranker = two_stage_models(spark, data_dir, features)
    unseen = materialize(ranking.drop_seen(two_stage_candidates(features, factors), c.current))
    return best(features.like_probability(unseen, factors, ranker), 10)


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_refresh(spark, data_dir)
