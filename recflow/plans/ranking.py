"""Two-stage recommendation: candidate union, ranker features, rerankers.

Stage one unions the lists of several candidate sources; stage two
rescores each remaining (user, movie) pair, either with a boosted-tree like
classifier over 23 numeric features or with a text-pair model over the
user and movie descriptions, and keeps the best per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.functions import hash_unit
from recflow.operators.products import top_dot_products
from recflow.operators.ratings import likes
from recflow.operators.topn import score_order, top_n, top_n_by_score
from recflow.plans.text import text_pair_scores, top_movie_pairs
from recflow.session import materialize

N_CANDIDATES = 50
RANKER_TREES = 100
RANKER_STEP = 0.05
# 31 leaves need depth 5 in a level-wise tree (up to 32 leaves).
RANKER_DEPTH = 5
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42

# Defaults of a user the feature tables do not know.
UNKNOWN_USER_DEFAULTS = {"user_avg_rating": 3.5, "user_rating_count": 0.0, "user_rating_stddev": 0.0,
                         "user_genre_diversity": 1.0}

# The ranker's features, in model order.
FEATURE_COLUMNS = (
    "collab_score", "content_sim_score", "user_avg_rating", "user_rating_count", "user_rating_stddev",
    "user_genre_diversity", "has_user_fav_genre", "movie_popularity", "average_rating", "num_votes",
    "weighted_rating", "start_year", "runtime_minutes", "movie_genre_count", "is_adult", "is_single_genre",
    "movie_tag_count", "user_tagged_movie", "has_genre_drama", "has_genre_comedy", "has_genre_action",
    "has_genre_romance", "has_genre_thriller",
)


# --- stage one ---------------------------------------------------------

def factor_candidates(user_factors: DataFrame, movie_factors: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` best movies by dot product, seen movies kept."""
    cand = top_dot_products(user_factors, movie_factors, None, n, digits=None)
    return top_n(cand, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], n) \
        .select("user_id", "movie_id", "score")


def popularity_candidates(users: DataFrame, wr: DataFrame, n: int) -> DataFrame:
    """The ``n`` best movies by weighted rating for every user, seen movies kept."""
    pairs = top_movie_pairs(users, wr, n)
    return pairs.join(wr.select("movie_id", F.col("weighted_rating").alias("score")), "movie_id") \
        .select("user_id", "movie_id", "score")


def per_source(n_sources: int, n_candidates: int = N_CANDIDATES) -> int:
    return max(1, n_candidates // n_sources)


def candidate_union(sources: list[DataFrame], n_candidates: int = N_CANDIDATES) -> DataFrame:
    """Deduplicated union of per-source lists; a movie keeps its first source's score.

    Each source is (user_id, movie_id, score), already cut to its share.
    At most ``n_candidates`` rows per user remain (by source, then score).
    """
    tagged = None
    for i, src in enumerate(sources, start=1):
        t = src.select("user_id", "movie_id", "score", F.lit(i).alias("source_no"))
        tagged = t if tagged is None else tagged.unionByName(t)
    first = (tagged.groupBy("user_id", "movie_id")
             .agg(F.min_by(F.struct("score", "source_no"), "source_no").alias("_f"))
             .select("user_id", "movie_id", F.col("_f.score").alias("score"),
                     F.col("_f.source_no").cast("int").alias("source_no")))
    capped = top_n(first, ["user_id"], [F.col("source_no").asc(), F.col("score").desc(), F.col("movie_id")],
                   n_candidates)
    return capped.select("user_id", "movie_id", "score", "source_no")


# --- features -----------------------------------------------------------

def pair_scores(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
                tastes: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """collab_score (factor dot, 0.0 if unknown) and content_sim_score (taste cosine, 0.0 if missing)."""
    from recflow.plans.content import pair_cosines, pair_products
    pairs = materialize(pairs.select("user_id", "movie_id"))
    once = pairs.distinct()
    collab = pair_products(once, user_factors.select(F.col("user_id").alias("id"), "vector"),
                           movie_factors.select(F.col("movie_id").alias("id"), "vector"))
    content = pair_cosines(once, tastes, movie_vectors)
    return (pairs.join(collab.withColumnRenamed("score", "_c"), ["user_id", "movie_id"], "left")
            .join(content.withColumnRenamed("score", "_s"), ["user_id", "movie_id"], "left")
            .select("user_id", "movie_id", F.coalesce("_c", F.lit(0.0)).alias("collab_score"),
                    F.coalesce("_s", F.lit(0.0)).alias("content_sim_score")))


def taste_of(current: DataFrame, movie_vectors: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean vector over each user's liked catalog movies."""
    from recflow.plans.content import mean_vectors
    return mean_vectors(likes(current).join(movies.select("movie_id"), "movie_id", "left_semi"), movie_vectors)


def _assemble(base: DataFrame, user_feats: DataFrame, movie_feats: DataFrame, movies: DataFrame,
              tags: DataFrame, scores: DataFrame, unknown_defaults: bool, extra: list[str]) -> DataFrame:
    uf = user_feats.select("user_id", "user_avg_rating", "user_rating_count", "user_rating_stddev",
                           "user_genre_diversity", "favorite_genre", F.lit(True).alias("_known"))
    tagged = tags.select("user_id", "movie_id").distinct().withColumn("_tagged", F.lit(1.0))
    j = (base.join(uf, "user_id", "left" if unknown_defaults else "inner")
         .join(movie_feats, "movie_id", "inner")
         .join(movies.select("movie_id", F.col("genres").alias("_g")), "movie_id", "left")
         .join(tagged, ["user_id", "movie_id"], "left")
         .join(scores, ["user_id", "movie_id"], "left"))

    def user_col(name: str):
        c = F.col(name).cast("double")
        if unknown_defaults:
            return F.when(F.col("_known").isNull(), F.lit(UNKNOWN_USER_DEFAULTS[name])).otherwise(c).alias(name)
        return c.alias(name)

    fav = F.coalesce(F.array_contains(F.coalesce("_g", F.array().cast("array<string>")), F.col("favorite_genre")),
                     F.lit(False)).cast("double").alias("has_user_fav_genre")
    cols = {
        "collab_score": F.coalesce("collab_score", F.lit(0.0)).alias("collab_score"),
        "content_sim_score": F.coalesce("content_sim_score", F.lit(0.0)).alias("content_sim_score"),
        "has_user_fav_genre": fav,
        "user_tagged_movie": F.coalesce("_tagged", F.lit(0.0)).alias("user_tagged_movie"),
    }
    for name in UNKNOWN_USER_DEFAULTS:
        cols[name] = user_col(name)
    out = []
    for name in FEATURE_COLUMNS:
        out.append(cols.get(name, F.col(name).cast("double").alias(name)))
    return j.select("user_id", "movie_id", *out, *extra)


def ranking_dataset(labels: DataFrame, user_feats: DataFrame, movie_feats: DataFrame, movies: DataFrame,
                    tags: DataFrame, scores: DataFrame) -> DataFrame:
    """Labelled training rows: every labelled (user, movie) with both feature rows."""
    base = labels.select("user_id", "movie_id", "label")
    return _assemble(base, user_feats, movie_feats, movies, tags, scores, False, ["label"])


def inference_features(pairs: DataFrame, user_feats: DataFrame, movie_feats: DataFrame, movies: DataFrame,
                       tags: DataFrame, scores: DataFrame) -> DataFrame:
    """The same features for candidate pairs; unknown users get defaults, unknown movies are dropped."""
    return _assemble(pairs.select("user_id", "movie_id"), user_feats, movie_feats, movies, tags, scores,
                     True, [])


# --- boosted ranker -----------------------------------------------------

def holdout_split(rows: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED):
    """Seeded row split by a hash of (user, movie): independent of partitioning."""
    u = hash_unit(F.lit(f"{seed}:"), F.col("user_id").cast("string"), F.lit(":"), F.col("movie_id").cast("string"))
    tagged = rows.withColumn("_h", u)
    return tagged.filter(F.col("_h") >= fraction).drop("_h"), tagged.filter(F.col("_h") < fraction).drop("_h")


def _assembler():
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")


def ranker_fit(dataset: DataFrame, trees: int = RANKER_TREES, step: float = RANKER_STEP,
               depth: int = RANKER_DEPTH, seed: int = SPLIT_SEED):
    """Fit the pointwise like classifier on the train part of a seeded 80/20 split.

    Returns ``(model, train, test)``; the model is an MLlib pipeline model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier

    train, test = holdout_split(dataset)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, stepSize=step,
                        maxDepth=depth, seed=seed, checkpointInterval=10)
    model = Pipeline(stages=[_assembler(), gbt]).fit(train)
    return model, train, test


def ranker_score(model, features: DataFrame) -> DataFrame:
    """Probability of a like for each feature row."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features)
    return scored.select("user_id", "movie_id", vector_to_array("probability")[1].alias("probability"))


def ranker_metrics(model, test: DataFrame) -> DataFrame:
    """AUC, and precision and recall at probability >= 0.5, on held-out rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p", metricName="areaUnderROC",
                                        numBins=0).evaluate(scored)
    pred = (F.col("p") >= 0.5)
    counts = scored.agg(
        F.sum((pred & (F.col("label") == 1)).cast("long")).alias("tp"),
        F.sum((pred & (F.col("label") == 0)).cast("long")).alias("fp"),
        F.sum((~pred & (F.col("label") == 1)).cast("long")).alias("fn"),
        F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.lit(float(auc)).alias("auc"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).cast("double").alias("recall"),
        F.col("rows").alias("test_rows"))


# --- stage two ----------------------------------------------------------

def drop_seen(cands: DataFrame, seen: DataFrame) -> DataFrame:
    return cands.join(seen.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


def text_rerank(cands: DataFrame, users_text: DataFrame, movies_text: DataFrame, n: int = 10,
                scorer_factory=None) -> DataFrame:
    """Rescore candidate pairs with a text-pair model; keep the best ``n`` per user."""
    from recflow.plans.text import TokenOverlapScorer, text_pairs
    # Read twice: for the movies asked for, and for their texts.
    asked = materialize(cands.select("user_id", "movie_id").distinct())
    pairs = text_pairs(asked, users_text, movies_text)
    scored = text_pair_scores(pairs, scorer_factory or TokenOverlapScorer)
    return top_n_by_score(scored.withColumnRenamed("probability", "score"), n)


def boosted_rerank(features: DataFrame, model, n: int = 10) -> DataFrame:
    """Rescore candidate feature rows with the boosted ranker; keep the best ``n`` per user."""
    scored = ranker_score(model, features).withColumnRenamed("probability", "score")
    return top_n(scored, ["user_id"], score_order(), n).select("user_id", "movie_id", "score",
                                                               F.col("rank").cast("int"))

