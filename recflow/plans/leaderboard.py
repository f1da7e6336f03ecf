"""Offline leaderboard: 25 recommender configurations, fitted on train rows only.

The seeded per-user holdout splits labelled ratings; every model is fitted
on the train part, recommends for users with held-out likes while
excluding their train movies, and is scored by ``evaluate_model``.

* 10 single models: popularity, weighted popularity sample, favourite
  genre, factors, factors-or-popularity switch, graph, and seed similarity
  and similarity/popularity blend over both latent text vectors and
  lexical sentence vectors;
* 12 boosted-reranked: the fitted ranker over each single model's 50
  candidates, over factors + semantic blend, and over popularity +
  factors + semantic blend;
* 3 text-reranked: the text-pair scorer over factors and the two mixes.

Shared inputs (split, features, candidate lists) are checkpointed once, so
each configuration's evaluation reads them instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.plans import content, factors, graph, graph_fit, ranking
from recflow.plans.evaluation import K, evaluate_model, relevance_labels, user_holdout
from recflow.plans.features import like_labels, movie_features, user_features, weighted_rating
from recflow.plans.popularity import genre_top_n, popular_sample, popular_top_n
from recflow.plans.text import embed_documents, movie_documents_of, movie_text_of, user_text_of
from recflow.session import materialize
from recflow.sources.catalog import Catalog

CANDIDATES = 50
METRICS = ("precision", "recall", "ndcg", "ndcg_retrieved", "coverage")


def _cut(recs: DataFrame, n: int) -> DataFrame:
    return recs.filter(F.col("rank") <= n).select("user_id", "movie_id", "score", "rank")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, metrics, users) per configuration sorted by nDCG, plus ``best_for`` naming metric leaders."""
    c = Catalog(spark, data_dir, reuse=True)
    split = materialize(user_holdout(relevance_labels(c.current)))
    truth = split.filter((F.col("split") == "test") & (F.col("label") == 1)).select("user_id", "movie_id")
    seen = split.filter(F.col("split") == "train").select("user_id", "movie_id")
    train = materialize(c.current.join(seen, ["user_id", "movie_id"], "left_semi"))
    users = materialize(truth.select("user_id").distinct())
    wr = materialize(weighted_rating(c.movies, c.links, c.title_ratings))
    n_movies = c.raw.movies.agg(F.count(F.lit(1))).first()[0]

    # models fitted on train rows
    uf, mf = factors.als_fit(train)
    uf, mf = materialize(uf), materialize(mf)
    docs = materialize(movie_documents_of(c))
    lsa = materialize(content.lsa_embeddings(content.tfidf(docs), docs))
    semantic = materialize(embed_documents(docs))
    ufeat = materialize(user_features(train, c.movies))
    mfeat = materialize(movie_features(c.movies, c.links, c.title_ratings, c.title_basics, train, c.tags, wr))
    nodes = materialize(graph.graph_nodes(ufeat, mfeat))
    _, gemb, _ = graph_fit.graph_fit(nodes, graph.graph_edges(train, nodes))
    gemb = materialize(gemb)

    def seeds(vectors: DataFrame) -> DataFrame:
        return content.seed_candidates(train, content.movie_neighbors(vectors))

    als_recs = factors.als_top_n(uf.join(users, "user_id", "left_semi"), mf, seen, CANDIDATES)
    singles = {
        "popularity": popular_top_n(users, wr, seen, CANDIDATES),
        "popularity_sample": popular_sample(users, wr, seen, CANDIDATES),
        "genre": genre_top_n(train, c.movies, wr, CANDIDATES).join(users, "user_id", "left_semi"),
        "als": als_recs,
        "hybrid": factors.hybrid_switch(users, als_recs, uf, wr, seen, CANDIDATES).drop("source"),
        "graph": graph.graph_top_n(gemb.join(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
                                             ["kind", "id"], "left_semi").unionByName(
            gemb.filter(F.col("kind") == "movie")), seen, CANDIDATES),
        "similar_lsa": content.similar_top_n(train, seeds(lsa), CANDIDATES),
        "blended_lsa": content.blended_top_n(train, seeds(lsa), wr, CANDIDATES),
        "similar_semantic": content.similar_top_n(train, seeds(semantic), CANDIDATES),
        "blended_semantic": content.blended_top_n(train, seeds(semantic), wr, CANDIDATES),
    }
    singles = {k: materialize(v.select("user_id", "movie_id", "score", "rank")) for k, v in singles.items()}

    def mix(names: list[str]) -> DataFrame:
        share = ranking.per_source(len(names))
        return ranking.candidate_union([_cut(singles[n], share) for n in names])

    pools = {name: ranking.candidate_union([_cut(df, CANDIDATES)]) for name, df in singles.items()}
    pools["als+blended_semantic"] = mix(["als", "blended_semantic"])
    pools["popularity+als+blended_semantic"] = mix(["popularity", "als", "blended_semantic"])
    pools = {k: materialize(ranking.drop_seen(v, seen).select("user_id", "movie_id")) for k, v in pools.items()}

    # the ranker, fitted on train rows with train-fitted pair scores
    labels = like_labels(train)
    tastes = ranking.taste_of(train, semantic, c.movies)
    scores = ranking.pair_scores(labels.select("user_id", "movie_id"), uf, mf, tastes, semantic)
    dataset = materialize(ranking.ranking_dataset(labels, ufeat, mfeat, c.movies, c.tags, scores))
    model, _, _ = ranking.ranker_fit(dataset)

    def boosted(pool: DataFrame) -> DataFrame:
        feats = ranking.inference_features(pool, ufeat, mfeat, c.movies, c.tags,
                                           ranking.pair_scores(pool, uf, mf, tastes, semantic))
        return ranking.boosted_rerank(feats, model, K)

    utext, mtext = materialize(user_text_of(c, train)), materialize(movie_text_of(c, wr))

    results = []
    for name, recs in singles.items():
        results.append(evaluate_model(_cut(recs, K), truth, n_movies, name))
    for name, pool in pools.items():
        results.append(evaluate_model(boosted(pool), truth, n_movies, f"boosted:{name}"))
    for name in ("als", "als+blended_semantic", "popularity+als+blended_semantic"):
        results.append(evaluate_model(ranking.text_rerank(pools[name], utext, mtext, K), truth, n_movies,
                                      f"text:{name}"))
    table = results[0]
    for r in results[1:]:
        table = table.unionByName(r)
    table = materialize(table)
    # Name the best configuration of each metric (positive values only).
    best = table.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"),
                                                     F.col("model").alias("model")) for m in METRICS])).alias("s"))
    leaders = (best.filter(F.col("s.v") > 0).groupBy("s.metric")
               .agg(F.max_by("s.model", F.struct("s.v", F.col("s.model"))).alias("model"))
               .groupBy("model").agg(F.array_sort(F.collect_list("metric")).alias("best_for")))
    out = table.join(leaders, "model", "left").withColumn(
        "best_for", F.coalesce("best_for", F.array().cast("array<string>")))
    ordered = out.withColumn("position", F.row_number().over(Window.orderBy(F.col("ndcg").desc(), F.col("model"))))
    return ordered.select("position", "model", *METRICS, "users", "best_for")
