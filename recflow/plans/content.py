"""Content candidates: term weights, latent text vectors, neighbours and taste.

* ``tfidf``: smoothed TF-IDF of each movie's token document over the most
  frequent terms, as a long ``(movie_id, term, weight)`` table;
* ``lsa_embeddings``: rows of the truncated SVD of that matrix (MLlib's
  distributed ``RowMatrix.computeSVD``), unit length;
* ``movie_neighbors``: exact inner-product neighbours by blocked scoring;
* ``seed_candidates`` / ``similar_top_n`` / ``blended_top_n``: each user's
  first liked movies vote for their neighbours;
* ``taste_vectors`` / ``taste_similarity``: mean liked vector and cosine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.functions.columns import TOKEN_PATTERN, l2_norm
from recflow.operators.linked import linked_products, linked_sums, packed_links
from recflow.operators.products import top_dot_products
from recflow.operators.ratings import likes
from recflow.operators.topn import score_order, top_n, top_n_by_score
from recflow.plans.features import weighted_rating
from recflow.plans.sqlparts import compose
from recflow.plans.text import embed_documents, movie_documents_of
from recflow.session import materialize
from recflow.sources.catalog import Catalog
from recflow.streaming.events import EVENTS_CTES

# English stop words removed before weighting, as a fixed list.
STOP_WORDS = ("a", "an", "and", "by", "for", "in", "is", "of", "on", "the", "to", "with")
MAX_TERMS = 20_000
LSA_COMPONENTS = 100
# Singular values below this share of the largest one are rounding noise: they
# are roots of eigenvalues, whose own noise is near 1e-15.
LEAST_SINGULAR = 1e-6
NEIGHBORS = 50
SEEDS = 5
SIMILARITY_WEIGHT = 0.2
POPULARITY_WEIGHT = 0.8


def tfidf(docs: DataFrame, text_col: str = "token_doc", max_terms: int = MAX_TERMS) -> DataFrame:
    """Smoothed TF-IDF: ``tf * (ln((1+N)/(1+df)) + 1)``, rows scaled to unit L2 norm.

    The vocabulary is the ``max_terms`` terms with the largest total count
    (ties by term), a distributed top-k whose result is bounded by
    ``max_terms`` rows and therefore safe to broadcast.
    """
    tokens = (docs.select("movie_id", F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(TOKEN_PATTERN), 0))
                          .alias("term"))
              .filter(~F.col("term").isin(*STOP_WORDS)))
    tf = tokens.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    vocab = (tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
             .orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_terms)
             .select("term", "df"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0
    raw = tf.join(F.broadcast(vocab), "term").select("movie_id", "term", (F.col("tf") * idf).alias("_w"))
    norms = raw.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_n"))
    return raw.join(norms, "movie_id").select("movie_id", "term", (F.col("_w") / F.col("_n")).alias("weight"))


def lsa_embeddings(weights: DataFrame, docs: DataFrame, k: int = LSA_COMPONENTS) -> DataFrame:
    """Unit-length rows of ``U_k S_k`` of the movie x term weight matrix; zero rows stay zero.

    ``computeSVD`` runs distributed (ARPACK on Gramian-vector products); only
    V (terms x k, bounded by the vocabulary cap) comes to the driver, and it
    is broadcast back to project every row: ``U_k S_k = X V_k``.
    """
    from pyspark.mllib.linalg import Vectors, VectorUDT
    from pyspark.mllib.linalg.distributed import RowMatrix

    spark = weights.sparkSession
    weights = materialize(weights)
    terms = weights.select("term").distinct()
    # Column numbers of the vocabulary (at most ``max_terms`` rows).
    term_ix = terms.withColumn("ix", F.row_number().over(Window.orderBy("term")) - 1)
    n_terms = term_ix.count()
    rows = (weights.join(F.broadcast(term_ix), "term")
            .groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("ix", "weight"))).alias("e")))
    dims = int(n_terms)
    if dims == 0:
        return docs.select("movie_id", F.array().cast("array<float>").alias("vector"))
    sparse = F.udf(lambda e: Vectors.sparse(dims, [x["ix"] for x in e], [x["weight"] for x in e]), VectorUDT())
    # Written once: each pass of the iteration reads the rows again, in the JVM.
    mat = RowMatrix(materialize(rows.select(sparse("e").alias("row"))))
    v = np.asarray(mat.computeSVD(int(min(k, dims)), computeU=False, rCond=LEAST_SINGULAR).V.toArray())
    k_eff = v.shape[1]
    v_df = spark.createDataFrame(
        [(i, v[i].astype(float).tolist()) for i in range(v.shape[0])], "ix long, comps array<double>")
    proj = (weights.join(F.broadcast(term_ix), "term").join(F.broadcast(v_df), "ix")
            .select("movie_id", F.posexplode("comps").alias("j", "c"), "weight")
            .groupBy("movie_id", "j").agg(F.sum(F.col("c") * F.col("weight")).alias("x"))
            .groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("j", "x"))).alias("p"))
            .select("movie_id", F.transform("p", lambda s: s["x"]).alias("u")))
    norm = F.sqrt(F.aggregate("u", F.lit(0.0), lambda a, x: a + x * x))
    unit = F.when(norm > 0, F.transform("u", lambda x: x / norm)).otherwise(F.transform("u", lambda x: x * 0.0))
    zeros = F.array_repeat(F.lit(0.0), k_eff)
    return (docs.select("movie_id").join(proj, "movie_id", "left")
            .select("movie_id", F.coalesce(unit, zeros).cast("array<float>").alias("vector")))


def movie_neighbors(vectors: DataFrame, n: int = NEIGHBORS) -> DataFrame:
    """The ``n`` most similar other movies of every movie by inner product."""
    readers = vectors.select(F.col("movie_id").alias("user_id"), "vector")
    itself = vectors.select(F.col("movie_id").alias("user_id"), "movie_id")
    cand = top_dot_products(readers, vectors, itself, n)
    best = top_n(cand, ["user_id"], score_order(), n)
    return best.select(F.col("user_id").alias("movie_id"), F.col("movie_id").alias("neighbor_id"),
                       F.col("score").alias("similarity"), F.col("rank").cast("int"))


def seed_candidates(current: DataFrame, neighbors: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """Neighbours of each user's first ``seeds`` liked movies (by id), similarities summed."""
    has_nb = neighbors.select("movie_id").distinct()
    seed = top_n(likes(current).join(has_nb, "movie_id", "left_semi"), ["user_id"], [F.col("movie_id").asc()],
                 seeds)
    return (seed.select("user_id", "movie_id")
            .join(neighbors.select("movie_id", "neighbor_id", "similarity"), "movie_id")
            .groupBy("user_id", F.col("neighbor_id").alias("movie_id"))
            .agg(F.sum("similarity").alias("sim_sum"), F.count(F.lit(1)).alias("seed_hits")))


def similar_top_n(current: DataFrame, seeds: DataFrame, n: int = 10) -> DataFrame:
    """Best ``n`` seed candidates by summed similarity, liked movies excluded."""
    cand = seeds.join(likes(current), ["user_id", "movie_id"], "left_anti").withColumnRenamed("sim_sum", "score")
    return top_n_by_score(cand, n)


def blended_top_n(current: DataFrame, seeds: DataFrame, wr: DataFrame, n: int = 10) -> DataFrame:
    """``0.2 sim/max_sim + 0.8 wr/max_wr`` per user (maxima before exclusion), liked excluded."""
    w = Window.partitionBy("user_id")
    s = (seeds.join(wr.select("movie_id", "weighted_rating"), "movie_id", "left")
         .withColumn("_wr", F.coalesce("weighted_rating", F.lit(0.0)))
         .withColumn("_ms", F.max("sim_sum").over(w)).withColumn("_mw", F.max("_wr").over(w)))
    score = (F.when(F.col("_ms") > 0, F.lit(SIMILARITY_WEIGHT) * F.col("sim_sum") / F.col("_ms")).otherwise(0.0)
             + F.when(F.col("_mw") > 0, F.lit(POPULARITY_WEIGHT) * F.col("_wr") / F.col("_mw")).otherwise(0.0))
    cand = s.select("user_id", "movie_id", score.alias("score")) \
        .join(likes(current), ["user_id", "movie_id"], "left_anti")
    return top_n_by_score(cand, n)


def mean_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Component-wise mean of the vectors of each user's movies, as (user_id, vector)."""
    links = packed_links(pairs.select(F.col("user_id").alias("target"), F.col("movie_id").alias("source"),
                                      F.lit(1.0).alias("weight")))
    sums = linked_sums(links, vectors.select(F.col("movie_id").alias("id"), "vector"))
    return sums.select(F.col("target").alias("user_id"),
                       F.transform("total", lambda x: x / F.col("links")).alias("vector"))


def taste_vectors(current: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean vector of each user's liked movies that have one (not re-normalised)."""
    return mean_vectors(likes(current), vectors)


def pair_cosines(pairs: DataFrame, tastes: DataFrame, vectors: DataFrame) -> DataFrame:
    """(user_id, movie_id, score): cosine of taste and movie vector for the pairs that have both, not zero."""
    def unit(df: DataFrame, key: str) -> DataFrame:
        sized = df.select(F.col(key).alias("id"), "vector", l2_norm("vector").alias("_n")).filter(F.col("_n") > 0)
        return sized.select("id", F.transform("vector", lambda x: x.cast("double") / F.col("_n")).alias("vector"))
    return pair_products(pairs, unit(tastes, "user_id"), unit(vectors, "movie_id"))


def pair_products(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, movie_id, score): inner product for the pairs whose ends both have a vector (id, vector)."""
    links = pairs.select(F.col("user_id").alias("left"), F.col("movie_id").alias("right"))
    return linked_products(links, users, movies).toDF("user_id", "movie_id", "score")


def taste_similarity(pairs: DataFrame, tastes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of the user's taste and the movie's vector; 0.0 when either is missing or zero."""
    pairs = materialize(pairs.select("user_id", "movie_id").distinct())
    return (pairs.join(pair_cosines(pairs, tastes, vectors), ["user_id", "movie_id"], "left")
            .select("user_id", "movie_id", F.coalesce("score", F.lit(0.0)).alias("score")))


# --- jobs over a data folder ---------------------------------------------

def _vectors(c: Catalog) -> DataFrame:
    # The encoder is costly and its vectors are read several times: encode once.
    return materialize(embed_documents(movie_documents_of(c)))


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf(movie_documents_of(Catalog(spark, data_dir)))


def lsa_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    docs = movie_documents_of(c)
    return lsa_embeddings(tfidf(docs), docs)


def movie_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_neighbors(_vectors(Catalog(spark, data_dir)))


def seed_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return seed_candidates(c.current, movie_neighbors(_vectors(c)))


def similar_top_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return similar_top_n(c.current, seed_candidates(c.current, movie_neighbors(_vectors(c))))


def blended_top_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    seeds = seed_candidates(c.current, movie_neighbors(_vectors(c)))
    return blended_top_n(c.current, seeds, weighted_rating(c.movies, c.links, c.title_ratings))


def taste_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return taste_vectors(c.current, _vectors(c))


def taste_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from recflow.streaming.events import validated_events
    c = Catalog(spark, data_dir)
    vecs = _vectors(c)
    return taste_similarity(validated_events(spark, data_dir), taste_vectors(c.current, vecs), vecs)


# --- reference SQL (DuckDB) ---------------------------------------------

_VEC = {
    "tok": r"SELECT movie_id, unnest(regexp_extract_all(lower(natural_doc), '[\p{L}\p{N}_]{2,}')) AS t FROM docs",
    "cnt": """SELECT movie_id, CAST(('0x' || substr(md5(t), 1, 8)) AS BIGINT) % 64 AS j, count(*) AS c
              FROM tok GROUP BY movie_id, j""",
    "vec": """
SELECT d.movie_id,
  CAST(CAST(CASE WHEN n.norm > 0
       THEN list_transform(range(0, 64), lambda j: coalesce(c.m[j], 0) / n.norm)
       ELSE list_transform(range(0, 64), lambda j: 0.0) END AS FLOAT[]) AS DOUBLE[]) AS vector
FROM docs d
LEFT JOIN (SELECT movie_id, map(list(j), list(c)) AS m FROM cnt GROUP BY movie_id) c ON c.movie_id = d.movie_id
LEFT JOIN (SELECT movie_id, sqrt(sum(c * c)) AS norm FROM cnt GROUP BY movie_id) n ON n.movie_id = d.movie_id""",
    "nb": """
SELECT movie_id, neighbor_id, similarity, rank FROM (
  SELECT a.movie_id, b.movie_id AS neighbor_id, list_dot_product(a.vector, b.vector) AS similarity,
         CAST(row_number() OVER (PARTITION BY a.movie_id
              ORDER BY round(list_dot_product(a.vector, b.vector), 6) DESC, b.movie_id) AS INTEGER) AS rank
  FROM vec a JOIN vec b ON a.movie_id <> b.movie_id)
WHERE rank <= 50""",
    "sc": """
SELECT s.user_id, n.neighbor_id AS movie_id, sum(n.similarity) AS sim_sum, count(*) AS seed_hits
FROM (SELECT user_id, movie_id FROM (
        SELECT l.user_id, l.movie_id, row_number() OVER (PARTITION BY l.user_id ORDER BY l.movie_id) AS rn
        FROM lik l WHERE l.movie_id IN (SELECT movie_id FROM nb)) WHERE rn <= 5) s
JOIN nb n ON n.movie_id = s.movie_id
GROUP BY s.user_id, n.neighbor_id""",
}

TFIDF_SQL = compose("""
SELECT r.movie_id, r.term, r.w / nm.norm AS weight FROM raw r JOIN nm ON nm.movie_id = r.movie_id""",
                    "docs", extra={
    "tok": r"""SELECT movie_id, unnest(regexp_extract_all(lower(token_doc), '[\p{L}\p{N}_]{2,}')) AS term
               FROM docs""",
    "tf": """SELECT movie_id, term, count(*) AS tf FROM tok
             WHERE term NOT IN ('a', 'an', 'and', 'by', 'for', 'in', 'is', 'of', 'on', 'the', 'to', 'with')
             GROUP BY movie_id, term""",
    "vocab": """SELECT term, count(*) AS df FROM tf GROUP BY term
                ORDER BY sum(tf) DESC, term LIMIT 20000""",
    "raw": """SELECT t.movie_id, t.term,
                     t.tf * (ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + v.df)) + 1) AS w
              FROM tf t JOIN vocab v ON v.term = t.term""",
    "nm": "SELECT movie_id, sqrt(sum(w * w)) AS norm FROM raw GROUP BY movie_id"})
MOVIE_NEIGHBORS_SQL = compose("SELECT * FROM nb", "docs", extra=_VEC)
SEED_CANDIDATES_SQL = compose("SELECT * FROM sc", "docs", "lik", extra=_VEC)
SIMILAR_TOP_N_SQL = compose("""
SELECT user_id, movie_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, movie_id, sim_sum AS score,
         row_number() OVER (PARTITION BY user_id ORDER BY round(sim_sum, 6) DESC, movie_id) AS rank
  FROM sc WHERE (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM lik))
WHERE rank <= 10""", "docs", "lik", extra=_VEC)
BLENDED_TOP_N_SQL = compose("""
SELECT user_id, movie_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, movie_id, score,
         row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id) AS rank
  FROM (SELECT user_id, movie_id,
          CASE WHEN ms > 0 THEN 0.2 * sim_sum / ms ELSE 0 END + CASE WHEN mw > 0 THEN 0.8 * w / mw ELSE 0 END
            AS score
        FROM (SELECT s.user_id, s.movie_id, s.sim_sum, coalesce(r.weighted_rating, 0) AS w,
                     max(s.sim_sum) OVER (PARTITION BY s.user_id) AS ms,
                     max(coalesce(r.weighted_rating, 0)) OVER (PARTITION BY s.user_id) AS mw
              FROM sc s LEFT JOIN wr r ON r.movie_id = s.movie_id))
  WHERE (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM lik))
WHERE rank <= 10""", "docs", "lik", "wr", extra=_VEC)
_TASTE = dict(_VEC, tv="""
SELECT user_id, list(x ORDER BY j) AS vector FROM (
  SELECT l.user_id, r.j, avg(v.vector[r.j + 1]) AS x
  FROM lik l JOIN vec v ON v.movie_id = l.movie_id, range(0, 64) r(j)
  GROUP BY l.user_id, r.j)
GROUP BY user_id""")
TASTE_VECTORS_SQL = compose("SELECT * FROM tv", "docs", "lik", extra=_TASTE)
TASTE_SIMILARITY_SQL = compose("""
SELECT p.user_id, p.movie_id,
  CASE WHEN t.vector IS NULL OR v.vector IS NULL
            OR list_dot_product(t.vector, t.vector) = 0 OR list_dot_product(v.vector, v.vector) = 0 THEN 0.0
       ELSE list_dot_product(t.vector, v.vector)
            / (sqrt(list_dot_product(t.vector, t.vector)) * sqrt(list_dot_product(v.vector, v.vector))) END
    AS score
FROM (SELECT DISTINCT user_id, movie_id FROM acc) p
LEFT JOIN tv t ON t.user_id = p.user_id LEFT JOIN vec v ON v.movie_id = p.movie_id""", "docs", "lik",
                               extra=dict(EVENTS_CTES, **_TASTE))
