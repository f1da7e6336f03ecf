"""Text built from the catalog and from user taste.

Documents feed term weights and the sentence encoder; the short English
descriptions feed the text-pair scorer.  All of it is column expressions
over joins, so it runs in generated code; only the scorer and the encoder
(caller-supplied models) run in Python, batched through Arrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.plans.features import ordered_join, movie_credits, movie_personnel, tag_rollups
from recflow.plans.sqlparts import compose
from recflow.session import materialize

#: Movie texts of up to so many bytes are sent to every task that needs them.
SENT_BYTES = 10 << 20


def _nonempty(c):
    """The column when it is a non-empty string, else null (dropped by concat_ws)."""
    return F.when(F.coalesce(c, F.lit("")) != "", c)


def quality_labels(wr: DataFrame) -> DataFrame:
    """Words for a scored movie's rating and vote count, rating word first."""
    r, v = F.col("average_rating"), F.col("num_votes")
    rating_word = (F.when(r >= 8, "highly rated").when(r >= 7, "well rated")
                   .when((r > 0) & (r <= 5), "low rated"))
    vote_word = F.when(v > 100000, "very popular").when(v > 25000, "popular").when(v > 5000, "known")
    return wr.select("movie_id", F.concat_ws(" ", rating_word, vote_word).alias("labels"))


def movie_tags(tags: DataFrame) -> DataFrame:
    """(movie_id, tags): the movie rows of the tag roll-up."""
    return (tag_rollups(tags).filter(F.col("kind") == "movie")
            .select(F.col("id").alias("movie_id"), "tags"))


def user_tags(tags: DataFrame) -> DataFrame:
    return (tag_rollups(tags).filter(F.col("kind") == "user")
            .select(F.col("id").alias("user_id"), "tags"))


def movie_documents(raw_movies: DataFrame, movies: DataFrame, links: DataFrame, tags: DataFrame,
                    crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """Token and natural documents per catalog movie.

    ``raw_movies`` carries the pipe-joined genres as delivered; the genre part
    is that text lower-cased with pipes turned into spaces.
    """
    pers = movie_personnel(movies, links, crew, principals, people)
    base = (raw_movies.select("movie_id", F.lower(F.replace(F.coalesce("genres", F.lit("")), F.lit("|"),
                                                            F.lit(" "))).alias("g"))
            .join(movie_tags(tags), "movie_id", "left")
            .join(pers, "movie_id", "left"))
    t = F.coalesce("tags", F.lit(""))

    def doc(*parts):
        joined = F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])
        return F.trim(F.regexp_replace(joined, r"\s+", " "))

    return base.select(
        "movie_id",
        doc(F.col("g"), F.replace(t, F.lit(" "), F.lit("_")), F.col("director_tokens"), F.col("cast_tokens"))
        .alias("token_doc"),
        doc(F.col("g"), t, F.col("director_names"), F.col("cast_names")).alias("natural_doc"))


def user_text(profiles: DataFrame, tags: DataFrame, fav_people: DataFrame) -> DataFrame:
    """A short description of each rater's taste.

    ``profiles`` is ``user_profiles``; ``fav_people`` is ``favorite_people``.
    """
    names = fav_people.groupBy("user_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("role") == "director", F.struct("rank", "name")))), lambda s: s["name"]), ", ")
        .alias("dirs"),
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("role") == "actor", F.struct("rank", "name")))), lambda s: s["name"]), ", ")
        .alias("acts"))
    p = profiles.join(user_tags(tags), "user_id", "left").join(names, "user_id", "left")
    div = F.col("genre_diversity")
    top = F.transform("top_genres", lambda s: s["genre"])
    parts = [
        F.when(F.col("favorite_genre").isNotNull(), F.concat(F.lit("Prefers "), F.col("favorite_genre"))),
        F.when(div > 5, F.lit("enjoys many genres")).when(div <= 2, F.lit("focused on specific genres")),
        F.when(F.size(top) >= 2, F.concat(F.lit("also likes "), F.array_join(top, ", "))),
        F.when(_nonempty(F.col("tags")).isNotNull(), F.concat(F.lit("Interests: "), F.col("tags"))),
        F.when(_nonempty(F.col("dirs")).isNotNull(), F.concat(F.lit("likes directors: "), F.col("dirs"))),
        F.when(_nonempty(F.col("acts")).isNotNull(), F.concat(F.lit("likes actors: "), F.col("acts"))),
    ]
    text = F.concat_ws(". ", *parts)
    return p.select("user_id", F.when(text == "", F.lit("General movie viewer")).otherwise(text).alias("text"))


def unknown_user_text():
    """Description of a user with no history (genre diversity 0)."""
    return F.lit("focused on specific genres")


def movie_text(movies: DataFrame, links: DataFrame, wr: DataFrame, tags: DataFrame,
               crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """A short description of each catalog movie; '' when nothing is known."""
    pers = movie_personnel(movies, links, crew, principals, people).select("movie_id", "director_names")
    starring = (movie_credits(movies, links, crew, principals, people, cast_max_order=3)
                .filter(F.col("role") == "actor")
                .select("movie_id", "pos", F.lower("primary_name").alias("nm"))
                .groupBy("movie_id").agg(ordered_join("pos", "nm", ", ").alias("stars")))
    base = (movies.select("movie_id", "genres")
            .join(pers, "movie_id", "left")
            .join(starring, "movie_id", "left")
            .join(quality_labels(wr), "movie_id", "left")
            .join(movie_tags(tags), "movie_id", "left"))
    parts = [
        _nonempty(F.array_join("genres", ", ")),
        F.when(_nonempty(F.col("director_names")).isNotNull(), F.concat(F.lit("directed by "), "director_names")),
        F.when(_nonempty(F.col("stars")).isNotNull(), F.concat(F.lit("starring "), "stars")),
        _nonempty(F.col("labels")),
        F.when(_nonempty(F.col("tags")).isNotNull(), F.concat(F.lit("tags: "), "tags")),
    ]
    return base.select("movie_id", F.concat_ws(". ", *parts).alias("text"))


def text_pairs(pairs: DataFrame, users_text: DataFrame, movies_text: DataFrame) -> DataFrame:
    """Both descriptions side by side for each (user_id, movie_id) pair.

    Where the pairs name few movies, their texts are sent to the pairs.
    Otherwise every pair would take its user's text along to its movie.
    """
    asked = materialize(movies_text.join(pairs.select("movie_id").distinct(), "movie_id", "left_semi")
                        .select("movie_id", F.col("text").alias("movie_text")))
    size = asked.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("movie_text"), F.lit(0)) + 32), F.lit(0))).first()[0]
    return (pairs.select("user_id", "movie_id")
            .join(users_text.withColumnRenamed("text", "user_text"), "user_id", "left")
            .join(F.broadcast(asked) if size <= SENT_BYTES else asked, "movie_id", "left")
            .select("user_id", "movie_id",
                    F.coalesce("user_text", unknown_user_text()).alias("user_text"),
                    F.coalesce("movie_text", F.lit("")).alias("movie_text")))


# --- caller-supplied text models ------------------------------------------

class LexicalEncoder:
    """Deterministic stand-in for a sentence encoder.

    Each token (lower-cased run of two or more word characters) adds 1 to
    component ``md5(token)[:8] mod dim``; the counts are scaled to unit
    length, and a text without tokens maps to zeros.  It has the shape of
    a pretrained encoder (text batch in, vector batch out) without weights.
    """

    def __init__(self, dim: int = 64):
        import regex
        self.dim = dim
        self._tok = regex.compile(r"[\p{L}\p{N}_]{2,}")

    def encode(self, texts) -> "np.ndarray":
        import hashlib
        import numpy as np
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        cache: dict[str, int] = {}
        for i, t in enumerate(texts):
            for tok in self._tok.findall((t or "").lower()):
                j = cache.get(tok)
                if j is None:
                    j = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % self.dim
                    cache[tok] = j
                out[i, j] += 1.0
        norms = np.linalg.norm(out, axis=1)
        nz = norms > 0
        out[nz] /= norms[nz][:, None]
        return out


class TokenOverlapScorer:
    """Deterministic stand-in for a text-pair (cross-encoder) model.

    The logit is the number of distinct tokens two texts share, minus 3.
    """

    def __init__(self, offset: float = 3.0):
        import regex
        self.offset = offset
        self._tok = regex.compile(r"[\p{L}\p{N}_]{2,}")

    def logits(self, left, right) -> "np.ndarray":
        import numpy as np
        return np.array([len(set(self._tok.findall((a or "").lower())) & set(self._tok.findall((b or "").lower())))
                         - self.offset for a, b in zip(left, right)], dtype=np.float64)


def embed_documents(docs: DataFrame, text_col: str = "natural_doc", encoder_factory=LexicalEncoder,
                    dim: int = 64) -> DataFrame:
    """Encode one text column per row into ``vector array<float>`` in Arrow batches.

    ``encoder_factory()`` is called once per task (not per row or batch), the
    usual way to load a pretrained model on an executor; it must return an
    object with ``encode(list[str]) -> ndarray[n, dim]``.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        enc = encoder_factory()
        for pdf in batches:
            vecs = enc.encode(pdf[text_col].tolist())
            yield pd.DataFrame({"movie_id": pdf["movie_id"].to_numpy(),
                                "vector": list(np.asarray(vecs, dtype=np.float32))})

    return docs.select("movie_id", text_col).mapInPandas(run, "movie_id long, vector array<float>")


def text_pair_scores(pairs_text: DataFrame, scorer_factory=TokenOverlapScorer) -> DataFrame:
    """Like probability ``sigmoid(clip(logit, -500, 500))`` for each text pair.

    ``scorer_factory()`` is called once per task and must return an object
    with ``logits(user_texts, movie_texts) -> ndarray``.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        scorer = scorer_factory()
        for pdf in batches:
            s = np.clip(np.asarray(scorer.logits(pdf["user_text"].tolist(), pdf["movie_text"].tolist()),
                                   dtype=np.float64), -500, 500)
            yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), "movie_id": pdf["movie_id"].to_numpy(),
                                "probability": 1.0 / (1.0 + np.exp(-s))})

    return (pairs_text.select("user_id", "movie_id", "user_text", "movie_text")
            .mapInPandas(run, "user_id long, movie_id long, probability double"))


def top_movie_pairs(users: DataFrame, wr: DataFrame, k: int = 20) -> DataFrame:
    """Each user paired with the ``k`` movies ranked highest by weighted rating.

    The ``k`` ids come from a scalar subquery (a distributed top-k), so the
    replication is bounded by ``k`` per user and needs no product.
    """
    top = (wr.orderBy(F.round("weighted_rating", 6).desc_nulls_last(), F.col("movie_id").asc()).limit(k)
           .agg(F.collect_list("movie_id").alias("ids")))
    return users.select("user_id", F.explode(top.scalar()).alias("movie_id"))


# --- reference SQL (DuckDB) ---------------------------------------------

QUALITY_LABELS_SQL = compose("SELECT * FROM ql", "ql")
MOVIE_DOCUMENTS_SQL = compose("SELECT * FROM docs", "docs")
USER_TEXT_SQL = compose("SELECT * FROM ut", "ut")
MOVIE_TEXT_SQL = compose("SELECT * FROM mt", "mt")
TEXT_PAIRS_SQL = compose("""
SELECT p.user_id, p.movie_id, coalesce(u.text, 'focused on specific genres') AS user_text,
       coalesce(m.text, '') AS movie_text
FROM pairs p LEFT JOIN ut u ON u.user_id = p.user_id LEFT JOIN mt m ON m.movie_id = p.movie_id""",
                         "pairs", "ut", "mt")
TEXT_PAIR_SCORE_SQL = compose(r"""
SELECT user_id, movie_id, 1.0 / (1.0 + exp(-greatest(-500, least(500, s)))) AS probability FROM (
  SELECT p.user_id, p.movie_id,
    len(list_intersect(
      list_distinct(regexp_extract_all(lower(coalesce(u.text, 'focused on specific genres')), '[\p{L}\p{N}_]{2,}')),
      list_distinct(regexp_extract_all(lower(coalesce(m.text, '')), '[\p{L}\p{N}_]{2,}')))) - 3 AS s
  FROM pairs p LEFT JOIN ut u ON u.user_id = p.user_id LEFT JOIN mt m ON m.movie_id = p.movie_id)""",
                               "pairs", "ut", "mt")
EMBED_DOCUMENTS_SQL = compose(r"""
SELECT d.movie_id,
  CAST(CASE WHEN n.norm > 0
       THEN list_transform(range(0, 64), lambda j: coalesce(c.m[j], 0) / n.norm)
       ELSE list_transform(range(0, 64), lambda j: 0.0) END AS FLOAT[]) AS vector
FROM docs d
LEFT JOIN (SELECT movie_id, map(list(j), list(c)) AS m FROM cnt GROUP BY movie_id) c ON c.movie_id = d.movie_id
LEFT JOIN (SELECT movie_id, sqrt(sum(c * c)) AS norm FROM cnt GROUP BY movie_id) n ON n.movie_id = d.movie_id""",
                              "docs", extra={
    "tok": r"SELECT movie_id, unnest(regexp_extract_all(lower(natural_doc), '[\p{L}\p{N}_]{2,}')) AS t FROM docs",
    "cnt": """SELECT movie_id, CAST(('0x' || substr(md5(t), 1, 8)) AS BIGINT) % 64 AS j, count(*) AS c
              FROM tok GROUP BY movie_id, j"""})


# --- jobs over a data folder ---------------------------------------------

def _catalog(spark: SparkSession, data_dir: str):
    from recflow.sources.catalog import Catalog
    return Catalog(spark, data_dir)


def _wr(c):
    from recflow.plans.features import weighted_rating
    return weighted_rating(c.movies, c.links, c.title_ratings)


def quality_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_labels(_wr(_catalog(spark, data_dir)))


def movie_documents_of(c) -> DataFrame:
    return movie_documents(c.raw.movies, c.movies, c.links, c.tags, c.crew, c.principals, c.people)


def movie_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_documents_of(_catalog(spark, data_dir))


def user_text_of(c, current: DataFrame | None = None) -> DataFrame:
    """Texts of the catalog's raters, or of those of the ``current`` ratings given."""
    from recflow.plans.features import favorite_people, user_profiles
    current = c.current if current is None else current
    return user_text(user_profiles(current, c.movies), c.tags,
                     favorite_people(current, c.movies, c.links, c.crew, c.principals, c.people))


def movie_text_of(c, wr: DataFrame | None = None) -> DataFrame:
    return movie_text(c.movies, c.links, wr if wr is not None else _wr(c), c.tags, c.crew, c.principals, c.people)


def user_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_text_of(_catalog(spark, data_dir))


def movie_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_text_of(_catalog(spark, data_dir))


def candidate_pairs_of(c, wr: DataFrame | None = None) -> DataFrame:
    """Every rater plus the unknown user 0, each with the 20 best movies by weighted rating."""
    users = (c.current.select("user_id").distinct()
             .unionByName(c.spark.range(1).select(F.lit(0).cast("bigint").alias("user_id"))).distinct())
    return top_movie_pairs(users, wr if wr is not None else _wr(c))


def text_pairs_of(c, pairs: DataFrame, wr: DataFrame | None = None) -> DataFrame:
    return text_pairs(pairs, user_text_of(c), movie_text_of(c, wr))


def text_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _catalog(spark, data_dir)
    wr = _wr(c)
    return text_pairs_of(c, candidate_pairs_of(c, wr), wr)


def text_pair_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_pair_scores(text_pairs_job(spark, data_dir))


def embed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return embed_documents(movie_documents_job(spark, data_dir))
