"""User and movie feature tables.

Every builder takes typed DataFrames (see ``recflow.sources.catalog``) and
returns a DataFrame.  Joins between the rating history and the catalog are
shuffles on ``movie_id``; the catalog side holds one row per movie, so a
blockbuster with a large share of the ratings is a skewed key that AQE's
skew-join handling splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators.ratings import likes
from recflow.operators.topn import global_rank, top_n
from recflow.plans.sqlparts import compose
from recflow.sources.catalog import Catalog

VOTE_QUANTILE = 0.70
# Relative rank error allowed for the approximate vote quantile.
APPROX_QUANTILE_ERROR = 0.001

# Genres that get their own indicator feature, in feature order.
FLAG_GENRES = ("Drama", "Comedy", "Action", "Romance", "Thriller")

# Imputation of missing movie features.
DEFAULT_VOTES = 0.0
DEFAULT_START_YEAR = 2000.0
DEFAULT_RUNTIME = 90.0
DEFAULT_ADULT = 0.0
DEFAULT_POPULARITY = 1.0

MOVIE_FEATURE_COLUMNS = (
    "average_rating", "num_votes", "weighted_rating", "is_adult", "start_year", "runtime_minutes",
    "movie_tag_count", "movie_has_tags", "movie_popularity", "movie_genre_count", "is_single_genre",
    "has_genre_drama", "has_genre_comedy", "has_genre_action", "has_genre_romance", "has_genre_thriller",
)
USER_GRAPH_FEATURES = ("user_avg_rating", "user_rating_count", "user_rating_stddev", "user_genre_diversity")


# --- labels -------------------------------------------------------------

def like_labels(current: DataFrame) -> DataFrame:
    """Every current rating with label 1 for a like (rating >= 4), else 0."""
    return current.select("user_id", "movie_id", "rating",
                          (F.col("rating") >= 4.0).cast("int").alias("label"))


# --- popularity ---------------------------------------------------------

def scored_rows(movies: DataFrame, links: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Catalog movies joined to their film-database rating and vote count."""
    tr = title_ratings.filter(F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull())
    return (movies.select("movie_id")
            .join(links.select("movie_id", "tconst"), "movie_id")
            .join(tr.select("tconst", "average_rating", "num_votes"), "tconst")
            .select("movie_id", "average_rating", "num_votes"))


def weighted_rating(movies: DataFrame, links: DataFrame, title_ratings: DataFrame,
                    quantile: float = VOTE_QUANTILE, approx: bool = False) -> DataFrame:
    """Vote-weighted rating ``v/(v+m)*R + m/(v+m)*C`` of every scored movie.

    C is the mean rating and m the vote quantile, both over the joined rows.
    The exact quantile interpolates linearly between order statistics; its
    aggregation buffer holds one counter per distinct vote count.  With
    ``approx`` a Greenwald-Khanna sketch of bounded size is used instead.
    Both statistics come from one aggregate, evaluated once.
    """
    rows = scored_rows(movies, links, title_ratings)
    v = F.col("num_votes")
    m_expr = (F.percentile_approx(v, quantile, int(1 / APPROX_QUANTILE_ERROR)).cast("double") if approx
              else F.percentile(v, quantile))
    # Two numbers for the whole catalog: fetched once and used as literals,
    # which keeps every plan that reads the weighted rating small.
    stats = rows.agg(F.avg("average_rating").alias("c"), m_expr.alias("m")).first()
    c = F.lit(stats["c"]).cast("double")
    m = F.lit(stats["m"]).cast("double")
    vv = v.cast("double")
    wr = F.when(vv + m != 0, vv / (vv + m) * F.col("average_rating") + m / (vv + m) * c)
    return rows.select("movie_id", "average_rating", "num_votes", wr.alias("weighted_rating"),
                       c.alias("mean_rating"), m.alias("vote_quantile"))


def ranked_by_weighted_rating(wr: DataFrame) -> DataFrame:
    """The global popularity list: (rank, movie_id, score), rank from 1."""
    return (global_rank(wr.select("movie_id", F.col("weighted_rating").alias("score")),
                        [F.round("score", 6).desc_nulls_last(), F.col("movie_id").asc()])
            .withColumn("rank", F.col("rank").cast("int")))


def genre_leaderboard(wr: DataFrame, movies: DataFrame) -> DataFrame:
    """Every scored movie ranked by weighted rating within each of its genres."""
    exploded = (wr.select("movie_id", "weighted_rating")
                .join(movies.select("movie_id", F.array_distinct("genres").alias("g")), "movie_id")
                .select(F.explode("g").alias("genre"), "movie_id", "weighted_rating"))
    return global_rank(exploded, [F.round("weighted_rating", 6).desc_nulls_last(), F.col("movie_id").asc()],
                       by=["genre"]) \
        .select("genre", "movie_id", "weighted_rating", F.col("rank").cast("int").alias("rank"))


# --- genre taste --------------------------------------------------------

def liked_genre_counts(current: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, genre, genre_count): liked catalog movies per user and genre."""
    return (likes(current)
            .join(movies.select("movie_id", F.array_distinct("genres").alias("g")), "movie_id")
            .select("user_id", F.explode("g").alias("genre"))
            .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("genre_count")))


def favorite_genre(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's most liked genre (ties by genre ascending) and its count."""
    counts = liked_genre_counts(current, movies)
    return (top_n(counts, ["user_id"], [F.col("genre_count").desc(), F.col("genre").asc()], 1)
            .select("user_id", F.col("genre").alias("favorite_genre"), "genre_count"))


def user_profiles(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rater: favourite genre, number of liked genres, top three genres with counts.

    One grouped pass over the (user, genre) counts: a user has at most one
    row per genre of the catalog's genre vocabulary, so the per-user list
    that is sorted for the top three is bounded by that vocabulary, not by
    the user's history.
    """
    counts = liked_genre_counts(current, movies)
    agg = counts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("genre_diversity"),
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("genre_count")).alias("_neg"), "genre",
                                                     "genre_count"))), 1, 3).alias("_t"))
    raters = current.select("user_id").distinct()
    return (raters.join(agg, "user_id", "left")
            .select("user_id",
                    F.col("_t")[0]["genre"].alias("favorite_genre"),
                    F.coalesce("genre_diversity", F.lit(0)).cast("bigint").alias("genre_diversity"),
                    F.coalesce(F.transform("_t", lambda s: F.struct(
                        s["genre"].alias("genre"), s["genre_count"].alias("count"))),
                        F.array().cast("array<struct<genre:string,count:bigint>>")).alias("top_genres")))


def user_features(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-user rating statistics plus genre taste, for the ranker."""
    stats = current.groupBy("user_id").agg(
        F.avg("rating").alias("user_avg_rating"),
        F.count(F.lit(1)).alias("user_rating_count"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("user_rating_stddev"))
    counts = liked_genre_counts(current, movies)
    prof = counts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_genre_diversity"),
        F.min(F.struct((-F.col("genre_count")).alias("_neg"), "genre")).alias("_f")) \
        .select("user_id", F.col("_f.genre").alias("favorite_genre"), "user_genre_diversity")
    return stats.join(prof, "user_id", "left").select(
        "user_id", "user_avg_rating", "user_rating_count", "user_rating_stddev", "favorite_genre",
        F.coalesce("user_genre_diversity", F.lit(0)).cast("bigint").alias("user_genre_diversity"))


# --- personnel and tags -------------------------------------------------

def _name_token(prefix: str):
    return F.concat(F.lit(prefix), F.replace(F.lower("primary_name"), F.lit(" "), F.lit("")))


def ordered_join(pos_col: str, val_col: str, sep: str):
    """Aggregate: values joined by ``sep`` in ascending ``pos_col`` order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(pos_col, val_col))),
                                    lambda s: s[val_col]), sep)


def movie_credits(movies: DataFrame, links: DataFrame, crew: DataFrame, principals: DataFrame,
                  people: DataFrame, cast_max_order: int) -> DataFrame:
    """(movie_id, role, pos, primary_name): named directors and cast up to a billing position.

    Directors keep their list position; cast keeps its billing order.
    """
    linked = movies.select("movie_id").join(links.select("movie_id", "tconst"), "movie_id")
    directors = crew.select("tconst", F.posexplode("directors").alias("pos", "nconst")) \
        .select("tconst", F.lit("director").alias("role"), F.col("pos").cast("int").alias("pos"), "nconst")
    cast = principals.filter(F.col("ordering") <= cast_max_order) \
        .select("tconst", F.lit("actor").alias("role"), F.col("ordering").cast("int").alias("pos"), "nconst")
    return (directors.unionByName(cast)
            .join(people.select("nconst", "primary_name"), "nconst")
            .join(linked, "tconst")
            .select("movie_id", "role", "pos", "primary_name"))


def movie_personnel(movies: DataFrame, links: DataFrame, crew: DataFrame, principals: DataFrame,
                    people: DataFrame, cast_max_order: int = 2) -> DataFrame:
    """Directors and top-billed cast per movie, as tokens and as natural text."""
    cr = movie_credits(movies, links, crew, principals, people, cast_max_order)
    token = F.when(F.col("role") == "director", _name_token("director_")).otherwise(_name_token("actor_"))
    cr = cr.select("movie_id", "role", "pos", token.alias("tok"), F.lower("primary_name").alias("nat"))
    agg = cr.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("role") == "director", F.struct("pos", "tok", "nat"))))
        .alias("d"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "actor", F.struct("pos", "tok", "nat"))))
        .alias("c"))
    return agg.select(
        "movie_id",
        F.array_join(F.transform("d", lambda s: s["tok"]), " ").alias("director_tokens"),
        F.array_join(F.transform("c", lambda s: s["tok"]), " ").alias("cast_tokens"),
        F.array_join(F.transform("d", lambda s: s["nat"]), ", ").alias("director_names"),
        F.array_join(F.transform("c", lambda s: s["nat"]), ", ").alias("cast_names"))


def tag_rollups(tags: DataFrame) -> DataFrame:
    """Distinct tags per user and per movie, joined by ', ' in order of first use."""
    t = tags.filter(F.col("tag") != "")
    per = (t.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "tag", "ts")
           .unionByName(t.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "tag", "ts"))
           .groupBy("kind", "id", "tag").agg(F.min("ts").alias("first_ts")))
    return (per.groupBy("kind", "id")
            .agg(ordered_join("first_ts", "tag", ", ").alias("tags"),
                 F.count(F.lit(1)).alias("tag_count")))


def favorite_people(current: DataFrame, movies: DataFrame, links: DataFrame, crew: DataFrame,
                    principals: DataFrame, people: DataFrame,
                    directors_n: int = 3, actors_n: int = 5) -> DataFrame:
    """Each user's most credited directors and actors over the movies they like."""
    credits = (crew.select("tconst", F.explode("directors").alias("nconst"), F.lit("director").alias("role"))
               .unionByName(principals.filter(F.col("ordering") <= 3)
                            .select("tconst", "nconst", F.lit("actor").alias("role")))
               .join(people.select("nconst", "primary_name"), "nconst")
               .join(links.select("movie_id", "tconst"), "tconst")
               .groupBy("movie_id", "role", "primary_name").agg(F.count(F.lit(1)).alias("_n")))
    counts = (likes(current).join(credits, "movie_id")
              .groupBy("user_id", "role", "primary_name").agg(F.sum("_n").alias("count")))
    ranked = top_n(counts, ["user_id", "role"], [F.col("count").desc(), F.col("primary_name").asc()],
                   max(directors_n, actors_n))
    keep = (((F.col("role") == "director") & (F.col("rank") <= directors_n))
            | ((F.col("role") == "actor") & (F.col("rank") <= actors_n)))
    return ranked.filter(keep).select("user_id", "role", F.col("rank").cast("int").alias("rank"),
                                      F.col("primary_name").alias("name"), F.col("count").cast("bigint"))


# --- movie features -----------------------------------------------------

def movie_features(movies: DataFrame, links: DataFrame, title_ratings: DataFrame,
                   title_basics: DataFrame, current: DataFrame, tags: DataFrame,
                   wr: DataFrame | None = None) -> DataFrame:
    """Sixteen numeric features per linked movie, with fixed imputation."""
    if wr is None:
        wr = weighted_rating(movies, links, title_ratings)
    tag_counts = tags.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_tags"))
    pop = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_pop"))
    g = F.coalesce(F.col("genres"), F.array().cast("array<string>"))
    base = (links.select("movie_id", "tconst")
            .join(movies.select("movie_id", "genres"), "movie_id", "left")
            .join(title_ratings, "tconst", "left")
            .join(wr.select("movie_id", "weighted_rating"), "movie_id", "left")
            .join(title_basics, "tconst", "left")
            .join(tag_counts, "movie_id", "left")
            .join(pop, "movie_id", "left")
            .select(
                "movie_id",
                F.col("average_rating").cast("double").alias("average_rating"),
                F.col("num_votes").cast("double").alias("num_votes"),
                F.col("weighted_rating").cast("double").alias("weighted_rating"),
                F.col("is_adult").cast("double").alias("is_adult"),
                F.col("start_year").cast("double").alias("start_year"),
                F.col("runtime_minutes").cast("double").alias("runtime_minutes"),
                F.coalesce("_tags", F.lit(0)).cast("double").alias("movie_tag_count"),
                (F.coalesce("_tags", F.lit(0)) > 0).cast("double").alias("movie_has_tags"),
                F.col("_pop").cast("double").alias("movie_popularity"),
                F.size(g).cast("double").alias("movie_genre_count"),
                (F.size(g) == 1).cast("double").alias("is_single_genre"),
                *[F.array_contains(g, name).cast("double").alias(f"has_genre_{name.lower()}")
                  for name in FLAG_GENRES]))
    means = base.select(F.struct(F.avg("average_rating").alias("a"), F.avg("weighted_rating").alias("w"))) \
        .scalar()
    return base.select(
        "movie_id",
        F.coalesce("average_rating", means.getField("a")).alias("average_rating"),
        F.coalesce("num_votes", F.lit(DEFAULT_VOTES)).alias("num_votes"),
        F.coalesce("weighted_rating", means.getField("w")).alias("weighted_rating"),
        F.coalesce("is_adult", F.lit(DEFAULT_ADULT)).alias("is_adult"),
        F.coalesce("start_year", F.lit(DEFAULT_START_YEAR)).alias("start_year"),
        F.coalesce("runtime_minutes", F.lit(DEFAULT_RUNTIME)).alias("runtime_minutes"),
        "movie_tag_count", "movie_has_tags",
        F.coalesce("movie_popularity", F.lit(DEFAULT_POPULARITY)).alias("movie_popularity"),
        *MOVIE_FEATURE_COLUMNS[9:])


# --- reference SQL (DuckDB) ---------------------------------------------

LIKE_LABELS_SQL = compose(
    "SELECT user_id, movie_id, rating, CAST(rating >= 4 AS INTEGER) AS label FROM cur", "cur")
FAVORITE_GENRE_SQL = compose("SELECT * FROM fav", "fav")
USER_PROFILES_SQL = compose("SELECT * FROM prof", "prof")
MOVIE_PERSONNEL_SQL = compose("SELECT * FROM pers", "pers")
TAG_ROLLUPS_SQL = compose("SELECT * FROM trl", "trl")
FAVORITE_PEOPLE_SQL = compose("SELECT * FROM fp", "fp")
USER_FEATURES_SQL = compose("SELECT * FROM uf", "uf")
MOVIE_FEATURES_SQL = compose("SELECT * FROM mf", "mf")


# --- jobs over a data folder ---------------------------------------------

def like_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return like_labels(Catalog(spark, data_dir).current)


def favorite_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return favorite_genre(c.current, c.movies)


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return user_profiles(c.current, c.movies)


def movie_personnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return movie_personnel(c.movies, c.links, c.crew, c.principals, c.people)


def tag_rollups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_rollups(Catalog(spark, data_dir).tags)


def favorite_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return favorite_people(c.current, c.movies, c.links, c.crew, c.principals, c.people)


def user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return user_features(c.current, c.movies)


def movie_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return movie_features(c.movies, c.links, c.title_ratings, c.title_basics, c.current, c.tags)
