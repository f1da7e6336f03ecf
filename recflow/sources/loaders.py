"""Typed loaders: raw tables in, clean typed tables (and quarantines) out.

Film-database tables are restricted to titles some catalog movie links to,
with a left-semi join on the derived title key.  The set of linked keys is
one row per movie, so the semi join is a shuffle on ``tconst`` (or a
broadcast when AQE sees it is small) and never a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.functions import genre_list, parse_decimal_text, parse_whole_text, tconst_of

CAST_CATEGORIES = ("actor", "actress")


# --- rating history -------------------------------------------------------

def rating_reject_reason() -> F.Column:
    """Why a raw rating row is rejected, or null when it is valid."""
    r, ts = F.col("rating"), F.col("ts")
    return (F.when(r.isNull(), F.lit("null rating"))
            .when((r < 0.5) | (r > 5.0), F.lit("rating out of range"))
            .when(ts.isNull(), F.lit("null ts")))


def load_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rating history into valid typed rows and a quarantine with a reason.

    Valid rows keep duplicates, re-ratings and unknown movies; valid plus
    quarantined rows equal the input rows.
    """
    r, ts = F.col("rating"), F.col("ts")
    # Plain comparisons, so the scan receives them as pushed Parquet filters.
    ok = r.isNotNull() & (r >= 0.5) & (r <= 5.0) & ts.isNotNull()
    valid = raw.filter(ok).select("user_id", "movie_id", "rating", "ts")
    quarantine = (raw.select("user_id", "movie_id", "rating", "ts", rating_reject_reason().alias("reason"))
                  .filter(F.col("reason").isNotNull()))
    return valid, quarantine


# --- catalog -------------------------------------------------------------

def load_movies(raw: DataFrame) -> DataFrame:
    """Catalog with genres split into an ordered list; titles copied unchanged."""
    return raw.select("movie_id", "title", genre_list("genres").alias("genres"))


def load_links(raw: DataFrame) -> DataFrame:
    """Links with the derived film-database title key."""
    return raw.select("movie_id", "imdb_id", tconst_of("imdb_id").alias("tconst"))


def load_tags(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tags kept verbatim; rows with a null tag go to a quarantine."""
    cols = ["user_id", "movie_id", "tag", "ts"]
    valid = raw.filter(F.col("tag").isNotNull()).select(*cols)
    quarantine = raw.filter(F.col("tag").isNull()).select(*cols, F.lit("null tag").alias("reason"))
    return valid, quarantine


def linked_titles(links: DataFrame) -> DataFrame:
    """Distinct film-database keys of linked movies (``links`` already typed)."""
    return links.select("tconst").distinct()


def load_title_ratings(raw: DataFrame, links: DataFrame) -> DataFrame:
    """Ratings of linked titles; unparsable numbers become null."""
    return (raw.join(linked_titles(links), "tconst", "left_semi")
            .select("tconst",
                    parse_decimal_text("average_rating").alias("average_rating"),
                    parse_whole_text("num_votes").alias("num_votes")))


def load_title_basics(raw: DataFrame, links: DataFrame) -> DataFrame:
    """Adult flag, start year and runtime of linked titles, as whole numbers."""
    return (raw.join(linked_titles(links), "tconst", "left_semi")
            .select("tconst",
                    parse_whole_text("is_adult", "int").alias("is_adult"),
                    parse_whole_text("start_year", "int").alias("start_year"),
                    parse_whole_text("runtime_minutes", "int").alias("runtime_minutes")))


def load_crew(raw: DataFrame, links: DataFrame) -> DataFrame:
    """Directors of linked titles as an ordered list of person keys."""
    return (raw.join(linked_titles(links), "tconst", "left_semi")
            .filter(F.col("directors").isNotNull() & (F.col("directors") != F.lit("\\N")))
            .select("tconst", F.split("directors", ",").alias("directors")))


def load_principals(raw: DataFrame, links: DataFrame) -> DataFrame:
    """Billed actors and actresses of linked titles, billing order kept."""
    return (raw.join(linked_titles(links), "tconst", "left_semi")
            .filter(F.col("category").isin(*CAST_CATEGORIES))
            .select("tconst", "ordering", "nconst", "category"))


def load_people(raw: DataFrame, principals: DataFrame, crew: DataFrame) -> DataFrame:
    """Names of persons who are billed cast or directors of linked titles.

    ``principals`` and ``crew`` are the typed, linked-only tables.
    """
    used = (principals.select("nconst")
            .unionByName(crew.select(F.explode("directors").alias("nconst")))
            .distinct())
    return raw.join(used, "nconst", "left_semi").select("nconst", "primary_name")
