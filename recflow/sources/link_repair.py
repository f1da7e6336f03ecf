"""Find the film-database title of catalog movies that have no link.

A movie without a link has no external ratings, cast or directors.  Its title
and year usually name exactly one film-database title that no other movie
links to; that title becomes its link.  A movie stays without one where
several titles or several movies share a name and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.functions import parse_whole_text
from recflow.plans.persist import publish
from recflow.plans.sqlparts import compose
from recflow.session import materialize
from recflow.sources.loaders import load_links
from recflow.sources.raw import Tables

REPAIRED_LINKS = "repaired_links"

#: A title's closing year in parentheses.
_YEAR = r"\(([0-9]{4})\)\s*$"


def plain_name(title: Column) -> Column:
    """A title in lower case with single spaces and its article in front: 'Harbor,  The' is 'the harbor'."""
    tidy = F.trim(F.regexp_replace(F.lower(title), r"\s+", " "))
    return F.regexp_replace(tidy, r"^(.*), (the|a|an)$", "$2 $1")


def repair_links(movies: DataFrame, links: DataFrame, title_basics: DataFrame) -> DataFrame:
    """name, year, number of candidates and the title found for every movie without a link.

    ``links`` has the title key ``tconst``.  Names are counted before they are
    joined, so a name that many titles share is one row on either side.
    """
    year = F.regexp_extract("title", _YEAR, 1).try_cast("int")
    lost = (movies.join(links, "movie_id", "left_anti")
            .select("movie_id", plain_name(F.regexp_replace("title", _YEAR, "")).alias("name"), year.alias("year")))
    named = lost.where("year is not null").groupBy("name", "year").agg(F.count("*").alias("_movies"))
    free = (title_basics.join(links, "tconst", "left_anti")
            .select("tconst", plain_name(F.col("primary_title")).alias("name"),
                    parse_whole_text("start_year", "int").alias("year"))
            .groupBy("name", "year").agg(F.count("*").alias("_titles"), F.min("tconst").alias("_tconst")))
    return (lost.join(named.join(free, ["name", "year"]), ["name", "year"], "left")
            .select("movie_id", "name", "year", F.coalesce("_titles", F.lit(0)).alias("candidates"),
                    F.when((F.col("_titles") == 1) & (F.col("_movies") == 1), F.col("_tconst")).alias("tconst")))


def with_repairs(raw_links: DataFrame, repaired: DataFrame) -> DataFrame:
    """The raw links, unchanged, and one more row for every title found."""
    found = repaired.where("tconst is not null").select("movie_id", F.substring("tconst", 3, 20).alias("imdb_id"))
    return raw_links.unionByName(found, allowMissingColumns=True)


def repair_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the completed links table of a folder and report on every movie that had no link."""
    raw = Tables(spark, data_dir)
    repaired = materialize(repair_links(raw.movies, load_links(raw.links), raw.title_basics))
    publish(spark, REPAIRED_LINKS, with_repairs(raw.links, repaired).write.parquet)
    return repaired


# --- reference SQL (DuckDB) ---------------------------------------------

def _name(title: str) -> str:
    return (rf"regexp_replace(trim(regexp_replace(lower({title}), '\s+', ' ', 'g')), "
            r"'^(.*), (the|a|an)$', '\2 \1')")


REPAIR_LINKS_SQL = compose("""
SELECT l.movie_id, l.name, l.year, CASE WHEN l.year IS NULL THEN 0 ELSE count(f.name) END AS candidates,
       CASE WHEN count(f.name) = 1 AND (SELECT count(*) FROM lost o WHERE o.name = l.name AND o.year = l.year) = 1
            THEN min(f.tconst) END AS tconst
FROM lost l LEFT JOIN free f ON f.name = l.name AND f.year = l.year
GROUP BY l.movie_id, l.name, l.year""", "lk", extra={
    "lost": rf"""
SELECT movie_id, {_name(r"regexp_replace(title, '\([0-9]{4}\)\s*$', '')")} AS name,
       TRY_CAST(regexp_extract(title, '\(([0-9]{{4}})\)\s*$', 1) AS INTEGER) AS year
FROM movies m WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.movie_id = m.movie_id)""",
    "free": rf"""
SELECT tconst, {_name("primary_title")} AS name,
       CASE WHEN regexp_full_match(trim(start_year), '[0-9]+') THEN TRY_CAST(trim(start_year) AS INTEGER) END AS year
FROM title_basics t WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.tconst = t.tconst)"""})
