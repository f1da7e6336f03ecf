"""Ingest jobs: typed tables written to the store, with quarantines.

Each ``load_*_job`` reads the raw table with its fixed schema, writes the
typed table (and, where rows can be rejected, a quarantine table with a
reason) under the store folder, replacing the previous version, and
returns the written table read back.  ``catalog_ingest_job`` runs all of
them as the nightly catalog load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recflow.plans.sqlparts import compose
from recflow.session import store_path
from recflow.sources import loaders
from recflow.sources.raw import Tables

# Reference SQL (DuckDB) of the typed tables.
LOAD_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL"""
LOAD_MOVIES_SQL = compose("SELECT movie_id, title, genres FROM mv", "mv")
LOAD_LINKS_SQL = compose("SELECT movie_id, imdb_id, tconst FROM lk", "lk")
LOAD_TAGS_SQL = compose("SELECT * FROM tg", "tg")
LOAD_TITLE_RATINGS_SQL = compose("SELECT * FROM tr", "tr")
LOAD_TITLE_BASICS_SQL = compose("SELECT * FROM tb", "tb")
LOAD_CREW_SQL = compose("SELECT * FROM cr", "cr")
LOAD_PRINCIPALS_SQL = compose("SELECT * FROM pr", "pr")
LOAD_PEOPLE_SQL = compose("SELECT * FROM ppl", "ppl")
CATALOG_INGEST_SQL = compose("""
SELECT * FROM (VALUES
  ('movies', (SELECT count(*) FROM mv), 0),
  ('links', (SELECT count(*) FROM lk), 0),
  ('tags', (SELECT count(*) FROM tg), (SELECT count(*) FROM tags) - (SELECT count(*) FROM tg)),
  ('title_ratings', (SELECT count(*) FROM tr), (SELECT count(*) FROM title_ratings) - (SELECT count(*) FROM tr)),
  ('title_basics', (SELECT count(*) FROM tb), (SELECT count(*) FROM title_basics) - (SELECT count(*) FROM tb)),
  ('crew', (SELECT count(*) FROM cr), (SELECT count(*) FROM crew) - (SELECT count(*) FROM cr)),
  ('principals', (SELECT count(*) FROM pr), (SELECT count(*) FROM principals) - (SELECT count(*) FROM pr)),
  ('people', (SELECT count(*) FROM ppl), (SELECT count(*) FROM people) - (SELECT count(*) FROM ppl))
) AS t(table_name, row_count, rejected_count)""", "mv", "lk", "tg", "tr", "tb", "cr", "pr", "ppl")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def typed_table_path(spark: SparkSession, name: str) -> str:
    return store_path(spark, "typed", name)


def quarantine_path(spark: SparkSession, name: str) -> str:
    return store_path(spark, "quarantine", name)


def load_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, bad = loaders.load_ratings(Tables(spark, data_dir).ratings)
    _write(bad, quarantine_path(spark, "ratings"))
    return _write(valid, typed_table_path(spark, "ratings"))


def load_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, bad = loaders.load_tags(Tables(spark, data_dir).tags)
    _write(bad, quarantine_path(spark, "tags"))
    return _write(valid, typed_table_path(spark, "tags"))


def _typed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = Tables(spark, data_dir)
    links = loaders.load_links(raw.links)
    crew = loaders.load_crew(raw.crew, links)
    principals = loaders.load_principals(raw.principals, links)
    return {
        "movies": loaders.load_movies(raw.movies),
        "links": links,
        "tags": loaders.load_tags(raw.tags)[0],
        "title_ratings": loaders.load_title_ratings(raw.title_ratings, links),
        "title_basics": loaders.load_title_basics(raw.title_basics, links),
        "crew": crew,
        "principals": principals,
        "people": loaders.load_people(raw.people, principals, crew),
    }


def _single(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _write(_typed(spark, data_dir)[name], typed_table_path(spark, name))
    job.__name__ = f"load_{name}_job"
    job.__doc__ = f"Write the typed ``{name}`` table and return it."
    return job


load_movies_job = _single("movies")
load_links_job = _single("links")
load_title_ratings_job = _single("title_ratings")
load_title_basics_job = _single("title_basics")
load_crew_job = _single("crew")
load_principals_job = _single("principals")
load_people_job = _single("people")

INGEST_ORDER = ("movies", "links", "tags", "title_ratings", "title_basics", "crew", "principals", "people")


def catalog_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight catalog tables, replacing earlier versions; one summary row per table.

    Linked-only tables are restricted by the links written in this run, so a
    rerun on the same input writes identical tables.  Rejected rows (null
    tags, unlinked titles, non-cast billing, unused persons) are counted,
    and null tags are kept in a quarantine table with their reason.
    """
    raw = Tables(spark, data_dir)
    typed = _typed(spark, data_dir)
    written: dict[str, DataFrame] = {}
    # Links first: every linked-only table reads the written version.
    written["movies"] = _write(typed["movies"], typed_table_path(spark, "movies"))
    written["links"] = _write(typed["links"], typed_table_path(spark, "links"))
    links = written["links"]
    tags, bad_tags = loaders.load_tags(raw.tags)
    _write(bad_tags, quarantine_path(spark, "tags"))
    written["tags"] = _write(tags, typed_table_path(spark, "tags"))
    written["title_ratings"] = _write(loaders.load_title_ratings(raw.title_ratings, links),
                                      typed_table_path(spark, "title_ratings"))
    written["title_basics"] = _write(loaders.load_title_basics(raw.title_basics, links),
                                     typed_table_path(spark, "title_basics"))
    written["crew"] = _write(loaders.load_crew(raw.crew, links), typed_table_path(spark, "crew"))
    written["principals"] = _write(loaders.load_principals(raw.principals, links),
                                   typed_table_path(spark, "principals"))
    written["people"] = _write(loaders.load_people(raw.people, written["principals"], written["crew"]),
                               typed_table_path(spark, "people"))
    rows = []
    for name in INGEST_ORDER:
        n_out = written[name].count()
        n_in = getattr(raw, name).count()
        rows.append((name, n_out, n_in - n_out))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("rejected_count", T.LongType())])
    return spark.createDataFrame(rows, schema)

