"""Typed views of one data folder, built lazily from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from recflow.operators.ratings import current_ratings
from recflow.sources import loaders
from recflow.sources.raw import Tables


class Catalog:
    """Typed tables of a data folder.  Every attribute is a lazy DataFrame.

    With ``reuse``, the current ratings (read by many branches of the larger
    jobs) are computed once and checkpointed on first use, so each branch
    reads them back instead of aggregating the rating history again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reuse: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.reuse = reuse
        self.raw = Tables(spark, data_dir)

    @cached_property
    def ratings(self) -> DataFrame:
        """Valid rating history rows (duplicates and re-ratings kept)."""
        return loaders.load_ratings(self.raw.ratings)[0]

    @cached_property
    def current(self) -> DataFrame:
        """One current rating per (user, movie)."""
        cur = current_ratings(self.ratings)
        if self.reuse:
            from recflow.session import materialize
            cur = materialize(cur)
        return cur

    @cached_property
    def movies(self) -> DataFrame:
        return loaders.load_movies(self.raw.movies)

    @cached_property
    def links(self) -> DataFrame:
        return loaders.load_links(self.raw.links)

    @cached_property
    def tags(self) -> DataFrame:
        return loaders.load_tags(self.raw.tags)[0]

    @cached_property
    def title_ratings(self) -> DataFrame:
        return loaders.load_title_ratings(self.raw.title_ratings, self.links)

    @cached_property
    def title_basics(self) -> DataFrame:
        return loaders.load_title_basics(self.raw.title_basics, self.links)

    @cached_property
    def crew(self) -> DataFrame:
        return loaders.load_crew(self.raw.crew, self.links)

    @cached_property
    def principals(self) -> DataFrame:
        return loaders.load_principals(self.raw.principals, self.links)

    @cached_property
    def people(self) -> DataFrame:
        return loaders.load_people(self.raw.people, self.principals, self.crew)
