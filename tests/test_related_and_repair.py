"""Related movies with long histories cut into parts, and links found for movies without one."""

from __future__ import annotations

import itertools

import pytest
from recflow.sources.link_repair import repair_links, with_repairs


def test_links_are_found_by_name_and_year_if_nothing_else_has_them(spark):
    # Made-up catalog: one clear match, two movies of one name, a name of two titles, a taken title, odd titles.
    movies = spark.createDataFrame(
        [(1, " Harbor,  The (1990) "), (2, "Twin (2000)"), (3, "twin (2000)"), (4, "Double (2001)"), (5, "Taken (2002)"),
         (6, "No Year"), (7, None), (8, "Linked (1990)")], "movie_id long, title string")
    links = spark.createDataFrame([(8, "5", "tt0000005")], "movie_id long, imdb_id string, tconst string")
    basics = spark.createDataFrame(
        [("tt0000001", "The Harbor", "1990"), ("tt0000002", "Twin", "2000"), ("tt0000003", "Double", "2001"),
         ("tt0000004", "double", "2001"), ("tt0000005", "Taken", "2002"), ("tt0000006", "No Year", "\\N")],
        "tconst string, primary_title string, start_year string")
    found = repair_links(movies, links, basics)
    assert {r["movie_id"]: (r["name"], r["year"], r["candidates"], r["tconst"]) for r in found.collect()} == {
        1: ("the harbor", 1990, 1, "tt0000001"), 2: ("twin", 2000, 1, None), 3: ("twin", 2000, 1, None),
        4: ("double", 2001, 2, None), 5: ("taken", 2002, 0, None), 6: ("no year", None, 0, None), 7: (None, None, 0, None)}
    table = with_repairs(links.drop("tconst"), found).collect()
    assert sorted(map(tuple, table)) == [(1, "0000001"), (8, "5")]
