"""The event source reads files and folders alike; id numbering does not depend on row order."""

from __future__ import annotations

import datetime as dt
from recflow.streaming.events import ingest


def _events(spark, first: int, last: int):
    # Made-up messages.
    body = '{{"user_id": {0}, "movie_id": 1, "rating": 4.0, "timestamp": "2025-01-01T00:00:07+00:00"}}'
    rows = [(i, dt.datetime(2025, 1, 1), body.format(i)) for i in range(first, last)]
    return spark.createDataFrame(rows, "seq long, arrived timestamp, body string")


def test_a_folder_of_part_files_and_a_file_added_later(spark, tmp_path):
    table = str(tmp_path / "rating_events.parquet")
    _events(spark, 0, 20).repartition(3).write.parquet(table)
    for _ in range(2):  # a second run adds nothing
        assert sorted(r["seq"] for r in ingest(spark, str(tmp_path))[0].collect()) == list(range(20))
    _events(spark, 20, 25).coalesce(1).write.mode("append").parquet(table)
    assert sorted(r["seq"] for r in ingest(spark, str(tmp_path))[0].collect()) == list(range(25))


def test_one_event_file(spark, tmp_path):
    _events(spark, 0, 7).toPandas().to_parquet(
        tmp_path / "rating_events.parquet", coerce_timestamps="us", index=False)
    assert ingest(spark, str(tmp_path))[0].count() == 7
