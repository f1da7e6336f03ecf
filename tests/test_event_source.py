"""Streams over the rating queue follow its files: new ones are added, replaced ones start afresh."""

from __future__ import annotations

import os
import shutil

import pytest

from recflow.streaming import events, state


def _write(spark, path: str, first: int, count: int) -> None:
    """Made-up messages, one a user, as a single Parquet file."""
    rows = [(i, f'{{"user_id": {i}, "movie_id": 7, "rating": 4.0, "timestamp": "2025-01-01T00:00:00Z"}}')
            for i in range(first, first + count)]
    frame = spark.createDataFrame(rows, "seq long, body string").selectExpr("seq", "timestamp '2025-01-01' arrived", "body")
    frame.coalesce(1).write.mode("overwrite").parquet(f"{path}.parts")
    part = next(f for f in os.listdir(f"{path}.parts") if f.endswith(".parquet"))
    shutil.copy(f"{path}.parts/{part}", path)


def _seqs(frame) -> list[int]:
    return sorted(r["seq"] for r in frame.collect())


@pytest.mark.parametrize("folder", [False, True])
def test_replaced_and_added_files(spark, tmp_path, folder):
    table = tmp_path / "rating_events.parquet"
    if folder:
        table.mkdir()
    file = str(table / "part-0.parquet" if folder else table)
    _write(spark, str(tmp_path / "made"), 0, 3)
    shutil.copy(tmp_path / "made", file)
    shutil.copy(tmp_path / "made", tmp_path / "rating_events_backup.parquet")  # no part of the table
    data = str(tmp_path)
    for _ in range(2):  # a second run adds nothing
        assert _seqs(events.validate_events_job(spark, data)) == [0, 1, 2]
        assert state.trending_job(spark, data).first()["raters"] == 3
    if folder:
        _write(spark, str(tmp_path / "made"), 10, 2)
        shutil.copy(tmp_path / "made", table / "part-1.parquet")
        assert events.source_generation(spark, data) == 0
        assert _seqs(events.validate_events_job(spark, data)) == [0, 1, 2, 10, 11]
    _write(spark, str(tmp_path / "made"), 20, 4)
    shutil.copy(tmp_path / "made", file)
    expected = [10, 11, 20, 21, 22, 23] if folder else [20, 21, 22, 23]
    assert _seqs(events.validate_events_job(spark, data)) == expected
    assert state.trending_job(spark, data).first()["raters"] == len(expected)
    assert events.source_generation(spark, data) == 1
