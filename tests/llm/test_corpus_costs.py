"""What the corpus operators compute and hold, apart from their results."""

from __future__ import annotations

import random
import tempfile
import tracemalloc
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from recflow.llm import benchmark_leaks, near_copies, repeated_passages


def _peak_mb(results: Iterator) -> float:
    tracemalloc.start()
    try:
        for _ in results:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def _texts(n: int) -> pa.Array:
    """Random words, made up for the test, 2 kB a text."""
    draw = random.Random(5)
    return pa.array([" ".join(f"w{draw.randrange(5000)}" for _ in range(350)) for _ in range(n)])


def test_memory_does_not_follow_the_batch(spark):
    """4 MB of texts in one batch are searched in pieces."""
    texts = _texts(2000)
    index = benchmark_leaks.ItemIndex([1], ["w1 w2 w3 w4 w5 w6"], ["w7 w8"])
    leaks, sets = _peak_mb(benchmark_leaks.leaks_of(index).func(iter([texts]))), _peak_mb(near_copies._sets(texts, 5))
    assert leaks < 20 and sets < 20


def test_anchors_are_found_once(spark, monkeypatch, tmp_path):
    """Counting surroundings and marking them read the same anchors."""
    found, folder = repeated_passages.anchors, str(tmp_path)

    def noted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            tempfile.mkstemp(dir=folder, suffix=f".{len(column)}")
            yield from found.func(iter([column]))

    monkeypatch.setattr(repeated_passages, "anchors", F.arrow_udf(found.returnType)(noted))
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(_texts(5).to_pylist() * 2)], "doc_id long, text string")
    assert {r.doc_id for r in repeated_passages.repeated_spans(docs).select("doc_id").distinct().collect()} == set(range(10))
    assert sum(int(p.suffix[1:]) for p in tmp_path.iterdir()) == 10
