"""Sums, inner products and other values of vectors over a table of links, without a vector per link.

A rating history links each user to many movies, and each link would carry a
whole vector through a plain join.  Here the links travel as bare ids: they are
packed into blocks, and the vectors, written once, are read past them as in
:mod:`recflow.operators.products`.  What moves is the links, the vectors and the
result.  All functions take long ids; an id without a vector adds nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recflow.operators.products import block_product, listed, pack
from recflow.session import materialize

# Vectors in one block, and links or targets that one task holds at most, roughly.
VECTOR_ROWS = 16_384
LINKS_PER_BLOCK = 2_000_000
TARGETS_PER_BLOCK = 65_536
# Longest list of partners in one row; longer ones are cut and their vector repeated.
LIST_ROWS = 100_000
# Links whose vectors are gathered at once.
LINKS_AT_ONCE = 16_384


def _blocks(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of (id, vector, list) as numbered blocks, written once where they lie."""
    element = rows.schema["vector"].dataType.elementType.simpleString()
    blocks = rows.mapInArrow(pack(VECTOR_ROWS),
                             f"ids array<long>, vectors array<{element}>, lists array<long>, list_sizes array<int>")
    numbered = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    return numbered.select([F.col(c).alias(prefix + c) for c in numbered.columns])


def _vector_blocks(vectors: DataFrame) -> DataFrame:
    """(id, vector) as the side that is read past the links."""
    rows = vectors.filter(F.col("id").isNotNull() & F.col("vector").isNotNull()) \
        .select("id", "vector", F.lit(None).cast("array<long>").alias("list"))
    return _blocks(rows, "i_").select("i_ids", "i_vectors")


def _array(batch: pa.RecordBatch, name: str, i: int) -> np.ndarray:
    return batch.column(name)[i].values.to_numpy(zero_copy_only=False)


def _met(ordered: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted ``ordered`` and in ``ids`` of every equal pair."""
    first = np.searchsorted(ordered, ids)
    n = np.searchsorted(ordered, ids, side="right") - first
    at = np.repeat(np.arange(len(ids)), n)
    return np.arange(len(at)) + np.repeat(first - (np.cumsum(n) - n), n), at


# --- sums ------------------------------------------------------------------

def packed_links(links: DataFrame) -> DataFrame:
    """(target, source, weight) in blocks of neighbouring targets, for :func:`linked_sums`.

    The links are dealt by ranges of both ids, so those of one target may lie
    in several blocks: no block grows with the number of a target's links.
    """
    links = materialize(links.select("target", "source", F.col("weight").cast("double").alias("weight"))
                        .filter(F.col("target").isNotNull() & F.col("source").isNotNull()))
    size = links.agg(F.count(F.lit(1)).alias("links"), F.approx_count_distinct("target").alias("targets")).first()
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(size.links / LINKS_PER_BLOCK), math.ceil(size.targets / TARGETS_PER_BLOCK),
                min(parallelism, size.links // LINKS_AT_ONCE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := list(batches)) else None
        if table is not None and table.num_rows:
            yield pa.RecordBatch.from_arrays([listed(c.combine_chunks()) for c in table.columns],
                                             ["targets", "sources", "weights"])

    blocks = links.repartitionByRange(parts, "target", "source") \
        .mapInArrow(run, "targets array<long>, sources array<long>, weights array<double>")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


class _Sums:
    """Weighted sums of the vectors met so far, one row per target of a block of links."""

    def __init__(self, targets: np.ndarray, sources: np.ndarray, weights: np.ndarray):
        order = np.argsort(sources, kind="stable")
        self.targets, row = np.unique(targets, return_inverse=True)
        self.sources, self.row, self.weights = sources[order], row[order], weights[order]
        self.total = None

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        vectors = vectors.reshape(len(ids), -1)
        if self.total is None:
            self.total = np.zeros((len(self.targets), vectors.shape[1]))
            self.links = np.zeros(len(self.targets), np.int64)
        link, at = _met(self.sources, ids)
        order = np.argsort(self.row[link], kind="stable")
        link, at = link[order], at[order]
        for i in range(0, len(link), LINKS_AT_ONCE):
            part = link[i:i + LINKS_AT_ONCE]
            row, start, n = np.unique(self.row[part], return_index=True, return_counts=True)
            weighted = vectors[at[i:i + LINKS_AT_ONCE]] * self.weights[part, None]
            self.total[row] += np.add.reduceat(weighted, start, axis=0)
            self.links[row] += n

    def rows(self) -> Iterator[pa.RecordBatch]:
        found = np.flatnonzero(self.links)
        for i in range(0, len(found), LINKS_AT_ONCE):
            row = found[i:i + LINKS_AT_ONCE]
            ends = pa.array(np.arange(len(row) + 1) * self.total.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.targets[row]), pa.ListArray.from_arrays(ends, pa.array(self.total[row].ravel())),
                 pa.array(self.links[row])], ["target", "total", "links"])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, _Sums] = {}
    for batch in batches:
        for i in range(batch.num_rows):
            number = batch.column("block")[i].as_py()
            if number not in held:
                held[number] = _Sums(*(_array(batch, c, i) for c in ("targets", "sources", "weights")))
            held[number].meet(_array(batch, "i_ids", i), _array(batch, "i_vectors", i))
    for sums in held.values():
        yield from sums.rows()


def linked_sums(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per target the weighted sum of its sources' vectors, as (target, total, links).

    ``links``: from :func:`packed_links`; ``vectors``: (id, vector).  ``links``
    counts those that had a vector; a target without any gets no row.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    right = _vector_blocks(vectors)
    right = right.coalesce(max(1, min(right.rdd.getNumPartitions(), 4)))
    parts = (block_product(links, right, links.rdd.getNumPartitions())
             .mapInArrow(_sum_blocks, "target long, total array<double>, links long"))
    return (parts.groupBy("target").agg(Summarizer.sum(array_to_vector("total")).alias("_t"),
                                        F.sum("links").alias("links"))
            .select("target", vector_to_array("_t").alias("total"), "links"))


# --- values of links ----------------------------------------------------------

def _dots(mine: pa.Array, a: np.ndarray, theirs: pa.Array, b: np.ndarray) -> list[pa.Array]:
    """Inner products of the vectors ``a`` of one block with the vectors ``b`` of another."""
    left, right = gathered(mine, a), gathered(theirs, b)
    return [pa.array(np.einsum("ij,ij->i", left, right))]


def gathered(vectors: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Some rows of a block's vectors, in double precision."""
    table = vectors.values.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return table[rows].astype(np.float64)


def _rows_of(batch: pa.RecordBatch, name: str, i: int, n: int) -> pa.Array:
    """A block's ``n`` vectors, one a row."""
    values = batch.column(name)[i].values
    return pa.FixedSizeListArray.from_arrays(values, len(values) // n)


def _value_blocks(value: Callable, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("u_block")[i].as_py() != number:
                    number = batch.column("u_block")[i].as_py()
                    left, partners = _array(batch, "u_ids", i), _array(batch, "u_lists", i)
                    mine = _rows_of(batch, "u_vectors", i, len(left))
                    order = np.argsort(partners, kind="stable")
                    row = np.repeat(np.arange(len(left)), _array(batch, "u_list_sizes", i))[order]
                    partners = partners[order]
                ids = _array(batch, "i_ids", i)
                theirs = _rows_of(batch, "i_vectors", i, len(ids))
                link, at = _met(partners, ids)
                for j in range(0, len(link), LINKS_AT_ONCE):
                    a, b = row[link[j:j + LINKS_AT_ONCE]], at[j:j + LINKS_AT_ONCE]
                    yield pa.RecordBatch.from_arrays([pa.array(left[a]), pa.array(ids[b]), *value(mine, a, theirs, b)],
                                                     ["left", "right", *names])
    return run


def linked_values(links: DataFrame, left: DataFrame, right: DataFrame, value: Callable, schema: str) -> DataFrame:
    """What ``value`` makes of both ends' vectors for every link, as (left, right) and the columns of ``schema``.

    ``links``: (left, right); ``left`` and ``right``: (id, vector), the vector
    an array of numbers or texts, equally long in all rows.  ``value`` gets a
    block of vectors and the rows wanted of it, for both ends in turn, and
    returns an Arrow array per column.  Links with an end that has no vector
    get no row.
    """
    everyone = Window.partitionBy("left")
    piece = F.pmod(F.xxhash64("right"), F.ceil(F.count(F.lit(1)).over(everyone) / F.lit(LIST_ROWS)))
    lists = (links.filter(F.col("left").isNotNull() & F.col("right").isNotNull())
             .select(F.col("left").alias("id"), "right", piece.alias("_piece"))
             .groupBy("id", "_piece").agg(F.collect_list("right").alias("list")))
    mine = left.filter(F.col("vector").isNotNull()).join(lists, "id")
    blocks = _blocks(mine.select("id", "vector", "list"), "u_")
    others = _vector_blocks(right)
    others = others.coalesce(max(1, min(others.rdd.getNumPartitions(), 4)))
    names = [column.split()[0] for column in schema.split(", ")]
    return (block_product(blocks, others, blocks.rdd.getNumPartitions())
            .mapInArrow(_value_blocks(value, names), f"left long, right long, {schema}"))


def linked_products(links: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """The inner product of both ends' vectors for every link, as (left, right, dot)."""
    return linked_values(links, left, right, _dots, "dot double")
