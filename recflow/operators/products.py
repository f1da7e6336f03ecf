"""Every user against every item by dot product, without copying either side.

Both tables are packed into blocks of a few thousand vectors and written
once.  Each task then takes some user blocks and reads all item blocks past
them, so nothing is copied once per block of the other side: the disk holds
each vector once, and a task holds a user block and a few item blocks.

A block of scores is computed in single precision first.  A pair whose score
lies further below the user's ``k``-th best than rounding can explain is
dropped there; the others are scored again in double precision, so the result
is that of a full double-precision product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.session import materialize

# Vectors in one block, and item blocks that a task holds at a time.
BLOCK_ROWS = 8192
HELD_BLOCKS = 8
# Users scored at once against one item block, and pairs scored again at once.
TILE_ROWS = 256
PAIRS_AT_ONCE = 65_536


def listed(values: pa.Array) -> pa.Array:
    """One row that holds all ``values`` as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pack(block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that makes blocks of (ids, vectors, lists, list_sizes) from rows of (id, vector, list)."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        ids, vectors, lists = (c.combine_chunks() for c in rows.columns)
        sizes = pc.fill_null(pc.list_value_length(lists), 0).cast(pa.int32())
        return pa.RecordBatch.from_arrays(
            [listed(x) for x in (ids, vectors.flatten(), lists.flatten(), sizes)],
            ["ids", "vectors", "lists", "list_sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        n = 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            while n >= block_rows:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, block_rows))
                held = table.slice(block_rows).to_batches()
                n -= block_rows
        if n:
            yield block(pa.Table.from_batches(held))

    return run


def packed(df: DataFrame, key: str, vector: str, partitions: int, prefix: str,
           listed: str | None = None) -> DataFrame:
    """``df`` as numbered blocks of vectors in so many partitions, written once.

    ``listed`` names a column with a list of ids per row that travels along.
    """
    element = df.schema[vector].dataType.elementType.simpleString()
    lists = F.col(listed) if listed else F.lit(None)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                     lists.cast("array<long>").alias("list"))
    blocks = rows.repartition(partitions, "id").mapInArrow(
        pack(BLOCK_ROWS), f"ids array<long>, vectors array<{element}>, lists array<long>, list_sizes array<int>")
    numbered = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    return numbered.select([F.col(c).alias(prefix + c) for c in numbered.columns])


def block_product(left: DataFrame, right: DataFrame, tasks: int) -> DataFrame:
    """Every left block with every right block; one task sees all right blocks of its left ones."""
    return left.crossJoin(right.hint("shuffle_replicate_nl")).coalesce(tasks)


def partitions_for(n_rows: int, parallelism: int) -> int:
    """One block per partition, or smaller blocks where these would leave cores idle."""
    return max(1, math.ceil(n_rows / BLOCK_ROWS), min(2 * parallelism, math.ceil(n_rows / TILE_ROWS)))


def _places(hit: np.ndarray) -> np.ndarray:
    """Flat positions of the few true values, looked for eight at a time."""
    flat = hit.ravel()
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64))
    near = np.concatenate([(eights[:, None] * 8 + np.arange(8)).ravel(), np.arange(whole, len(flat))])
    return near[flat[near]]


class _Best:
    """The best items of one user block among the item blocks met so far."""

    def __init__(self, ids, vectors, seen, seen_sizes, k: int, digits: int | None):
        self.ids, self.k, self.digits = ids, k, digits
        self.exact = vectors.reshape(len(ids), -1).astype(np.float64)
        self.rough = self.exact.astype(np.float32)
        self.norm = np.sqrt((self.exact ** 2).sum(axis=1))
        self.seen, self.seen_row = seen, np.repeat(np.arange(len(ids)), seen_sizes)
        self.margin = 0.0 if digits is None else 10.0 ** -digits
        self.floor = np.full(len(ids), -np.inf)
        tiles = range(0, len(ids), TILE_ROWS)
        self.kept = {t: (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)) for t in tiles}
        self.new: dict[int, list] = {t: [] for t in tiles}

    def meet(self, items, vectors) -> None:
        """Score every user of the block with these items."""
        order = np.argsort(items, kind="stable")
        items = items[order]
        exact = vectors.reshape(len(items), -1)[order].astype(np.float64)
        rough = exact.astype(np.float32)
        # What single precision can be off by: one rounding per product and sum.
        longest = np.sqrt((exact ** 2).sum(axis=1).max())
        slack = (exact.shape[1] + 8) * 2.0 ** -24 * self.norm * longest
        seen_row, seen_at = self._seen_among(items)
        scores = np.empty((TILE_ROWS, len(items)), np.float32)
        for t in self.kept:
            users = self.rough[t:t + TILE_ROWS]
            s = np.matmul(users, rough.T, out=scores[:len(users)])
            a, b = np.searchsorted(seen_row, (t, t + len(s)))
            s[seen_row[a:b] - t, seen_at[a:b]] = -np.inf
            least = self.floor[t:t + len(s)] - slack[t:t + len(s)]
            short = np.flatnonzero(least == -np.inf)
            if len(short) and len(items) > self.k:
                kth = np.partition(s[short], -self.k, axis=1)[:, -self.k]
                least[short] = kth - 2 * slack[t + short] - self.margin
            bound = np.nextafter(least.astype(np.float32), np.float32(-np.inf))
            row, at = np.divmod(_places(s >= bound[:, None]), len(items))
            unseen = s[row, at] > -np.inf
            row, at = row[unseen], at[unseen]
            for i in range(0, len(row), PAIRS_AT_ONCE):
                r, c = row[i:i + PAIRS_AT_ONCE], at[i:i + PAIRS_AT_ONCE]
                self.new[t].append((r, np.einsum("ij,ij->i", self.exact[t + r], exact[c]), items[c]))
            if sum(len(x[0]) for x in self.new[t]) >= self.k * len(s):
                self._settle(t)

    def _seen_among(self, items) -> tuple[np.ndarray, np.ndarray]:
        """Row and item position of every seen item, in row order; an id may stand in several rows."""
        at, rows, places = np.searchsorted(items, self.seen), [], []
        left = np.arange(len(self.seen))
        while len(left):
            left = left[at[left] < len(items)]
            left = left[items[at[left]] == self.seen[left]]
            rows.append(self.seen_row[left])
            places.append(at[left])
            at[left] += 1
        row, place = np.concatenate([[], *rows]).astype(np.int64), np.concatenate([[], *places]).astype(np.int64)
        order = np.argsort(row, kind="stable")
        return row[order], place[order]

    def _settle(self, t: int) -> None:
        """Cut what a tile has collected to ``k`` items per user."""
        row, score, item = (np.concatenate(x) for x in zip(self.kept[t], *self.new[t]))
        key = score if self.digits is None else np.round(score, self.digits)
        order = np.lexsort((item, -key, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.k
        self.kept[t] = row[best], score[order][best], item[order][best]
        self.new[t] = []
        last = place == self.k - 1
        self.floor[t + row[last]] = score[order][last] - self.margin

    def rows(self) -> Iterator[pa.RecordBatch]:
        for t in self.kept:
            self._settle(t)
            row, score, item = self.kept[t]
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[t + row]), pa.array(item), pa.array(score)],
                                             ["user_id", "movie_id", "score"])


def _best_items(k: int, digits: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                def part(name: str) -> np.ndarray:
                    return batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                number = batch.column("u_block")[i].as_py()
                if number not in blocks:
                    blocks[number] = _Best(part("u_ids"), part("u_vectors"), part("u_lists"),
                                           part("u_list_sizes"), k, digits)
                blocks[number].meet(part("i_ids"), part("i_vectors"))
        for best in blocks.values():
            yield from best.rows()
    return run


def top_dot_products(users: DataFrame, items: DataFrame, seen: DataFrame | None, k: int,
                     digits: int | None = 6) -> DataFrame:
    """Each user's ``k`` best unseen items by dot product, as (user_id, movie_id, score).

    ``users``: (user_id, vector), ``items``: (movie_id, vector), ``seen``:
    (user_id, movie_id).  Items rank by the score rounded to ``digits``
    decimals, then by id.  A user may get more than ``k`` rows where their
    items were dealt to several tasks: the caller ranks what comes back.
    """
    users = materialize(users.select("user_id", "vector"))
    items = materialize(items.select("movie_id", "vector"))
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    tasks = partitions_for(users.count(), parallelism)
    if seen is not None:
        lists = seen.groupBy("user_id").agg(F.collect_list("movie_id").alias("_seen"))
        users = users.join(lists, "user_id", "left")
    left = packed(users, "user_id", "vector", tasks, "u_", None if seen is None else "_seen")
    right = packed(items, "movie_id", "vector", math.ceil(max(1, items.count()) / (BLOCK_ROWS * HELD_BLOCKS)), "i_")
    return (block_product(left, right.select("i_ids", "i_vectors"), tasks)
            .mapInArrow(_best_items(k, digits), "user_id long, movie_id long, score double"))
