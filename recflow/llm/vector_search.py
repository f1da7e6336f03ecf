"""Exact top-k inner-product search with tiled matrix products.

Vectors are cut into shards and queries into blocks, both of bounded size.
Every pair of a block and a shard is one tile: one matrix product, of which
each query keeps its k best.  The tiles' short lists are merged in a tree, so
no task sees more than ``FAN_IN`` lists of a query.

* Components become ``floor(256 * x)``; scores are exact integers, ties go to
  the smaller id.  A score must fit into 64 bits.
* Vectors that are null or empty, or hold a null or non-finite component, take
  no part, nor do rows without an id.  Of rows that share an id the smallest
  vector counts.  Vectors of different lengths do not meet.
* A query never finds its own row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.session import materialize

TOP = 5
QUERY_BLOCK = 2048
SHARD = 8192
FAN_IN = 16
_TILE_ROWS = 256
_EXACT = 2.0**53


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their integer vectors."""
    ids = table.column("vec_id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 top: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` best (query id, id, score) of every query; ``ids`` ascend."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    kind = np.float64 if largest < _EXACT else np.int64
    vectors = vectors.astype(kind).T
    lowest = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
    found = []
    for at in range(0, len(query_ids), _TILE_ROWS):
        own = query_ids[at:at + _TILE_ROWS]
        score = queries[at:at + _TILE_ROWS].astype(kind) @ vectors
        score[own[:, None] == ids[None, :]] = lowest
        k = min(top, len(ids))
        least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k]
        row, column = np.nonzero((score >= least[:, None]) & (score != lowest))
        value = score[row, column]
        order = np.lexsort((column, -value, row))
        row, column, value = row[order], column[order], value[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < top
        found.append((own[row[kept]], ids[column[kept]], value[kept].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    if not len(queries) or not len(vectors):
        none = pa.array([], pa.int64())
        return pa.table({"query_id": none, "vec_id": none, "score": none, "shard": pa.array([], pa.int32())})
    query_id, vec_id, score = best_of_tile(*_matrix(queries), *_matrix(vectors))
    shard = np.full(len(score), vectors.column("shard")[0].as_py(), np.int32)
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score, "shard": shard})


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``top`` best ``vectors`` of every row of ``queries``.

    Both frames have ``vec_id`` and ``embedding``.
    """
    def whole(rows: DataFrame) -> DataFrame:
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
                .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
                .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))

    vectors, queries = materialize(whole(vectors)), materialize(whole(queries))
    shards = max(1, math.ceil(vectors.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, into: int, other: str, times: int) -> DataFrame:
        return rows.select("*", F.size("vector").alias("width"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    tile = ["width", "shard", "block"]
    lists = (dealt(queries, "block", blocks, "shard", shards).groupBy(*tile)
             .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy(*tile))
             .applyInArrow(_search_tile, "query_id long, vec_id long, score long, shard int"))
    best = [F.col("score").desc(), F.col("vec_id")]
    while shards > FAN_IN:
        shards = math.ceil(shards / FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        merged = Window.partitionBy("query_id", "shard").orderBy(*best)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= top).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return lists.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best other vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
