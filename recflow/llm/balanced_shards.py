"""Contiguous shards of equal byte size from global prefix sums.

Documents are put in the order of their texts' hashes, so equal texts lie
next to each other.  Each range of that order sums its bytes, the ranges'
totals give every document its global offset, and the offsets are cut at equal
targets.  Only ids, sizes and hashes are shuffled, never texts.

* A document belongs to the shard that holds its middle byte, so a shard is
  off its target by less than one document.
* Null texts count as empty; every document also costs ``ROW_BYTES``.
* Rows that are equal in id and text are separate documents.
* With fewer documents than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.running_totals import running_totals

SHARDS = 24
#: What a document costs besides its text: an 8-byte length in front of it.
ROW_BYTES = 8


def _placed(docs: DataFrame, shards: int) -> DataFrame:
    """Id, size, hashes, global position and shard of every document."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("_hash"))
    placed = running_totals(sized, [F.col("_hash"), F.col("doc_id")], "size")
    cut = F.expr(f"least({shards - 1}, (2 * before + size) * {shards} div (2 * total))")
    return placed.withColumn("shard", cut.cast("int"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (from 0 within the shard) of every document."""
    placed = _placed(docs, shards)
    firsts = placed.groupBy("shard").agg(F.min("position").alias("_first"))  # one row per shard
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("_first")).alias("slot")))


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents, all columns kept, with the ``shard`` that holds them (an older column is replaced).

    Texts stay where they are: shards are runs of one order, so the first key
    of each shard decides.  Rows equal in id and text share a shard.
    """
    key = F.struct(F.xxhash64("text"), F.col("doc_id"))
    starts = (_placed(docs, shards).groupBy("shard").agg(F.min(F.struct("_hash", "doc_id")).alias("key"))
              .orderBy("shard").collect())  # one row per shard
    kind = docs.schema["doc_id"].dataType
    shard = F.lit(starts[0]["shard"] if starts else 0)
    for row in starts[1:]:
        first = F.struct(F.lit(row["key"][0]), F.lit(row["key"][1]).cast(kind))
        shard = F.when(key >= first, row["shard"]).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all documents of a folder into 24 shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
