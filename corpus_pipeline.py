"""From raw documents to balanced shards of training text, stage by stage.

Low-quality documents go, one of each group of near-copies stays, documents
that hold benchmark items go, sources are mixed to their target weights, and
the mix is cut into shards.  Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recflow.llm.balanced_shards import with_shard
from recflow.llm.benchmark_leaks import with_answers, without_leaks
from recflow.llm.mixture import mix_documents
from recflow.llm.near_copies import without_copies
from recflow.llm.quality_network import learn_quality, quality_of
from recflow.session import run_path

#: Documents whose probability of good quality is lower are rejected.
REJECTED = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, fitted on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    quality = quality_of(learn_quality(docs, labels))
    return docs.where(quality("text") >= REJECTED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return without_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, with_answers(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document of the mix into one of 24 shards of near equal bytes."""
    return with_shard(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to the shared store and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = run_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
