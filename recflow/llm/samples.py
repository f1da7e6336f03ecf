"""Bounded, repeatable samples of labelled texts for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.running_totals import join_small


def learning_rows(doc_id: str, parts: int, held_out: int) -> Column:
    """Whether a document may teach: crc32 of its id as text, modulo ``parts``, is not ``held_out``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts != held_out, F.lit(False))


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label``, chosen by a hash of doc_id.

    All rows of a class are counted first, so a class with fewer rows is taken
    whole and the sample has the same size however large the input is.  Rows
    outside the sample are dropped where they are read, before anything moves.
    """
    counts = rows.groupBy(F.col(label).alias("_class")).agg(F.count("*").alias("_rows"))
    chance = F.col("_rows") * (F.xxhash64("doc_id", F.lit(7)).bitwiseAND((1 << 30) - 1) / float(1 << 30))
    joined = join_small(rows, counts, F.col(label) == F.col("_class"))
    return joined.where(chance < per_class).drop("_class", "_rows")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int]) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about so many documents of each class (0 or 1).

    The sample is drawn from the labels alone; only its texts are read and moved.
    Rows of ``labels`` that are repeated or contradict each other count each.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias(label))
    drawn = [sample_by_class(known.where(F.col(label) == value).withColumnRenamed("_id", "doc_id"), label, most)
             for value, most in per_class.items()]
    sample = reduce(DataFrame.unionByName, drawn).withColumnRenamed("doc_id", "_id")
    texts = docs.select("doc_id", "text")
    # The sample's size is bounded by per_class, so it can go to every task.
    return texts.join(F.broadcast(sample), F.expr("doc_id = _id")).drop("_id")
