"""Mix sources to target sizes with Pareto order sampling.

Every source gets a target in words: a share of the whole mix by weight, at
most ``most`` times its own size, the excess going to the other sources by
weight.  A target of, say, 1.3 times a source's size takes every document
once (the certain whole copies) and samples the other 0.3 without
replacement: each document draws random odds, they are divided by the odds of
its inclusion probability, and the documents with the lowest quotients are
taken until the words are reached.

* Longer documents are likelier to be in the sampled part, in proportion to
  the logarithm of their length, as short fragments teach little when repeated.
* A source misses its target by half a document at most.
* The draws are hashes of id and text, so a rerun takes the same documents;
  equal rows share their fate.
* Null and blank texts have no words and are never in the sampled part.
  Documents without a source form a source of their own.
* Only word counts and draws are shuffled.  A source's words are summed in
  ranges, so one source may hold most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.llm.running_totals import join_small, running_totals
from recflow.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Sources are filled by weight at one common level.  In the order of
    ``most * source_size / weight`` the sources that the level tops come
    first; the level is what the others need to reach the total.
    """
    capped = sizes.withColumn("_cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * min(share, most)
    level = (total - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (capped.withColumn("_level", level)
            .withColumn("_open", F.col("_level") * F.col("weight") < F.col("_cap"))
            .withColumn("_level", F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(every))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_level", "_open"))


def _uniform() -> Column:
    """A document's random number between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)


def _draw(uniform: Column, size: Column) -> Column:
    """Random odds over inclusion odds: the lower, the earlier a document is taken."""
    chance = F.col("_plan.rate") * F.log1p(size)
    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return (uniform / (1 - uniform)) * ((1 - chance) / chance)


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most: float = MOST) -> DataFrame:
    """One row per source: its size and target, its whole copies, and the last draw that is taken.

    ``weights`` go to the sources by code point, null last, and repeat.
    """
    sized = materialize(docs.select("source", word_count().alias("size"), _uniform().alias("uniform")))
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.log1p("size")).alias("_pull"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    targets = source_targets(sources.withColumn("weight", weight), share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ahead = Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    plan = materialize(targets.select(
        "source", "source_size", "target", F.floor(ratio).cast("int").alias("whole"),
        # scales log(1 + size) to chances whose expected words are the sampled part
        F.when(F.col("_pull") > 0, (ratio - F.floor(ratio)) * F.col("source_size") / F.col("_pull"))
        .otherwise(0.0).alias("rate"),
        F.coalesce(F.sum("source_size").over(ahead), F.lit(0)).alias("start")))

    drawn = (join_small(sized.where("size > 0"), plan.select(F.struct("*").alias("_plan")),
                        F.col("source").eqNullSafe(F.col("_plan.source")))
             .select("source", "size", _draw(F.col("uniform"), F.col("size")).alias("draw")))
    ordered = running_totals(drawn, [F.col("source"), F.col("draw")], "size").alias("o")
    reached = join_small(ordered, plan.select(F.struct("*").alias("_plan")),
                         F.col("source").eqNullSafe(F.col("_plan.source")))
    open_words = F.col("_plan.target") - F.col("_plan.whole") * F.col("_plan.source_size")
    last = (reached.where(F.col("before") - F.col("_plan.start") + F.col("size") / 2 <= open_words)
            .groupBy(F.col("source").alias("_source")).agg(F.max("draw").alias("last")))
    return plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST) -> DataFrame:
    """The documents with ``_size`` (words), ``_plan`` (their source's row) and ``_copies`` (0 to ``most``)."""
    plan = mix_plan(docs, weights, share, most).select(F.struct("*").alias("_plan"))
    joined = join_small(docs, plan, docs["source"].eqNullSafe(F.col("_plan.source"))).withColumn("_size", word_count())
    extra = (F.col("_size") > 0) & (_draw(_uniform(), F.col("_size")) <= F.col("_plan.last"))
    return joined.withColumn("_copies", F.col("_plan.whole") + F.coalesce(extra, F.lit(False)).cast("int"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most: float = MOST) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    mixed = with_copies(docs, weights, share, most)
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of a folder a mix of 150% of all words takes."""
    mixed = with_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", F.col("_size").alias("size"), F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").cast("double").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))
