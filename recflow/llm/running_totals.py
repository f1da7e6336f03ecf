"""Running totals over a globally ordered frame, without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.session import materialize


def running_totals(rows: DataFrame, order: Sequence[Column], amount: str) -> DataFrame:
    """Add ``before`` (the ``amount`` of all earlier rows), ``position`` (their number) and ``total``.

    The rows are cut into ranges of the order, so equal leading keys spread
    over as many ranges as they need.  Each range sums its own rows; the
    ranges' totals, one row per range, give every range its start.  Rows that
    tie in the whole order follow each other in any order.

    ``rows`` should be narrow: it is written once, so that all later steps see
    the same ranges even when a lost executor's work is redone.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    keyed = rows.withColumns(dict(zip(keys, order, strict=True)))
    ranged = materialize(keyed.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select(
        "*", F.sum(amount).over(within).alias("_sum"), F.row_number().over(within).alias("_number"))
    # One row per range: small at any size of the input.
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (ranged.groupBy("_range").agg(F.sum(amount).alias("_total"), F.count("*").alias("_rows"))
              .select("_range",
                      F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_start"),
                      F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_first"),
                      F.sum("_total").over(everywhere).alias("total")))
    return (summed.join(F.broadcast(starts), "_range")
            .withColumn("before", F.col("_start") + F.col("_sum") - F.col(amount))
            .withColumn("position", F.col("_first") + F.col("_number") - 1)
            .drop("_range", "_sum", "_number", "_start", "_first", *keys))


def join_small(rows: DataFrame, small: DataFrame, on: Column, most: int = 100_000) -> DataFrame:
    """Left-join a frame that is small as a rule without moving ``rows``.

    ``small`` is written and counted first.  Beyond ``most`` rows it is not
    broadcast, and Spark shuffles both sides, splitting skewed keys.
    """
    small = materialize(small)
    return rows.join(F.broadcast(small) if small.count() <= most else small, on, "left")
