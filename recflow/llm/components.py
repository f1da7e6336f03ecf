"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (columns a and b).

    Each turn every node joins its smallest neighbour, and links between the
    joined nodes remain.  What remains at least halves, so chains of any
    length end after few turns.  Nothing is collected but a count.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    roots = None
    while roots is None or not links.isEmpty():
        both = links.unionAll(links.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("_from")).agg(F.min("b").alias("_to"))
                           .select("_from", F.least("_from", "_to").alias("_to")))
        if roots is None:
            roots = step.select(F.col("_from").alias("node"), F.col("_to").alias("root"))
        else:
            roots = materialize(roots.join(step, F.col("root") == F.col("_from"), "left")
                                .select("node", F.coalesce("_to", "root").alias("root")))
        joined = (links.join(step, F.col("a") == F.col("_from")).select(F.col("_to").alias("a"), "b")
                  .join(step, F.col("b") == F.col("_from")).select("a", F.col("_to").alias("b")))
        links = materialize(joined.where("a <> b").distinct())
    return roots
