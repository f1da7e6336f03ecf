"""A signed-off list of a data set: Merkle trees over its rows, with a proof for every row.

Each row is a leaf, the SHA-256 of its values.  The rows of a group form a
tree: eight neighbours become one node, until one is left.  The groups' roots
form one more tree, whose root stands for the whole data set.  A row's proof
lists the digests beside its own path, so anyone can check a copy of the row
against the root alone.

A node's place in its level, written with eight digits, names its ancestors.
Grouping the last digit away nests eight nodes into their parent, so after
``DIGITS`` turns one row holds a block of 4096 leaves and the tree over them.
Blocks are the leaves of the next turn.  On the way back, each block takes the
proof of its root and unfolds into its leaves with theirs.

* Rows ascend by id within a group, equal ids by their digest.  The null group
  comes first, others by their UTF-8 bytes.
* A null value counts as ``-``, any other as its length in bytes, ``:`` and
  the value, so no two different rows have the same leaf.
* A group of one row has that row's leaf as its root.  An empty table has no root.
* Repeated rows are leaves of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.llm.running_totals import join_small
from recflow.session import materialize

FANOUT = 8
#: Levels of the tree in one block.
DIGITS = 4
#: Blocks, with proofs of a few kB each, up to which their proofs are broadcast.
BROADCAST = 10_000


def digest(*parts: str | Column) -> Column:
    """SHA-256 (lowercase hex) of strings or arrays of strings, one after the other."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_of(*values: str | Column) -> Column:
    """The digest of a row's values."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))


def root_from(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to along a proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda below, step: digest(
        F.slice(step["others"], 1, step["place"]), below, F.slice(step["others"], step["place"] + 1, FANOUT)))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add every node's ``place`` in its ``tree``, from 0, and the tree's ``count`` of nodes.

    Nodes are numbered range by range, so a large tree spreads over tasks.
    """
    ranged = materialize(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    # One row for each range and tree in it.
    counts = (ranged.groupBy(F.col("range").alias("_range"), F.col("tree").alias("_tree")).agg(F.count("*").alias("held"))
              .select("_range", "_tree", F.sum("held").over(Window.partitionBy("_tree")).alias("count"),
                      (F.sum("held").over(Window.partitionBy("_tree").orderBy("_range")) - F.col("held")).alias("before")))
    within = Window.partitionBy("range", "tree").orderBy(*order)
    return (ranged.withColumn("place", F.row_number().over(within) - 1)
            .join(counts, F.expr("range = _range and tree = _tree"))
            .withColumn("place", F.col("place") + F.col("before")).drop("range", "_range", "_tree", "before"))


def _nested(nodes: DataFrame, digits: int) -> DataFrame:
    """Roll nodes up into one row a block: its ``place`` among the blocks and its ``node``, which nests all below."""
    names = [f"digit{i}" for i in range(1, digits)]
    level = nodes.select(
        "tree", "count", F.expr(f"place div {FANOUT**digits}").alias("block"),
        *(F.expr(f"place div {FANOUT**i} % {FANOUT}").alias(name) for i, name in enumerate(names, 1)),
        F.struct(F.expr(f"int(place % {FANOUT})").alias("place"), "digest", "about").alias("node"),
    ).repartition("tree", "block")  # serves every turn
    for i in range(digits):
        left = names[i:]
        level = level.groupBy("tree", "count", "block", *left).agg(F.sort_array(F.collect_list("node")).alias("below"))
        joined = F.when(F.col("count") > FANOUT**i, digest("below.digest")).otherwise(F.col("below")[0]["digest"])
        place = F.col(left[0]).cast("int") if left else F.lit(0)
        level = level.select("tree", "count", "block", *left,
                             F.struct(place.alias("place"), joined.alias("digest"), "below").alias("node"))
    return level.withColumnRenamed("block", "place")


def _unfolded(blocks: DataFrame, digits: int, kept: list[str]) -> DataFrame:
    """Every node at the bottom of the blocks with its ``digest``, ``about`` and ``proof``."""
    def with_proof(node: Column) -> Column:
        others = F.filter("node.below.digest", lambda _, at: at != node["place"])
        step = F.array(F.struct(node["place"].alias("place"), others.alias("others")))
        return F.struct(node.alias("node"), F.when(F.col("joined"), F.concat(step, "proof"))
                        .otherwise(F.col("proof")).alias("proof"))

    for i in reversed(range(digits)):
        blocks = (blocks.withColumn("joined", F.col("count") > FANOUT**i)
                  .select("count", *kept, F.inline(F.transform("node.below", with_proof))))
    return blocks.select(*kept, "node.digest", "node.about", "proof")


def _proved(nodes: DataFrame, digits: int, finish: Callable[[DataFrame], DataFrame], kept: list[str]) -> DataFrame:
    """Prove nodes (``tree``, ``place``, ``count``, ``digest``, ``about``).

    ``finish`` gives the root of every tree (``tree``, ``digest``) its proof and the columns ``kept``.
    """
    blocks = materialize(_nested(nodes, digits))
    heads = blocks.select("tree", "place", "count", "node.digest")
    if heads.where("place > 0").isEmpty():
        above = finish(heads).withColumn("place", F.lit(0))
    else:
        upper = heads.select("tree", "place", F.ceil(F.col("count") / FANOUT**digits).alias("count"), "digest",
                             F.struct("tree", "place").alias("about"))
        above = _proved(upper, digits, finish, kept).select("about.*", "proof", *kept)
    above = above.withColumnsRenamed({"tree": "_tree", "place": "_place"})
    joined = join_small(blocks, above, F.expr("tree = _tree and place = _place"), BROADCAST)
    return _unfolded(joined, digits, kept)


def prove_rows(rows: DataFrame, group: str, order: str, leaf: Column, *carried: str, digits: int = DIGITS) -> DataFrame:
    """Every row's ``leaf``, its group's ``subroot``, the ``root`` and its ``proof``, beside ``order`` and ``carried``.

    A proof has a step for every level from the leaf up: the ``place`` among
    the nodes that are joined there, and the digests of the ``others``.
    """
    nodes = rows.select(F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree"),
                        leaf.alias("digest"), F.struct(order, *carried).alias("about"))

    def join_groups(roots: DataFrame) -> DataFrame:
        groups = roots.select(F.lit("").alias("tree"), F.col("digest"), F.struct("tree").alias("about"))
        proved = _proved(_placed(groups, "about.tree"), digits, lambda root: root.select(
            "tree", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<place:int,others:array<string>>>)").alias("proof")),
            ["root"])
        return proved.select("about.tree", F.col("digest").alias("subroot"), "root", "proof")

    return (_proved(_placed(nodes, f"about.{order}", "digest"), digits, join_groups, ["subroot", "root"])
            .select("about.*", F.col("digest").alias("leaf"), "subroot", "root", "proof"))


def check_received(docs: DataFrame, received: str = "received", digits: int = DIGITS) -> DataFrame:
    """Prove documents and check a copy of each one's text, as ``received`` elsewhere, against the root.

    ``folded_root`` is the root that the received text leads to, ``verified``
    whether it is the data set's.  A null text equals a null copy only.
    """
    def leaf(text: str) -> Column:
        return leaf_of("doc_id", "source", "lang", "n_chars", text)

    copies = docs.select("doc_id", "lang", leaf("text").alias("leaf"), leaf(received).alias("copy"))
    return (prove_rows(copies, "lang", "doc_id", F.col("leaf"), "copy", digits=digits)
            .select("doc_id", "leaf", "subroot", "root",
                    digest(F.flatten(F.transform("proof", lambda step: step["others"]))).alias("proof_sha256"),
                    root_from("copy", "proof").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
