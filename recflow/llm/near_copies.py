"""Near-copies by bottom-k sketches of one hash function, verified exactly.

A document is the set of its distinct word runs.  Its sketch holds the
``SKETCH`` smallest hashes of the set.  Inverted lists of these values bring
documents together that share some; the sketches' union estimates the
similarity and drops clearly different pairs; the others are compared on
their full sets.  Linked documents form components.

Large groups cost time in proportion to their size, not to its square:

* Documents with equal sets are one document from the start.
* Near-copies share most of their values.  A document whose sketch shares too
  few with all others is left out, and the rest post only their rarest ones,
  as many as must hold ``SHARED`` common ones.
* First every list compares its members with one leader only, the document
  with the most usual values, which is the original of a group of edited
  copies; then with another one.  After that just members of different
  components meet each other, so no link is lost.
* Documents that still meet in a list of more than ``LONG`` members, as those
  with a common passage do, post the rarest values of their full sets instead.
  Near-copies must share some of these, and a passage drops out of them.

Texts are lower-cased (A-Z) and parted at ASCII white space.  A text of fewer
words than a run is one run; null and blank texts are linked with nothing.
Rows without an id are left alone.  Rows sharing an id count as one document
if their sets are equal; otherwise each links on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.llm.components import components
from recflow.llm.textbytes import mix, shingles, slices, text_bytes, words
from recflow.session import kept_by_key, materialize

WORDS = 5
SIMILAR = 80
SKETCH = 48
#: Near-copies share at least so many posted values.
SHARED = 3
#: Standard deviations by which two sketches may share fewer values than their sets let expect.
DEVIATIONS = 6.0
#: The sketches' estimate may fall short of the true similarity by this much, six deviations at 80%.
DOUBT = 0.35
#: Lists of more members are replaced by lists of full sets' values; the links found are the same.
LONG = 50
#: 64-bit words of a set's parity: each hash flips one bit.
PARITY = 8
#: Bytes of text hashed at once; word borders and hashes take many times as much memory.
PIECE = 512 << 10


def _sets(column: pa.Array, run: int) -> Iterator[np.ndarray]:
    """Sorted distinct run hashes of every text."""
    for first, last in slices(column, PIECE):
        runs, rows = shingles(words(*text_bytes(column.slice(first, last - first))), run)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            yield np.unique(runs[a:b])


def _lists(found: list[np.ndarray]) -> pa.Array:
    """Arrays of numbers as one Arrow column of lists."""
    bounds = np.concatenate([[0], np.cumsum([len(one) for one in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.empty(0, np.int64), *found])))


def sketch_of(run: int) -> Callable[[str], Column]:
    """A column function: text to the size of its set, a fingerprint, its parity and its smallest hashes."""

    @F.arrow_udf("n long, mark long, parity array<long>, sketch array<long>")
    def sketch(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            sizes, marks, odd, kept = [], [], [], []
            for one in _sets(column, run):
                sizes.append(len(one))
                marks.append(int(mix(one ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)))
                flips = np.bincount((one % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY)
                odd.append(np.packbits(flips.astype(np.uint8) & 1).view(np.int64))
                kept.append(one[:SKETCH].view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.array([o.tolist() for o in odd], pa.list_(pa.int64())),
                 _lists(kept)], ["n", "mark", "parity", "sketch"])

    return sketch


def full_set_of(run: int) -> Callable[[str], Column]:
    """A column function: text to the hashes of its full set."""

    @F.arrow_udf("array<long>")
    def full(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            yield _lists([one.view(np.int64) for one in _sets(column, run)])

    return full


def similar_sets(run: int, similar: int) -> Callable[[str, str], Column]:
    """A column function of two texts: whether their full sets reach the similarity, in percent."""

    @F.arrow_udf("boolean")
    def linked(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in parts:
            out = []
            for a, b in zip(_sets(left, run), _sets(right, run), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= similar * (len(a) + len(b) - common) > 0)
            yield pa.array(out, pa.bool_())

    return linked


def _likely(similar: int) -> Column:
    """Whether parities and the union's sketch allow the similarity of ``_a`` and ``_b``."""
    union = F.slice(F.sort_array(F.array_union("_a.sketch", "_b.sketch")), 1, SKETCH)
    common = F.size(F.array_intersect(union, F.array_intersect("_a.sketch", "_b.sketch")))
    # Differing bits never outnumber differing members.
    bits = sum(F.bit_count(F.col("_a.parity")[i].bitwiseXOR(F.col("_b.parity")[i])) for i in range(PARITY))
    return ((bits * (100 + similar) <= (F.col("_a.n") + F.col("_b.n")) * (100 - similar))
            & (common >= (similar / 100 - DOUBT) * F.size(union)))


def _unsigned(values: str) -> Column:
    """Hashes in an order that Spark's signed comparison keeps."""
    return F.transform(values, lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))


def _post(values: DataFrame, common: Column) -> DataFrame:
    """Of every document's values the rarest, enough to hold ``SHARED`` of any ``common`` ones shared with another.

    ``values`` has one row for each value of a document.  Values of a single document are not posted, and documents that
    share fewer than ``common`` values with all others post none.  ``left``
    counts the shared values that are as usual as the posted one or more so.
    """
    often = values.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    document = Window.partitionBy("node", "mark")
    shared = values.join(often, "value").withColumns({
        "_shared": F.count("*").over(document), "usual": F.sum("times").over(document),
        "_rank": F.row_number().over(document.orderBy("times", "value"))})
    return materialize(shared.where((F.col("_shared") >= common) & (F.col("_rank") <= F.col("_shared") - common + SHARED))
                       .select("value", "times", "n", "usual", (F.col("_shared") - F.col("_rank") + 1).alias("left"),
                               F.struct("node", "mark").alias("r")))


def _rooted(posted: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Posted values with the component of their document."""
    if roots is None:
        return posted.withColumn("root", F.col("r"))
    return (posted.join(roots.withColumnRenamed("root", "_root"), F.col("r") == F.col("node"), "left")
            .select(*posted.columns, F.coalesce("_root", "r").alias("root")))


def _met(pairs: DataFrame, similar: int) -> DataFrame:
    """Pairs of different components that share ``SHARED`` posted values and may be similar by their sizes."""
    least, most = F.least("n", "_n"), F.greatest("n", "_n")
    return (pairs.where((F.col("root") != F.col("_root")) & (least * 100 >= most * similar))
            .groupBy(F.least("l", "r").alias("l"), F.greatest("l", "r").alias("r"))
            .agg(F.count("*").alias("_met")).where(F.col("_met") >= SHARED).select("l", "r"))


def _with_leaders(members: DataFrame, leader: Column) -> DataFrame:
    """Every member of a list beside the list's first one by ``leader``."""
    heads = (members.groupBy("value").agg(F.min(F.struct(leader, "r", "n", "root")).alias("h"))
             .select("value", F.col("h.r").alias("l"), F.col("h.n").alias("_n"), F.col("h.root").alias("_root")))
    return members.join(heads, "value")


def _across(members: DataFrame) -> DataFrame:
    """Members of a list beside those of other components.

    Members of the list's largest component only meet the others, so a group
    of copies is never paired with itself.
    """
    main = (members.groupBy("value", "root").count().groupBy("value")
            .agg(F.max_by("root", F.struct("count", "root")).alias("_main"), F.count("*").alias("_roots")).where("_roots > 1"))
    mixed = members.join(main.drop("_roots"), "value")
    others = (mixed.where(F.col("root") != F.col("_main"))
              .select("value", F.col("r").alias("l"), F.col("n").alias("_n"), F.col("left").alias("_left"),
                      F.col("root").alias("_root")))
    return mixed.join(others, "value").where((F.col("root") == F.col("_main")) | (F.col("l") < F.col("r")))


def _links(posted: DataFrame, texts: DataFrame, run: int, similar: int) -> DataFrame:
    """node and root of every linked document, found through the posted values."""
    linked = similar_sets(run, similar)

    def sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side, name in (("l", "_a"), ("r", "_b")):
            one = texts.select(F.col("node").alias("_node"), F.col("mark").alias("_mark"), F.struct(*columns).alias(name))
            same = (F.col(f"{side}.node") == F.col("_node")) & (F.col(f"{side}.mark") == F.col("_mark"))
            pairs = pairs.join(one, same).drop("_node", "_mark")
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        likely = sides(pairs, "n", "parity", "sketch").where(_likely(similar)).select("l", "r")
        return materialize(sides(likely, "text").where(linked("_a.text", "_b.text"))
                           .select(F.col("l").alias("a"), F.col("r").alias("b")))

    links = verified(_met(_with_leaders(_rooted(posted, None), -F.col("usual")), similar))
    roots = components(links)
    links = links.unionAll(verified(_met(_with_leaders(_rooted(posted, roots), F.xxhash64("r")), similar)))
    roots = components(links)

    members = materialize(_rooted(posted, roots))
    mixed = members.groupBy("value").agg(F.min("root").alias("_x"), F.max("root").alias("_y")).where("_x <> _y").select("value")
    crowded = (members.where(F.col("times") > LONG).join(mixed, "value", "left_semi")
               .select(F.col("r.node").alias("node"), F.col("r.mark").alias("mark")).distinct())
    full = (texts.join(crowded, ["node", "mark"], "left_semi")
            .select("node", "mark", full_set_of(run)("text").alias("values"))
            .select("node", "mark", F.size("values").alias("n"), F.explode("values").alias("value")))
    needed = F.ceil(F.col("n") * similar / 100)
    rare = _rooted(_post(full, needed), roots)
    # The rarest common values of two similar sets have nearly all the others behind them, in both sets.
    enough = (F.least("left", "_left") + SHARED - 1) * (100 + similar) >= similar * (F.col("n") + F.col("_n"))
    short = members.where(F.col("times") <= LONG)
    links = links.unionAll(verified(_met(_across(short), similar).unionAll(_met(_across(rare).where(enough), similar)).distinct()))
    return components(links)


def group_copies(docs: DataFrame, run: int = WORDS, similar: int = SIMILAR) -> DataFrame:
    """doc_id, n_shingles, mark and component_id of every row; the component is its smallest linked id."""
    found = docs.select("doc_id", sketch_of(run)("text").alias("s")).select(
        "doc_id", "s.n", "s.mark", "s.parity", _unsigned("s.sketch").alias("sketch"))
    usable = found.where(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    # One document for each distinct set: ``node`` is its smallest id.
    sets = materialize(usable.groupBy("n", "mark", F.col("sketch")[0].alias("least"))
                       .agg(F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch"),
                            F.any_value("parity").alias("parity")))

    # A small set is known in full, but a partner may be larger by 1 / share, and its sketch lacks what exceeds SKETCH.
    # Larger sets are samples of SKETCH values of the union.
    share = similar / 100
    full = F.ceil(F.least(F.col("n") * similar / 100, SKETCH + F.col("n") - F.col("n") * 100 / similar))
    doubt = DEVIATIONS * F.sqrt(SKETCH * share * (1 - share) * (1 - SKETCH * share / F.greatest("n", F.lit(SKETCH))))
    common = F.when(F.col("n") <= SKETCH, full).otherwise(F.floor(SKETCH * share - doubt))
    posted = _post(sets.select("node", "mark", "n", F.explode("sketch").alias("value")), common)

    wanted = posted.select("r.node", "r.mark").distinct()
    texts = docs.select("doc_id", "text").join(wanted.select("node").distinct(), F.col("doc_id") == F.col("node"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (texts.select("node", "text", sketch_of(run)("text").alias("s"))
             .select("node", "text", "s.n", "s.mark", "s.parity", _unsigned("s.sketch").alias("sketch"))
             .repartition(buckets, "node", "mark").dropDuplicates(["node", "mark"]))
    # Kept by key, so that the steps below move pairs and not all texts.
    with kept_by_key(texts, "node", "mark") as texts:
        roots = materialize(_links(posted, texts, run, similar))

    groups = (sets.select("n", "mark", "least", F.struct("node", "mark").alias("_set"))
              .join(roots, F.col("_set") == F.col("node"), "left")
              .select("n", "mark", "least", F.coalesce("root.node", "_set.node").alias("component_id")))
    keyed = found.select("doc_id", "n", "mark", F.get("sketch", F.lit(0)).alias("least"))
    return (keyed.join(groups, ["n", "mark", "least"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), "mark",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def without_copies(docs: DataFrame, run: int = WORDS, similar: int = SIMILAR) -> DataFrame:
    """One document of each group, the one with the smallest id, with its own columns.

    Documents without an id or without words all stay.  Rows that share an id
    stay or go together.
    """
    dropped = group_copies(docs, run, similar).where("doc_id <> component_id").select(F.col("doc_id").alias("_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document of a folder: four-word runs, 80% of them shared."""
    groups = group_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), run=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
