"""Remove repeated passages with a sparse suffix array and its common-prefix intervals.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another.  Everything is exact.

1. Anchors.  Of every ``LENGTH`` bytes the ``KEY`` bytes with the smallest hash
   are an anchor, so equal strings have an anchor at the same place, and about
   one byte in 76 is one.  Only anchors are suffixes of the array.
2. Anchors whose key occurs once are dropped.  Those whose whole surroundings
   occur again are settled: all around them is repeated.
3. The rest are sorted by key and what follows.  Neighbours' common prefixes
   give, in one scan with a stack, the tree of intervals: groups of suffixes
   with a common start, all occurrences at once.  In each interval the longest
   common text to the left is found for every member; where left and right
   reach ``LENGTH`` together, the member is an occurrence of a maximal repeat.
   Groups whose members all continue alike to the left need no such search.
4. A key with over ``GROUP`` different surroundings never meets in one task:
   its strings of ``LENGTH`` bytes are hashed and counted instead.

Null texts are empty.  Rows equal in id and text are separate documents, so
their long texts go; short texts stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.llm.textbytes import FIRST_BYTES, mix, slices, text_bytes
from recflow.session import materialize

LENGTH = 200
KEY = 48
#: Strings of LENGTH bytes that hold a key start at most so far before it.
REACH = LENGTH - KEY
GROUP = 5000
_ODD = [np.uint64(int(v) | 1) for v in np.random.default_rng(3).integers(0, 2**63, 64)]


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number; zeros follow the end."""
    padded = np.append(data, np.zeros(LENGTH + 8, np.uint8))
    return np.ndarray(len(data) + LENGTH, "<u8", padded, strides=(1,))


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:len(values) - width + reach], values[width - reach:])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of all anchors; strings do not cross the rows' ``offsets``."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    eights = _eights(data)
    key = np.zeros(len(data) - KEY + 1, np.uint64)
    for j in range(0, KEY, 8):
        key += eights[j:j + len(key)] * _ODD[j // 8]
    key = np.maximum(mix(key), np.uint64(1))
    least = _slide(key, REACH + 1, np.minimum)
    for end in offsets[1:-1]:
        least[max(0, end - LENGTH + 1):end] = 0  # strings that would cross into the next row
    room = np.zeros(REACH, np.uint64)
    chosen = _slide(np.concatenate([room, least, room]), REACH + 1, np.maximum)
    at = np.flatnonzero(chosen == key)
    return at, key[at]


def _around(data: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from REACH before to LENGTH after every position, within its row."""
    eights = _eights(np.append(np.zeros(REACH, np.uint8), data))
    out = mix((np.minimum(at - begin, REACH) * (LENGTH + 1) + np.minimum(end - at, LENGTH)).astype(np.uint64))
    for j in range(-REACH, LENGTH, 8):
        low, high = np.clip(begin - at - j, 0, 8), np.clip(end - at - j, 0, 8)
        out = mix(out * _ODD[0] + (eights[at + j + REACH] & FIRST_BYTES[high] & ~FIRST_BYTES[low]))
    return out


_ANCHOR = pa.struct([("key", pa.int64()), ("around", pa.int64()), ("at", pa.int32())])


@F.arrow_udf(T.ArrayType(T.StructType().add("key", "long").add("around", "long").add("at", "integer")))
def anchors(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's anchors: key, hash of the surroundings, and position."""
    for column in parts:
        fields, counts = [[np.empty(0, t) for t in (np.int64, np.int64, np.int32)]], [np.zeros(1, np.int64)]
        for first, last in slices(column):
            data, offsets = text_bytes(column.slice(first, last - first))
            at, key = find_anchors(data, offsets)
            row = np.searchsorted(offsets, at, "right") - 1
            begin, end = offsets[row], offsets[row + 1]
            fields.append([key.view(np.int64), _around(data, at, begin, end).view(np.int64),
                           (at - begin).astype(np.int32)])
            counts.append(np.bincount(row, minlength=last - first))
        flat = pa.StructArray.from_arrays([pa.array(np.concatenate(f)) for f in zip(*fields, strict=True)], fields=list(_ANCHOR))
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), flat)


@F.arrow_udf(T.ArrayType(T.StructType().add("before", "binary").add("after", "binary")))
def surroundings(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The bytes before (backwards) and after each of some positions of a text."""
    for texts, places in parts:
        out = []
        for text, at in zip(texts, places, strict=True):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            out.append([{"before": raw[max(0, p - REACH):p][::-1], "after": raw[p:p + LENGTH]} for p in at.as_py()])
        yield pa.array(out, pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))


@F.arrow_udf(T.ArrayType(T.StructType().add("string", "long").add("start", "integer")))
def strings_at(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Hashes and starts of the strings of LENGTH bytes that hold the key at one of some positions."""
    for texts, places in parts:
        out = []
        for text, at in zip(texts, places, strict=True):
            data = np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)
            starts = [np.arange(max(0, p - REACH), min(p, len(data) - LENGTH) + 1) for p in at.as_py()]
            start = np.unique(np.concatenate([np.empty(0, np.int64), *starts])).astype(np.int64)
            eights, value = _eights(data), np.zeros(len(start), np.uint64)
            for j in range(0, LENGTH, 8):
                value = mix(value * _ODD[1] + eights[start + j])
            out.append([{"string": v, "start": s} for v, s in zip(value.view(np.int64).tolist(), start.tolist(), strict=True)])
        yield pa.array(out, pa.list_(pa.struct([("string", pa.int64()), ("start", pa.int32())])))


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as rows of a table, and their lengths."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    length = np.diff(offsets)
    out = np.zeros((len(column), width), np.uint8)
    out[np.arange(width) < length[:, None]] = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return out, length


def _common(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Length of the common start of every row and the next."""
    differ = rows[1:] != rows[:-1]
    found = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(found, np.minimum(length[1:], length[:-1]))


def intervals(prefix: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """All (first, last, depth) of the common-prefix tree of sorted suffixes, inner ones first."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*prefix.tolist(), 0]):
        first = i
        while stack and stack[-1][1] > depth:
            first, inner = stack.pop()
            yield first, i, inner
        if depth and (not stack or stack[-1][1] < depth):
            stack.append((first, depth))


def repeats(before: np.ndarray, before_length: np.ndarray, prefix: np.ndarray) -> list[tuple[int, int, int]]:
    """(member, bytes to the left, bytes to the right) of every occurrence of a maximal repeat."""
    out = []
    for first, last, depth in intervals(prefix):
        left, length = before[first:last + 1], before_length[first:last + 1]
        order = np.arange(len(left))
        if last - first > 1 and (left != left[0]).any():  # only diverse groups need their left sides sorted
            order = np.lexsort(left.T[::-1])
            left, length = left[order], length[order]
        common = _common(left, length)
        reach = np.maximum(np.append(common, 0), np.append(0, common))
        out += [(first + int(order[i]), int(reach[i]), depth) for i in np.flatnonzero(reach + depth >= LENGTH)]
    return out


def _spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the members of every key; rows come sorted by key and by what follows."""
    def done(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        column = {c: table.column(c).combine_chunks() for c in table.column_names}
        key = column["key"].to_numpy()
        before, before_length = _matrix(column["before"], REACH)
        prefix = _common(*_matrix(column["after"], LENGTH))
        edges = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        found = [(a + m, left, right) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1
                 for m, left, right in repeats(before[a:b], before_length[a:b], prefix[a:b - 1])]
        row, left, right = np.array(found, np.int64).reshape(-1, 3).T
        at = column["at"].to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [column["doc_id"].take(pa.array(row)), column["mark"].take(pa.array(row)),
             pa.array((at - left).astype(np.int32)), pa.array((at + right).astype(np.int32))],
            names=["doc_id", "mark", "first", "last"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        key = held.column("key").to_numpy()
        whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on
        if whole:
            yield done(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and len(held):
        yield done(held)


@F.arrow_udf(T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
             .add("kept_sha256", "string").add("kept", "binary"))
def cut(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A text without its spans, as bytes, with its counts and hash."""
    for texts, places in parts:
        out = []
        for text, spans in zip(texts, places, strict=True):
            raw = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            runs: list[list[int]] = []
            for span in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(e for run in runs for e in run), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": len(runs),
                        "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
        yield pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                       ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, mark (hash of the text) and the first and last byte of repeated spans; they may overlap."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    # Both the counts and the join with them read the anchors from this one shuffle.
    found = (keyed.select("doc_id", "mark", F.inline(anchors("text"))).where("key is not null and around is not null")
             .repartition("key", "around"))
    place = F.struct("doc_id", "mark", "at")
    kinds = found.groupBy("key", "around").agg(F.count("*").alias("times"), F.min(place).alias("sample"))
    of_key = Window.partitionBy("key")
    known = kinds.select("*", F.count("*").over(of_key).alias("kinds"), F.min("times").over(of_key).alias("fewest"))
    marked = (found.join(known.where("times > 1 or kinds > 1"), ["key", "around"])
              # of repeated surroundings one copy is enough to compare others with
              .select("doc_id", "mark", "at", "key", (F.col("times") > 1).alias("settled"),
                      ((F.col("fewest") == 1) & place.eqNullSafe(F.col("sample"))).alias("open"),
                      (F.col("kinds") > GROUP).alias("hot")))
    marked = materialize(marked)
    settled = marked.where("settled").select(
        "doc_id", "mark", F.greatest(F.lit(0), F.col("at") - REACH).alias("first"), (F.col("at") + LENGTH).alias("last"))

    def asked(rows: DataFrame) -> DataFrame:
        """Texts that hold some of the open anchors, with these."""
        lists = rows.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("at", "key")).alias("spots"))
        same = keyed["doc_id"].eqNullSafe(lists["doc_id"]) & (keyed["mark"] == lists["mark"])
        return keyed.join(lists, same).select(keyed["doc_id"], keyed["mark"], "text", "spots")

    rows = asked(marked.where("open and not hot"))
    suffixes = (rows.select("doc_id", "mark", F.explode(F.arrays_zip("spots", surroundings("text", F.col("spots.at")).alias("s"))).alias("x"))
                .select("doc_id", "mark", "x.spots.at", "x.spots.key", "x.s.before", "x.s.after"))
    compared = (suffixes.repartition("key").sortWithinPartitions("key", "after")
                .mapInArrow(_spans_of, suffixes.select("doc_id", "mark", F.col("at").alias("first"), F.col("at").alias("last")).schema))
    hot = marked.where("open and hot")
    spans = settled.unionAll(compared)
    if not hot.isEmpty():
        strings = asked(hot).select("doc_id", "mark", F.inline(strings_at("text", F.col("spots.at"))))
        again = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
        spans = spans.unionAll(strings.join(again, "string").select(
            "doc_id", "mark", F.col("start").alias("first"), (F.col("start") + LENGTH).alias("last")))
    return spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id with n_bytes, n_removed, n_spans, kept_sha256 and the ``kept`` bytes of every document."""
    lists = (repeated_spans(docs).groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
    return keyed.join(lists, same, "left").select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of a folder without passages of 200 bytes that occur again."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
