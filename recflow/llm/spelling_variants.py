"""Groups of words that differ by one letter, under the spelling that is used most.

Only frequent and long enough words take part.  Each is a vector of letter
counts.  One letter more, less or exchanged moves that vector by a squared
distance of two at most, so words near each other have near vectors and
lengths that differ by one at most.  Words lie in blocks by length; for two
blocks at a time, one matrix product gives all squared distances, and the few
pairs at most two apart are compared letter by letter.

* A word is a run of Latin letters (A-Z, a-z and U+00C0 to U+00FF); only A-Z
  are lower-cased.  Null texts have none.
* A word's form is its near word with the most uses (ties: the first by code
  point), if that has at least ``LEADS`` times its own uses.
* Its root is the last word when forms are followed; uses grow at every step,
  so forms cannot go round in a circle.
* Letters share ``BUCKETS`` counters.  That can only bring vectors nearer, so
  no pair is missed.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.session import materialize

LETTERS = 6
USES = 5
LEADS = 5
BUCKETS = 32
#: Letters fall into so many classes, by which tiles are told apart.
CLASSES = 4
#: Words of one length in a block, and those whose distances are held at once.
BLOCK = 32_768
TILE = 512


def letter_runs(text: str) -> Column:
    """The words of a text."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
                                F.lit("[a-zÀ-ÿ]+"), 0)


def _letters(words: list[str]) -> np.ndarray:
    """Code points, a row for each word, padded with zeros."""
    wide = np.array(words, str)
    return wide.view(np.uint32).reshape(len(words), -1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` become those of ``b``, as long or one longer, by one edit."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    rows = np.arange(len(a))
    at = np.argmax(a != b, axis=1)
    longer = (b != 0).sum(axis=1) > (a != 0).sum(axis=1)
    # Behind the first difference the rest must agree, one letter further on in the longer word.
    behind = np.arange(width - 1) >= at[:, None]
    exchanged = ((a[:, 1:] == b[:, 1:]) | ~behind).all(axis=1)
    added = ((a[:, :-1] == b[:, 1:]) | ~behind).all(axis=1)
    return np.where(longer, added, exchanged) & (a[rows, at] != b[rows, at])


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of ``left`` and ``right``, as long or one longer, that are one edit apart."""
    a, b = _letters(left), _letters(right)
    exact = np.float32 if b.shape[1] < 2048 else np.float64  # squares of the counts stay exact
    u, v = _counts(a, exact), _counts(b, exact)
    (p, p_low, p_high), (q, q_low, q_high) = _tiles(u), _tiles(v)
    a, b, u, v = a[p], b[q], u[p], v[q]
    # (u - v)^2 = u^2 + v^2 - 2uv in one product
    u = np.hstack([-2 * u, (u * u).sum(axis=1, keepdims=True), np.ones((len(u), 1), exact)])
    v = np.hstack([v, np.ones((len(v), 1), exact), (v * v).sum(axis=1, keepdims=True)]).T
    found = [(p[:0], q[:0])]
    for i, (low, high) in enumerate(zip(p_low, p_high, strict=True)):
        # An edit moves the counts of a letter class by one, and of two classes at most.
        gap = np.maximum(0, np.maximum(low - q_high, q_low - high))
        x, y = [p[:0]], [q[:0]]
        for j in np.flatnonzero((gap.max(axis=1) <= 1) & (gap.sum(axis=1) <= 2)) * TILE:
            near = u[i * TILE:(i + 1) * TILE] @ v[:, j:j + TILE] <= 2
            row, column = np.divmod(np.flatnonzero(near), near.shape[1])
            x.append(row + i * TILE)
            y.append(column + j)
        x, y = np.concatenate(x), np.concatenate(y)
        apart = _one_edit(a[x], b[y])
        found.append((p[x[apart]], q[y[apart]]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _tiles(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts words of like letters together, and the least and most letters of each class in a tile."""
    classes = counts.reshape(len(counts), -1, CLASSES).sum(axis=1)
    order = np.lexsort(classes.T)
    starts = np.arange(0, len(order), TILE)
    return order, np.minimum.reduceat(classes[order], starts), np.maximum.reduceat(classes[order], starts)


def _counts(letters: np.ndarray, kind: type) -> np.ndarray:
    """Letter counts of every row."""
    row, column = np.nonzero(letters)
    cell = row * BUCKETS + letters[row, column] % BUCKETS
    return np.bincount(cell, minlength=len(letters) * BUCKETS).reshape(-1, BUCKETS).astype(kind)


def _compare(table: pa.Table) -> pa.Table:
    """Compare the two blocks of a group: each word's number of near words and the most used of them."""
    first = table.column("first").to_numpy(zero_copy_only=False)
    word, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    sides = np.flatnonzero(first), np.flatnonzero(~first)
    same = not len(sides[1])
    right = sides[0] if same else sides[1]
    if not len(sides[0]) or not len(right):
        return _NEAR.empty_table()
    x, y = near_pairs(word[sides[0]].tolist(), word[right].tolist())
    x, y = sides[0][x], right[y]
    if not same:
        x, y = np.concatenate([x, y]), np.concatenate([y, x])
    # A word's most used near word comes first.
    order = np.lexsort((np.argsort(np.argsort(word))[y], -n[y], x))
    x, y = x[order], y[order]
    start = np.flatnonzero(np.diff(x, prepend=-1))
    return pa.table([word[x[start]], np.diff(np.append(start, len(x))), -n[y[start]], word[y[start]]], _NEAR)


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("rank", pa.int64()), ("near", pa.string())])


def _near_words(words: DataFrame) -> DataFrame:
    """The number of near words of each word that has any, and the ``best`` of them (minus its uses, itself)."""
    sized = words.withColumn("length", F.char_length("word"))
    # One row a length.
    blocks = sized.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    longer = blocks.select((F.col("length") - 1).alias("length"), F.col("blocks").alias("longer"))
    shorter = blocks.select((F.col("length") + 1).alias("length"), F.col("blocks").alias("shorter"))
    around = blocks.join(longer, "length", "left").join(shorter, "length", "left").na.fill(0)
    placed = (sized.join(around, "length")
              .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks"))))

    def pairs(partners: str, group: Column, first: Column) -> Column:
        """One group for every block of ``partners``."""
        every = F.sequence(F.lit(0).cast("long"), F.col(partners) - 1)
        return F.when(F.col(partners) > 0, F.transform(every, lambda other: F.struct(
            group(other).alias("pair"), first(other).alias("first")))).otherwise(F.array())

    here = F.col("block")
    groups = F.concat(
        pairs("blocks", lambda o: F.array(F.col("length"), F.least(here, o), F.col("length"), F.greatest(here, o)),
              lambda o: here <= o),
        pairs("longer", lambda o: F.array(F.col("length"), here, F.col("length") + 1, o), lambda o: F.lit(True)),
        pairs("shorter", lambda o: F.array(F.col("length") - 1, o, F.col("length"), here), lambda o: F.lit(False)))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select("word", "n", F.inline(groups)).repartition(tasks, "pair").groupBy("pair")
            .applyInArrow(_compare, "word string, n_near long, rank long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best")))


def _with_roots(words: DataFrame) -> DataFrame:
    """Follow the forms to the last, doubling the reach of every step."""
    steps = materialize(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = materialize(steps.join(ahead, "root", "left"))
        if further.where("_next is not null").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = further.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(uses: DataFrame) -> DataFrame:
    """Group the words of ``uses`` (one row with a ``word`` for every use).

    Returns ``word``, ``form`` (null without one), ``root``, ``n``, ``n_near``
    and ``form_n``, for every word of at least ``LETTERS`` letters and ``USES`` uses.
    """
    words = materialize(uses.where(F.char_length("word") >= LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= USES))
    near = words.join(_near_words(words), "word", "left")
    leads = -F.col("best.rank") >= LEADS * F.col("n")
    formed = materialize(near.select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n")))
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
