"""Find benchmark items inside training documents with BM25 and block-max WAND.

The test items form an inverted index: each word's postings carry its BM25
weight in the item, divided by the weight of the whole item, so a passage's
score is the share of the item that it holds.  Documents are read in
overlapping passages twice as long as the longest item, so an item always lies
in one of them.  Every passage is a query, answered with the bounds of
block-max WAND for a whole batch at once: items lie in blocks, the largest
weights of a passage's words in a block bound every score in it, and only
blocks that can reach the threshold are scored.  A retrieved item counts as leaked when the passage
holds at least ``OVERLAP`` of its five-word runs, question and answer together.

* Words are runs of letters and digits, A-Z lower-cased.  In scripts without
  spaces, such as Chinese, Japanese and Thai, every character is a word.
* Items of fewer than five words leak where all their words follow each other
  exactly.  Items without words, and null and empty documents, leak nothing.
* Repeated items and repeated documents each count.
* The index goes to every task.  A benchmark of over ``INDEX_BYTES`` of text
  is searched in parts, one pass over the documents each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.textbytes import PUNCTUATION, shingles, slices, text_bytes, words

RUN = 5
OVERLAP = 0.8
#: The share that must be there of the question and of the answer, each by itself.
PART_OVERLAP = 0.5
#: Share of an item's BM25 weight that a passage must hold to be verified.
RETRIEVED = 0.65
INDEX_BYTES = 16 << 20
BLOCK = 4
#: Bytes of text searched at once; word borders and hashes take many times as much memory.
PIECE = 512 << 10
SLACK = 0.05
_K1, _B = 1.2, 0.75


class ItemIndex:
    """Postings of the items' words with block maxima, and the items' word runs for the verification."""

    def __init__(self, ids: list, questions: list[str], answers: list[str]) -> None:
        whole = pa.array([f"{q}\n{a}" for q, a in zip(questions, answers, strict=True)], pa.string())
        found = words(*text_bytes(whole), PUNCTUATION, characters=True)
        asked = np.diff(words(*text_bytes(pa.array(questions, pa.string())), PUNCTUATION, characters=True).rows)
        sizes = np.diff(found.rows)
        self.ids, self.longest = ids, int(sizes.max(initial=RUN))
        runs, bounds = shingles(found, RUN)
        self.runs = [runs[a:b] if n >= RUN else runs[:0]
                     for a, b, n in zip(bounds[:-1], bounds[1:], sizes, strict=True)]
        # Shorter items by their number of words: sorted hashes of the whole sequences, and the items.
        self.short = {}
        for n in range(1, RUN):
            few = np.flatnonzero(sizes == n)
            if len(few):
                few = few[np.argsort(runs[bounds[few]], kind="stable")]
                self.short[n] = runs[bounds[few]], few
        self.asked = np.maximum(0, asked - RUN + 1)  # runs that lie in the question alone
        row = found.row_of()
        kept = sizes[row] >= RUN
        pair, times = np.unique(np.stack([found.hash[kept], row[kept].astype(np.uint64)]), axis=1, return_counts=True)
        self.words, first, held = np.unique(pair[0], return_index=True, return_counts=True)
        item = pair[1].astype(np.int64)
        rarity = np.log1p((len(ids) - held + 0.5) / (held + 0.5))
        length = _K1 * (1 - _B + _B * sizes[item] / max(1.0, sizes.mean() if len(sizes) else 1))
        weight = np.repeat(rarity, held) * times * (_K1 + 1) / (times + length)
        weight /= np.bincount(item, weight, max(1, len(ids)))[item]
        ends = np.append(first, len(item))
        self.first, self.item, self.weight = np.append(first, len(item)), item, weight
        # The largest weight of every word in every block of items.
        size = 1 + len(ids) // BLOCK
        key, begins = np.unique(np.repeat(np.arange(len(held)), held) * size + item // BLOCK, return_index=True)
        self.block, self.block_most = key % size, np.maximum.reduceat(weight, begins) if len(begins) else weight
        self.block_first = np.searchsorted(key, np.arange(len(held) + 1) * size)
        # Words so common that all of them together cannot matter do not open blocks.
        most = np.maximum.reduceat(weight, first) if len(first) else weight
        common = np.argsort(-held, kind="stable")
        self.opens = np.ones(len(held), bool)
        self.opens[common[np.cumsum(most[common]) <= SLACK]] = False

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the index, -1 for words that no item has."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, -1)

    def open_blocks(self, half: np.ndarray, term: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks whose maxima can reach the threshold.

        ``half`` and ``term`` are the distinct words of every half passage, in
        order; a passage is a half and, unless it is the ``last`` of its text, the next one.
        """
        opens = self.opens[term]
        half, term = half[opens], term[opens]
        count = self.block_first[term + 1] - self.block_first[term]
        at = np.arange(count.sum()) + np.repeat(self.block_first[term] - (np.cumsum(count) - count), count)
        size = 1 + len(self.ids) // BLOCK
        key, place = np.unique(np.repeat(half, count) * size + self.block[at], return_inverse=True)
        bound = np.append(np.bincount(place, self.block_most[at], len(key)), 0)
        before = key[key >= size] - size
        passage = np.unique(np.concatenate([key, before[~last[before // size]]]))

        def of(wanted: np.ndarray) -> np.ndarray:
            place = np.searchsorted(key, wanted)
            return bound[np.where(np.append(key, -1)[place] == wanted, place, len(key))]

        reach = of(passage) + np.where(last[passage // size], 0, of(passage + size))
        passage = passage[reach >= RETRIEVED - SLACK]
        return passage // size, passage % size

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """Every item of the open ``blocks`` whose score under the distinct ``terms`` reaches the threshold."""
        count = self.first[terms + 1] - self.first[terms]
        at = np.arange(count.sum()) + np.repeat(self.first[terms] - (np.cumsum(count) - count), count)
        at = at[np.isin(self.item[at] // BLOCK, blocks)]
        item, place = np.unique(self.item[at], return_inverse=True)
        score = np.bincount(place, self.weight[at], len(item))
        return [(int(i), float(v)) for i, v in zip(item, score, strict=True) if v >= RETRIEVED]


def leaks_in(column: pa.Array, index: ItemIndex) -> list[dict[int, tuple[float, float, float, float]]]:
    """For every text its leaked items: score, and overlap of all, of the question and of the answer."""
    found = words(*text_bytes(column), PUNCTUATION, characters=True)
    out: list[dict] = [{} for _ in range(len(column))]
    place, row = index.places(found.hash), found.row_of()
    # Half passages: each passage is one of them and the next of the same text.
    half = (np.arange(len(row)) - found.rows[row]) // index.longest
    counts = np.maximum(1, -(-np.diff(found.rows) // index.longest))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    half += firsts[row]
    known = np.unique(half[place >= 0] * len(index.words) + place[place >= 0])
    owner, term = known // max(1, len(index.words)), known % max(1, len(index.words))
    last = np.zeros(firsts[-1], bool)
    last[firsts[1:] - 1] = True
    edges = np.searchsorted(owner, np.arange(firsts[-1] + 2))
    runs, run_rows = shingles(found, RUN)
    passage, block = index.open_blocks(owner, term, last)
    for h in np.unique(passage):
        terms = np.unique(term[edges[h]:edges[h + 1 if last[h] else h + 2]])
        for item, score in index.retrieve(terms, block[passage == h]):
            t = int(np.searchsorted(firsts, h, "right")) - 1
            start = run_rows[t] + (h - firsts[t]) * index.longest
            window = runs[start:min(run_rows[t + 1], start + 2 * index.longest)]
            hit, asked = np.isin(index.runs[item], window), int(index.asked[item])
            question = float(hit[:asked].mean()) if asked else 1.0
            answer = float(hit[asked:].mean()) if asked < len(hit) else 1.0
            if (hit.mean() >= OVERLAP and min(question, answer) >= PART_OVERLAP
                    and hit.mean() > out[t].get(item, (0, 0))[1]):
                out[t][item] = (score, float(hit.mean()), question, answer)
    for n, (hashes, items) in index.short.items():
        runs, run_rows = shingles(found, n)
        begin, end = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        held = np.flatnonzero(begin < end)
        texts = np.searchsorted(run_rows, held, "right") - 1
        for t, a, b in np.unique(np.stack([texts, begin[held], end[held]], axis=1), axis=0).tolist():
            out[t].update((int(i), (1.0, 1.0, 1.0, 1.0)) for i in items[a:b])
    return out


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size over ``item_id``, ``question`` and ``answer``; one as a rule."""
    items = items.select("item_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")])
    total = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer") + 8)).first()[0] or 0
    parts = max(1, math.ceil(total / INDEX_BYTES))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect()
        rows.sort(key=lambda r: (str(r["item_id"]), r["question"], r["answer"]))
        yield ItemIndex(*[[r[c] for r in rows] for c in ("item_id", "question", "answer")])


def leaks_of(index: ItemIndex) -> Callable[[str], Column]:
    """A column function: text to an array of its leaked items with score and overlaps."""
    kind = pa.struct([("item_id", pa.int64()), *((c, pa.float64()) for c in (
        "score", "overlap", "question_overlap", "answer_overlap"))])

    @F.arrow_udf("array<struct<item_id:long,score:double,overlap:double,question_overlap:double,answer_overlap:double>>")
    def leaks(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [f.name for f in kind]
        for column in parts:
            found = [one for first, last in slices(column, PIECE)
                     for one in leaks_in(column.slice(first, last - first), index)]
            yield pa.array([[dict(zip(names, (index.ids[i], *v), strict=True)) for i, v in sorted(one.items())]
                            for one in found], pa.list_(kind))

    return leaks


def with_answers(items: DataFrame) -> DataFrame:
    """Split items that are one text: the last sentence is the answer, what comes before it the question."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    return items.select("item_id", F.when(F.col("text").rlike(parts), F.regexp_extract("text", parts, 1))
                        .otherwise(F.col("text")).alias("question"), F.regexp_extract("text", parts, 2).alias("answer"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, score and overlaps of every item that a document holds."""
    found = None
    for index in item_indexes(items):
        part = (docs.select("doc_id", leaks_of(index)("text").alias("_leaks"))
                .select("doc_id", F.inline("_leaks")))
        found = part if found is None else found.unionAll(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with their own columns."""
    for index in item_indexes(items):
        docs = docs.where(F.size(leaks_of(index)("text")) == 0)
    return docs


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document of a folder holds."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      with_answers(spark.read.parquet(f"{data_dir}/benchmark.parquet")))
