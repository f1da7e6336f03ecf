"""Toxic spans and document toxicity from a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: a word
counts as toxic where its uses in toxic documents are far too many to be
chance.  Uses are counted by their neighbours, so copies of one text count
once.  On these labelled tokens a two-state chain (clean, toxic) is fitted by
gradient steps on its likelihood.  Forward and backward passes then give every
token of a document its probability of being toxic.  Runs of likely tokens are
the spans; the most likely token sets the document's score.

* Words are runs of letters and digits, A-Z lower-cased.  A document starts
  and ends clean.  Null, empty and wordless texts score 0 and have no span.
* Long documents run through the chain in segments that read ``CONTEXT``
  tokens before and after, which is where a two-state chain has forgotten
  its past; every token is scored.
* The chain is fitted on at most about ``TOXIC_SAMPLE`` toxic and
  ``CLEAN_SAMPLE`` clean documents.  Without toxic ones every score is near 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.samples import labelled_texts, learning_rows
from recflow.llm.textbytes import PUNCTUATION, Words, mix, slices, text_bytes, words

TOXIC_SAMPLE = 1500
CLEAN_SAMPLE = 4500
ACCEPTED = 0.7
#: Twice the log-likelihood ratio from which a word's surplus in toxic documents is not chance.
SURPLUS = 30.0
#: The least share of a toxic word's uses that lie in toxic documents.
PURE = 0.95
VOCABULARY = 20_000
SEGMENT = 256
CONTEXT = 16
STEPS = 60
_OUTSIDE = -20.0


@dataclass
class Chain:
    """Sorted word hashes, each word's leaning to toxic (the last one for all others), and transitions."""

    words: np.ndarray
    leaning: np.ndarray
    moves: np.ndarray


def _segments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of every segment with its context, which of them lie in its text, and its own part."""
    counts = -(-np.diff(rows) // SEGMENT)
    text = np.repeat(np.arange(len(counts)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT + rows[text]
    token = first[:, None] + np.arange(-CONTEXT, SEGMENT + CONTEXT)
    inside = (token >= rows[text][:, None]) & (token < rows[text + 1][:, None])
    own = inside.copy()
    own[:, :CONTEXT] = own[:, -CONTEXT:] = False
    return np.where(inside, token, 0), inside, own


def _passes(lean: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxic from the tokens up to each one, and from those after it."""
    stay, enter, leave, keep = np.exp(moves).ravel()
    past, future = np.empty_like(lean), np.empty_like(lean)
    past[:, 0], future[:, -1] = lean[:, 0] + _OUTSIDE, 0
    for t in range(1, lean.shape[1]):
        odds = np.exp(past[:, t - 1])
        past[:, t] = np.clip(lean[:, t] + np.log((enter + keep * odds) / (stay + leave * odds)), -30, 30)
    for t in range(lean.shape[1] - 2, -1, -1):
        odds = np.exp(np.clip(lean[:, t + 1] + future[:, t + 1], -30, 30))
        future[:, t] = np.log((leave + keep * odds) / (stay + enter * odds))
    return past, future


def _known(found: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted vocabulary, or its length for the others."""
    place = np.searchsorted(vocabulary, found.hash)
    held = np.append(vocabulary, 0)[place] == found.hash
    return np.where(held & (place < len(vocabulary)), place, len(vocabulary))


def marginals(found: Words, chain: Chain) -> np.ndarray:
    """Probability of every word of being toxic."""
    lean = chain.leaning[_known(found, chain.words)]
    out = np.zeros(len(lean))
    if len(lean):
        token, inside, own = _segments(found.rows)
        past, future = _passes(np.where(inside, lean[token], _OUTSIDE), chain.moves)
        out[token[own]] = 1 / (1 + np.exp(-np.clip(past + future, -30, 30)[own]))
    return out


def toxic_words(found: Words, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words that label a token as toxic, from documents labelled 0 or 1."""
    row = found.row_of()
    near = np.concatenate([[0], found.hash, [0]]).astype(np.uint64)
    use = mix(near[:-2] * np.uint64(3) + mix(near[2:]) + mix(found.hash ^ np.uint64(77)))
    _, first = np.unique(use, return_index=True)
    word, place = np.unique(found.hash[first], return_inverse=True)
    bad = np.bincount(place, toxic[row[first]], len(word))
    every = np.bincount(place, minlength=len(word)).astype(float)
    share = max(bad.sum() / max(1, every.sum()), 1e-9)

    def part(seen: np.ndarray, chance: float) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-12) / (every * chance + 1e-12))

    surplus = 2 * (part(bad, share) + part(every - bad, 1 - share))
    return word[(surplus >= SURPLUS) & (bad > PURE * every)]


def fit_chain(texts: pa.Array, toxic: np.ndarray) -> Chain:
    """Label the tokens and fit the chain to them."""
    found = words(*text_bytes(texts), PUNCTUATION)
    if not len(found.hash):
        return Chain(np.empty(0, np.uint64), np.array([_OUTSIDE]), np.zeros((2, 2)))
    label = np.isin(found.hash, toxic_words(found, toxic)) & (toxic[found.row_of()] == 1)
    vocabulary, counts = np.unique(found.hash, return_counts=True)
    wanted = np.isin(vocabulary, found.hash[label])
    common = np.argsort(~wanted * 1e12 - counts, kind="stable")[:VOCABULARY]
    vocabulary = np.sort(vocabulary[common])
    place, size = _known(found, vocabulary), len(vocabulary) + 1
    token, inside, own = _segments(found.rows)
    truth = np.where(inside, label[token], False)
    pairs = inside[:, 1:] & own[:, :-1]
    seen = np.bincount(place, minlength=size)
    leaning, moves = np.full(size, -4.0), np.zeros((2, 2))
    for step in range(STEPS):
        past, future = _passes(np.where(inside, leaning[place][token], _OUTSIDE), moves)
        chance = 1 / (1 + np.exp(-np.clip(past + future, -30, 30)))
        surprise = np.bincount(place[token[own]], (truth - chance)[own], size)
        # each word moves by its own curvature, so rare and frequent words learn alike
        leaning += np.clip(surprise / (0.05 * seen + 0.5) - 0.002 * leaning, -1, 1)
        after = np.clip(leaning[place][token[:, 1:]] + future[:, 1:], -30, 30)
        joint = np.stack([np.zeros_like(after) + moves[0, 0], after + moves[0, 1],
                          past[:, :-1] + moves[1, 0], past[:, :-1] + after + moves[1, 1]])
        joint = np.exp(joint - joint.max(axis=0))
        joint = (joint / joint.sum(axis=0))[:, pairs].sum(axis=1).reshape(2, 2)
        kind = truth[:, :-1][pairs] * 2 + truth[:, 1:][pairs]
        real = np.bincount(kind.astype(int), minlength=4).reshape(2, 2)
        moves += np.clip((real - joint) / (joint + real + 50), -0.3, 0.3) - 0.002 * moves
    return Chain(vocabulary, leaning, moves)


def learn_chain(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
                clean_sample: int = CLEAN_SAMPLE) -> Chain:
    """Fit the chain on a bounded sample of the ``docs`` that ``labels`` calls toxic or not (``toxic`` 1 or 0)."""
    sample = labelled_texts(docs, labels, "toxic", {1: toxic_sample, 0: clean_sample})

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        chain = fit_chain(table.column("text").combine_chunks(), table.column("toxic").to_numpy())
        return pa.table({"words": [chain.words.view(np.int64).tolist()], "leaning": [chain.leaning.tolist()],
                         "moves": [chain.moves.ravel().tolist()]})

    # One task fits the sample, whose size does not depend on the input.
    fitted = (sample.withColumn("_all", F.lit(0)).groupBy("_all")
              .applyInArrow(fit, "words array<long>, leaning array<double>, moves array<double>").collect())
    if not fitted:
        return Chain(np.empty(0, np.uint64), np.array([_OUTSIDE]), np.zeros((2, 2)))
    return Chain(np.array(fitted[0]["words"], np.int64).view(np.uint64), np.array(fitted[0]["leaning"]),
                 np.array(fitted[0]["moves"]).reshape(2, 2))


def _spans(data: np.ndarray, offsets: np.ndarray, found: Words, chance: np.ndarray) -> tuple[np.ndarray, list]:
    """Row, first and last word of every run of words that are rather toxic than not, with its offsets."""
    row, bad = found.row_of(), chance >= 0.5
    apart = np.ones(len(bad) + 1, bool)
    apart[1:-1] = row[1:] != row[:-1]
    begins = np.flatnonzero(bad & (apart[:-1] | ~np.append(False, bad[:-1])))
    ends = np.flatnonzero(bad & (apart[1:] | ~np.append(bad[1:], False)))

    def characters(first: int, last: int) -> int:
        return int(np.count_nonzero((data[first:last] & 0xC0) != 0x80))

    out = []
    for a, b in zip(begins, ends, strict=True):
        start = characters(offsets[row[a]], found.start[a])
        out.append({"start": start, "end": start + characters(found.start[a], found.end[b]),
                    "score": float(chance[a:b + 1].max())})
    return row[begins], out


def toxicity_of(chain: Chain) -> Callable[[str], Column]:
    """A column function: text to ``struct<score, spans>``; spans hold offsets in characters."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    @F.arrow_udf("score double, spans array<struct<start:int,end:int,score:double>>")
    def toxicity(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            scores, spans, counts = [np.empty(0)], [], [np.zeros(1, np.int64)]
            for first, last in slices(column):
                data, offsets = text_bytes(column.slice(first, last - first))
                found = words(data, offsets, PUNCTUATION)
                chance = marginals(found, chain)
                top = np.zeros(last - first)
                np.maximum.at(top, found.row_of(), chance)
                row, held = _spans(data, offsets, found, chance)
                scores.append(top)
                spans += held
                counts.append(np.bincount(row, minlength=last - first))
            bounds = pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(bounds, pa.array(spans, span))],
                ["score", "spans"])

    return toxicity


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a folder and name its toxic spans, learning from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    teaches = learning_rows("doc_id", 3, 1)
    toxicity = toxicity_of(learn_chain(docs, labels.where(teaches)))
    return (docs.select("doc_id", (~teaches).alias("held_out"), toxicity("text").alias("_found"))
            .select("doc_id", "held_out", F.col("_found.score").alias("score"),
                    (F.col("_found.score") >= ACCEPTED).cast("int").alias("predicted"),
                    F.col("_found.spans").alias("spans")))
