"""Document quality from a byte-level convolutional network in numpy.

Every byte is a handful of channels (lower case, capital, digit, space, line
end, symbol, beyond ASCII, vowel).  Learned filters eight bytes wide pass over
the whole document in steps of four.  The document is covered by overlapping
chunks; each keeps the strongest response of every filter, and the chunks'
mean and maximum are combined into one probability of good quality.

* Every byte of every text counts, however long.  Null and empty texts are
  scored as a text of zeros.
* The network is fitted on at most about ``PER_CLASS`` labelled texts a class,
  each read whole.
* Without labels of both classes every text scores the share of good labels,
  or 1 when there are no labels at all, so nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.samples import labelled_texts, learning_rows
from recflow.llm.textbytes import slices, text_bytes

PER_CLASS = 2000
ACCEPTED = 0.7
STEP = 4
FILTERS = 24
CHUNK = 128
EPOCHS = 14
#: Bytes of text scored at once, a whole number of chunks.
PIECE = 512 * CHUNK * STEP
#: Chunks whose responses are held at once while fitting.
HELD = 2048

_codes = np.arange(256)
#: The channels of every byte value.
CHANNELS = np.stack([
    (_codes >= ord("a")) & (_codes <= ord("z")), (_codes >= ord("A")) & (_codes <= ord("Z")),
    (_codes >= ord("0")) & (_codes <= ord("9")), _codes == ord(" "), _codes == ord("\n"),
    np.isin(_codes, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"]),
    _codes >= 128, np.isin(_codes, list(b"aeiouAEIOU")),
], axis=1).astype(np.float32)
WIDTH = STEP * CHANNELS.shape[1]

Weights = dict[str, np.ndarray]


def _steps(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Channels of every four bytes of every text, each text padded with zeros by a step or more."""
    sizes = np.diff(offsets)
    steps = -(-sizes // STEP) + 1
    starts = np.concatenate([[0], np.cumsum(steps)])
    padded = np.zeros(starts[-1] * STEP, np.uint8)
    padded[np.arange(len(data)) + np.repeat(starts[:-1] * STEP - offsets[:-1], sizes)] = data
    return CHANNELS[padded].reshape(-1, WIDTH), starts


def _chunks(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First step of every chunk, and each text's range of chunks."""
    count = np.maximum(1, -(-(np.diff(starts) - 1) // CHUNK))
    rows = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(starts[:-1] - rows[:-1] * CHUNK, count) + np.arange(rows[-1]) * CHUNK, rows


def _respond(steps: np.ndarray, w: Weights) -> np.ndarray:
    """Filter responses at every step, reading it and the next one."""
    here = steps @ w["here"] + w["bias"]
    here[:-1] += steps[1:] @ w["next"]
    return np.maximum(here, 0)


def _pooled(peaks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    mean = np.add.reduceat(peaks, rows[:-1]) / np.diff(rows)[:, None]
    return np.hstack([mean, np.maximum.reduceat(peaks, rows[:-1])])


def _peaks(data: np.ndarray, offsets: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of every filter in every chunk, and each text's range of chunks."""
    steps, starts = _steps(data, offsets)
    first, rows = _chunks(starts)
    response = _respond(steps, w)
    response[starts[1:] - 1] = 0  # the padding step would read the next text
    return np.maximum.reduceat(response, first), rows


def score_texts(data: np.ndarray, offsets: np.ndarray, w: Weights) -> np.ndarray:
    """Probability of good quality of every text."""
    if len(offsets) == 2 and len(data) > PIECE:
        pooled = _pool_long(data, w)
    else:
        pooled = _pooled(*_peaks(data, offsets, w))
    return 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["shift"], -30, 30)))


def _pool_long(data: np.ndarray, w: Weights) -> np.ndarray:
    """The mean and maximum of a long text's chunks, piece by piece, so that memory does not grow with it."""
    total, top, count = np.zeros(FILTERS), np.zeros(FILTERS, np.float32), 0
    for start in range(0, len(data), PIECE):
        # A piece's last chunk reads the first step of the next piece.
        piece = data[start:start + PIECE + STEP]
        peaks = _peaks(piece, np.array([0, len(piece)]), w)[0][:PIECE // (CHUNK * STEP)]
        total, top, count = total + peaks.sum(axis=0), np.maximum(top, peaks.max(axis=0)), count + len(peaks)
    return np.hstack([total / count, top])[None]


def fit_network(texts: pa.Array, labels: np.ndarray, weight: np.ndarray, seed: int = 5) -> Weights:
    """Fit the filters and the output layer with Adam on the cross-entropy."""
    random = np.random.default_rng(seed)
    data, offsets = text_bytes(texts)
    chunks = np.maximum(1, -(-np.diff(offsets) // (CHUNK * STEP)))
    bounds = np.concatenate([[0], np.cumsum(chunks)])
    # Every text begins a chunk of its own; a chunk reads one step of the next one of the same text.
    padded = np.zeros((bounds[-1] + 1) * CHUNK * STEP, np.uint8)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        padded[bounds[i] * CHUNK * STEP:][:b - a] = data[a:b]
    padded = padded.reshape(-1, CHUNK * STEP)
    pieces = np.hstack([padded[:-1], padded[1:, :STEP]]).reshape(-1, CHUNK + 1, STEP)
    pieces[bounds[1:] - 1, -1] = 0
    w = {"here": random.normal(0, 0.3, (WIDTH, FILTERS)), "next": random.normal(0, 0.3, (WIDTH, FILTERS)),
         "bias": np.zeros(FILTERS), "out": random.normal(0, 0.1, 2 * FILTERS), "shift": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    moved, spread, turn = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            counts = bounds[batch + 1] - bounds[batch]
            rows = np.concatenate([[0], np.cumsum(counts)])
            chosen = np.repeat(bounds[batch] - rows[:-1], counts) + np.arange(rows[-1])
            parts = [slice(a, a + HELD) for a in range(0, len(chosen), HELD)]
            top, peaks = np.empty((len(chosen), FILTERS), np.int64), np.empty((len(chosen), FILTERS), np.float32)
            for part in parts:
                steps = CHANNELS[pieces[chosen[part]]].reshape(-1, CHUNK + 1, WIDTH)
                response = steps[:, :-1] @ w["here"] + steps[:, 1:] @ w["next"] + w["bias"]
                top[part] = response.argmax(axis=1)
                peaks[part] = np.maximum(np.take_along_axis(response, top[part, None], 1)[:, 0], 0)
            pooled = _pooled(peaks, rows)
            chance = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["shift"], -30, 30)))
            slope = ((chance - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = slope[:, None] * w["out"]
            text = np.repeat(np.arange(len(batch)), counts)
            strongest = (peaks == pooled[text, FILTERS:]) & (peaks > 0)
            ties = np.maximum(1, np.add.reduceat(strongest.astype(np.float32), rows[:-1]))
            peak = (back[text, :FILTERS] / counts[text, None] + back[text, FILTERS:] * strongest / ties[text]) * (peaks > 0)

            def slope_at(step: np.ndarray) -> np.ndarray:
                """The slope of a filter's weights, from the ``step`` that each chunk's peak reads."""
                return sum(np.einsum("cfw,cf->wf", CHANNELS[pieces[chosen[part, None], step[part]]].reshape(-1, FILTERS, WIDTH),
                                     peak[part]) for part in parts)

            slopes = {"here": slope_at(top), "next": slope_at(top + 1),
                      "bias": peak.sum(axis=0), "out": slope @ pooled + 1e-4 * w["out"], "shift": slope.sum(keepdims=True)}
            turn += 1
            for k, g in slopes.items():
                moved[k] = 0.9 * moved[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g * g
                w[k] -= (0.01 * moved[k] / (1 - 0.9**turn) / (np.sqrt(spread[k] / (1 - 0.999**turn)) + 1e-7)).astype(np.float32)
    return w


def _flat(shift: float) -> Weights:
    """A network that scores every text alike."""
    sizes = {"here": (WIDTH, FILTERS), "next": (WIDTH, FILTERS), "bias": FILTERS, "out": 2 * FILTERS}
    return {k: np.zeros(n, np.float32) for k, n in sizes.items()} | {"shift": np.array([shift], np.float32)}


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Weights:
    """Fit the network on a bounded sample of the ``docs`` that ``labels`` calls good or bad (``quality`` 1 or 0)."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}  # two rows
    if len(counts) < 2:
        share = next(iter(counts), 1)
        return _flat(60.0 * share - 30)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        labels = table.column("quality").to_numpy()
        taken = np.bincount(labels, minlength=2)
        share = np.array([counts[0], counts[1]]) / np.maximum(taken, 1)
        weight = share[labels] / share[labels].mean()
        w = fit_network(table.column("text").cast(pa.large_string()).combine_chunks(), labels, weight)
        return pa.table({"name": list(w), "values": [v.ravel().astype(float).tolist() for v in w.values()]})

    # One task fits the sample, whose size does not depend on the input.
    fitted = (labelled_texts(docs, known, "quality", {0: per_class, 1: per_class})
              .withColumn("_all", F.lit(0)).groupBy("_all")
              .applyInArrow(fit, "name string, values array<double>").collect())
    if not fitted:  # none of the labelled documents is there
        return _flat(30.0)
    w = {row["name"]: np.array(row["values"], np.float32) for row in fitted}
    return w | {k: w[k].reshape(WIDTH, FILTERS) for k in ("here", "next")}


def quality_of(weights: Weights) -> Callable[[str], Column]:
    """A column function: text to the probability of good quality."""

    @F.arrow_udf("double")
    def quality(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            scores = [score_texts(*text_bytes(column.slice(first, last - first)), weights)
                      for first, last in slices(column, PIECE)]
            yield pa.array(np.concatenate([np.empty(0), *scores]).astype(float))

    return quality


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a folder, learning from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    teaches = learning_rows("doc_id", 4, 2)
    quality = quality_of(learn_quality(docs, labels.where(teaches)))
    return (docs.select("doc_id", (~teaches).alias("held_out"), quality("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
