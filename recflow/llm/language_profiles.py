"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  Three letters in a
row are bound into one vector by multiplying the first letter's vector rotated
twice, the second's rotated once and the third's.  A text is the sum of its
trigram vectors, a language the sum of its texts' vectors scaled to length 1,
and a text gets the language whose profile has the largest cosine with it.

* Whole texts count, lower-cased; runs of other characters count as one gap.
* Texts that are null or have no letter get ``und`` and score 0, and so do
  all texts when there is nothing to learn from.  Equal cosines go to the
  language that comes first by code point.
* Profiles are learned from at most about ``PER_LANGUAGE`` texts a language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.samples import learning_rows, sample_by_class
from recflow.llm.textbytes import slices

DIMENSIONS = 1024
PER_LANGUAGE = 500
UNKNOWN = "und"
#: Letters are told apart by this many symbols; those beyond Latin share the upper half by code point.
SYMBOLS = 128
_BLOCK = 4096
_ROWS = 512


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point: 0 for what is not a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    symbol = np.where(letters, 64 + np.arange(0x110000) % 64, 0)
    latin = [*range(ord("a"), ord("z") + 1), *(c for c in range(0xDF, 0x100) if letters[c])]
    symbol[latin] = np.arange(1, len(latin) + 1)
    return symbol.astype(np.int32)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter vectors for the third, second and first place of a trigram."""
    third = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return third, np.roll(third, 1, axis=1), np.roll(third, 2, axis=1)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector a text, scaled to length 1; zeros for texts without a letter."""
    lowered = [f" {(t or '').lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    symbol = _symbols()[points]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    kept = np.ones(len(symbol), bool)
    kept[1:] = (symbol[1:] != 0) | (symbol[:-1] != 0) | (row[1:] != row[:-1])
    symbol, row = symbol[kept], row[kept]
    trigram = (symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:]
    whole = (row[:-2] == row[2:]) & (symbol[1:-1] != 0)
    trigram, row = trigram[whole], row[:-2][whole]
    seen = np.flatnonzero(np.bincount(trigram, minlength=1))
    place = np.empty(SYMBOLS**3, np.int32)
    place[seen] = np.arange(len(seen))
    at = place[trigram]
    third, second, first = _letters()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(seen), _BLOCK):
        block = seen[start:start + _BLOCK]
        here = (at >= start) & (at < start + _BLOCK)
        counts = np.bincount(row[here].astype(np.int64) * len(block) + at[here] - start,
                             minlength=len(texts) * len(block)).reshape(len(texts), -1)
        bound = first[block // SYMBOLS**2] * second[block // SYMBOLS % SYMBOLS] * third[block % SYMBOLS]
        out += counts.astype(np.float32) @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def _vectors_of(column: pa.Array) -> Iterator[np.ndarray]:
    for first, last in slices(column):
        for at in range(first, last, _ROWS):
            yield text_vectors(column.slice(at, min(_ROWS, last - at)).to_pylist())


def learn_profiles(rows: DataFrame, per_language: int = PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A unit vector for every non-null ``lang`` of ``rows``, from a bounded sample of its texts."""
    known = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")

    def bundle(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        total = np.sum([v.sum(axis=0) for v in _vectors_of(texts)], axis=0, dtype=np.float64)
        return pa.table({"lang": table.column("lang").slice(0, 1), "profile": pa.array([total.tolist()])})

    found = (sample_by_class(known, "lang", per_language).select("lang", "text")
             .groupBy("lang").applyInArrow(bundle, "lang string, profile array<double>").collect())  # a row a language
    profiles = {row["lang"]: np.array(row["profile"], np.float32) for row in found}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if np.linalg.norm(v) > 0}


def language_of(profiles: dict[str, np.ndarray]) -> Callable[[str], Column]:
    """A column function: text to ``struct<lang, score>`` by the nearest profile."""
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32).T

    @F.arrow_udf("lang string, score double")
    def nearest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            best, score = [np.empty(0, np.int64)], [np.empty(0)]
            for vectors in _vectors_of(column):
                cosine = vectors @ matrix
                cosine[:, -1] = np.where(vectors.any(axis=1) & (len(names) > 1), -2, 2)
                best.append(cosine.argmax(axis=1))
                top = cosine.max(axis=1)
                score.append(np.where(top == 2, 0, np.clip(top, 0, 1)).astype(float))
            lang = pa.array(names).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([lang, pa.array(np.concatenate(score))], ["lang", "score"])

    return nearest


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document of a folder, learning from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    teaches = learning_rows("doc_id", 4, 2)
    nearest = language_of(learn_profiles(docs.where(teaches)))
    return (docs.select("doc_id", (~teaches).alias("held_out"), nearest("text").alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))
