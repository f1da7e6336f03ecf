"""Byte-pair ids equal those of the tokenizers library, and decoding gives the texts back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from recflow.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, among them words longer than any token, special tokens and runs of one letter."""
    draw = random.Random(3)
    drawn = ["".join(draw.choice("aeinrst hoTu's\n1中é<|endoftext|>") for _ in range(draw.randint(0, 300)))
             for _ in range(300)]
    long_words = ["".join(draw.choice(letters) for _ in range(3000)) for letters in ("abcdefghijklmnop", "a中é", "aab")]
    return [*drawn, *long_words, None, "", " \n ", "a" * 999, "<|endoftext|><|endoftext|> x", "\x00\x01", "😀 naïve", "same", "same"]


def test_ids_equal_the_library(path, texts, monkeypatch):
    library = Tokenizer.from_file(path)
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    vocabulary = byte_pairs.read_vocabulary(path)
    assert byte_pairs.Encoder(vocabulary).encode(texts) == expected
    monkeypatch.setattr(byte_pairs, "PART", 50)  # texts are cut, and words forgotten, all the time
    monkeypatch.setattr(byte_pairs, "WORDS", 20)
    assert byte_pairs.Encoder(vocabulary).encode(texts) == expected
    assert [byte_pairs.decode_ids(ids, vocabulary) for ids in expected] == [t or "" for t in texts]


def test_columns_round_trip(spark, path, texts):
    vocabulary = byte_pairs.read_vocabulary(path)
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    ids = rows.select("doc_id", "text", byte_pairs.encode_with(vocabulary)("text").alias("packed"))
    back = ids.select("text", byte_pairs.decode_with(vocabulary)("packed").alias("decoded")).collect()
    assert len(back) == len(texts)
    assert all(row["decoded"] == (row["text"] or "") for row in back)
    assert ids.limit(0).select(byte_pairs.decode_with(vocabulary)("packed")).collect() == []


def test_decoding_passes_over_unknown_ids_and_broken_bytes(path):
    vocabulary = byte_pairs.read_vocabulary(path)
    half = byte_pairs.Encoder(vocabulary).encode(["é"])[0]
    assert byte_pairs.decode_ids(np.array([4_000_000_000], "<u4").tobytes() + half, vocabulary) == "é"
    first = int(vocabulary.first[0xC3])
    assert byte_pairs.decode_ids(np.array([first], "<u4").tobytes(), vocabulary) == "�"
    assert byte_pairs.decode_ids(None, vocabulary) == ""
