"""Byte-pair encoding and decoding of whole text columns, merged in numpy.

A text is cut into words by the vocabulary's split rule.  The symbols of many
words lie in one flat array; a turn looks up every pair of neighbours in the
sorted pair keys by binary search and merges, in all words at once, the pairs
of lowest rank.  A word that was seen before is looked up instead.

* Ids are packed as little-endian unsigned 32-bit integers, the form in which
  token shards are stored: ``np.frombuffer(ids, "<u4")`` reads them.
* Null texts and null ids count as empty.  The vocabulary's special tokens are
  recognised inside texts, and decoding writes them out again.
* Decoding leaves out ids that the vocabulary lacks and replaces bytes that
  are no valid UTF-8.
* Long texts are cut between words, so memory does not grow with a text.  A
  word of any length is merged exactly: its symbols are cut into blocks no
  shorter than the longest token, and a block waits while a neighbour holds a
  pair of lower rank, which could reach into it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies part a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between two other characters always begins a word, so a text can be cut before it.
BETWEEN = regex.compile(r"(?<=\S) (?=\S)")
#: Characters of a text that are cut into words at once, and words that are looked up at once.
PART = 1 << 18
#: Words and ids that a task remembers before it starts afresh.
WORDS, HELD = 200_000, 4_000_000
_NEVER = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Merge rules by sorted pair key, the bytes of every token, and the special tokens."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    special: dict[str, int]

    @property
    def longest(self) -> int:
        """Bytes of the longest token."""
        return int(np.diff(self.starts).max())


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level vocabulary in the JSON format of the tokenizers library.

    Raises ``ValueError`` for files that ask for more than byte-level merging.
    """
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    model, split = held["model"], held["pre_tokenizer"] or {}
    plain = all(not t[k] for t in held["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized"))
    if (model["type"], split.get("type"), split.get("add_prefix_space"), held["normalizer"], plain) != (
            "BPE", "ByteLevel", False, None, True):
        raise ValueError(f"{path} is no plain byte-level vocabulary")
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    ids, letters = model["vocab"], _byte_letters()
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, place in ids.items():
        tokens[place] = token.encode() if token in special else bytes(letters[c] for c in token)
    for token, place in special.items():
        tokens[place] = token.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    keys = np.array([ids[a] * len(tokens) + ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    first = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        first[byte] = ids[letter]
    return Vocabulary(keys[order], order.astype(np.int32), np.array([ids[a + b] for a, b in pairs], np.int64)[order],
                      first, np.frombuffer(b"".join(tokens), np.uint8),
                      np.concatenate([[0], np.cumsum([len(t) for t in tokens])]), special)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def merge_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and each word's number of them."""
    symbols = v.first[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done_symbols, done_words = [], []
    while len(symbols):
        key = symbols[:-1] * (len(v.starts) - 1) + symbols[1:]
        place = np.minimum(np.searchsorted(v.keys, key), len(v.keys) - 1)
        rank = np.full(len(symbols), _NEVER, np.int32)
        rank[:-1] = np.where((v.keys[place] == key) & (word[1:] == word[:-1]), v.ranks[place], _NEVER)
        # Blocks of a word; words shorter than the longest token are one block.
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(np.append(begins, len(word)))
        counts = -(-sizes // v.longest)
        blocks = np.repeat(begins, counts) + _ranges(np.zeros(len(counts), np.int64), counts) * v.longest
        lowest = np.minimum.reduceat(rank, blocks)
        turn = lowest < _NEVER
        if len(blocks) > len(begins):
            turn &= _first_in_reach(lowest, word[blocks])
        chosen = rank == np.repeat(np.where(turn, lowest, -1), np.diff(np.append(blocks, len(word))))
        # Of overlapping pairs, as in a run of one letter, every other one merges.
        at = np.flatnonzero(chosen)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        symbols[at] = v.merged[place[at]]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        # Words without a pair to merge are complete.
        active = np.repeat(np.maximum.reduceat(lowest < _NEVER, np.cumsum(counts) - counts), sizes)
        done_symbols.append(symbols[~active])
        done_words.append(word[~active])
        symbols, word = symbols[kept & active], word[kept & active]
    word = np.concatenate([np.empty(0, np.int64), *done_words])
    ids = np.concatenate([np.empty(0, np.int64), *done_symbols])[np.argsort(word, kind="stable")]
    return ids.astype("<u4"), np.bincount(word, minlength=len(words))


def _first_in_reach(lowest: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether no neighbouring block of the same word holds a lower rank; blocks of equal rank go together."""
    changes = (np.diff(lowest, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0)
    start = np.flatnonzero(changes)
    rank, owner = lowest[start], word[start]
    higher = np.ones(len(start), bool)
    same = owner[1:] == owner[:-1]
    higher[1:] &= ~same | (rank[:-1] > rank[1:])
    higher[:-1] &= ~same | (rank[1:] > rank[:-1])
    return np.repeat(higher, np.diff(np.append(start, len(lowest))))


class _Known(dict):
    """Numbers words in the order in which they are first seen, and lists those that are new."""

    def __init__(self, words: list[str]):
        super().__init__({word: number for number, word in enumerate(words)})
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Encodes texts and remembers the words that it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        """Start with the special tokens, each a word of one id."""
        self.known = _Known(list(self.vocabulary.special))
        self.ids = np.array(list(self.vocabulary.special.values()), "<u4")
        self.starts, self.counts = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, part by part; a special token is one word."""
        begin = 0
        for match in self.special.finditer(text):
            yield from map(SPLIT.findall, _parts(text[begin:match.start()]))
            yield [match.group()]
            begin = match.end()
        yield from map(SPLIT.findall, _parts(text[begin:]))

    def _add(self, out: list[list[bytes]], parts: list[tuple[int, list[str]]]) -> None:
        """Append the packed ids of every part to those of its text."""
        if len(self.known) > WORDS or len(self.ids) > HELD:
            self._forget()
        size = [len(words) for _, words in parts]
        number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(w for _, w in parts)), np.int64, sum(size))
        if self.known.new:
            ids, counts = merge_words([w.encode() for w in self.known.new], self.vocabulary)
            self.known.new.clear()
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        counts = self.counts[number]
        packed = self.ids[_ranges(self.starts[number], counts)].tobytes()
        ends = 4 * np.append(0, np.cumsum(counts))[np.cumsum([0, *size])]
        for (text, _), first, last in zip(parts, ends[:-1], ends[1:], strict=True):
            out[text].append(packed[first:last])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The packed ids of every text."""
        out: list[list[bytes]] = []
        parts, held = [], 0
        for text in texts:
            out.append([])
            for words in self._words(text or ""):
                parts.append((len(out) - 1, words))
                held += len(words)
                if held > PART:
                    self._add(out, parts)
                    parts, held = [], 0
        self._add(out, parts)
        return [b"".join(ids) for ids in out]


def _parts(text: str) -> Iterator[str]:
    """Cut a long text between words."""
    begin = 0
    while len(text) - begin > PART and (cut := BETWEEN.search(text, begin + PART)):
        yield text[begin:cut.start()]
        begin = cut.start()
    if begin < len(text):
        yield text[begin:]


def decode_ids(ids: bytes | None, v: Vocabulary) -> str:
    """The text of packed ids."""
    token = np.frombuffer(ids or b"", "<u4").astype(np.int64)
    token = token[token < len(v.starts) - 1]
    data = v.data[_ranges(v.starts[token], v.starts[token + 1] - v.starts[token])]
    return data.tobytes().decode("utf-8", "replace")


def encode_with(vocabulary: Vocabulary) -> Callable[[str], Column]:
    """A column function: text to packed ids."""

    @F.arrow_udf("binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for column in parts:
            yield pa.array(encoder.encode(text.as_py() for text in column), pa.binary())

    return encode


def decode_with(vocabulary: Vocabulary) -> Callable[[str], Column]:
    """A column function: packed ids to text."""

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            yield pa.array((decode_ids(ids.as_py(), vocabulary) for ids in column), pa.string())

    return decode


def token_digests_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document of a folder, decode it again, and digest both.

    ``vocabulary`` is the vocabulary file; the default is ``byte_bpe_50k.json``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    held = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = docs.select("doc_id", encode_with(held)("text").alias("ids"))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode_with(held)("ids"), 256).alias("decoded_sha256"))
