"""Words and hashes of whole Arrow text columns, computed on their UTF-8 bytes.

The helpers run inside tasks.  They never build Python strings: word borders
come from a byte table, and every word gets a 64-bit hash of its bytes, so a
word costs a few nanoseconds and memory stays a small multiple of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that part words written as ``[^\x20\x09-\x0D]+``.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte that is neither a letter nor a digit: parts bare words, without punctuation.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[0x80:] = False
for _first, _last in ("09", "AZ", "az"):
    PUNCTUATION[ord(_first):ord(_last) + 1] = False

#: Code points, first and one past the last in turn, of scripts that write no spaces between words:
#: Thai to Burmese, Khmer, and Chinese and Japanese with their full-width forms.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA000, 0xF900, 0xFB00, 0xFF00, 0xFFF0, 0x20000, 0x40000])

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Keeps the first n bytes of eight, n from 0 to 8.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    offsets = text_bytes(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of several rows in order: borders in the bytes, hashes, and each row's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def _unspaced_edges(data: np.ndarray) -> np.ndarray:
    """Where the characters of ``UNSPACED`` scripts begin and end."""
    at = np.flatnonzero(data >= 0xE0)
    lead, *rest = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) for k in range(4))
    a, b, c = (byte & 0x3F for byte in rest)
    four = lead >= 0xF0
    code = np.where(four, (lead & 7) << 18 | a << 12 | b << 6 | c, (lead & 15) << 12 | a << 6 | b)
    held = np.searchsorted(UNSPACED, code, "right") % 2 == 1
    return np.concatenate([at[held], (at + 3 + four)[held]])


def words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = SPACE, characters: bool = False) -> Words:
    """Find and hash the lower-cased words (A-Z only) between ``parting`` bytes; rows part words too.

    With ``characters``, every character of a script without spaces is a word.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~parting[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = np.union1d(offsets, _unspaced_edges(data)) if characters else offsets
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    end = np.flatnonzero(last) + 1
    return Words(start, end, _hashes(LOWER[data], start, end - start), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash the bytes of every word, eight at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = mix(length.astype(np.uint64))
    left, read = np.arange(len(start)), 0
    while len(left):
        part = eights[start[left] + read] & FIRST_BYTES[np.minimum(length[left] - read, 8)]
        out[left] = mix(out[left] * np.uint64(0x9E3779B97F4A7C15) + part)
        read += 8
        left = left[length[left] > read]
    return out


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` words in a row and each row's range of them.

    A row with fewer words has its whole sequence as its one shingle, a row
    without words has none.
    """
    counts = np.diff(found.rows)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(made)])
    first = np.arange(rows[-1]) - np.repeat(rows[:-1], made) + np.repeat(found.rows[:-1], made)
    length = np.repeat(np.minimum(counts, n), made)
    value = np.zeros(len(first), np.uint64)
    for k in range(n):
        held = k < length
        word = found.hash[np.where(held, first + k, 0)] if len(found.hash) else value
        value = np.where(held, mix(value * np.uint64(0x9E3779B97F4A7C15) + word), value)
    return value, rows
