"""Word and shingle hashes of whole texts, computed on their UTF-8 bytes with NumPy.

Arrow hands a batch of texts to Python as one byte buffer and its offsets.  The functions here
walk that buffer in pieces of bounded size, so no string object is made per word and memory
follows the piece (or the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; one longer text is worked on alone.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: Codes of the 256 bytes, and those in which A-Z count as a-z.
CASED_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
BYTE_CODES = CASED_CODES.copy()
BYTE_CODES[65:91] = BYTE_CODES[97:123]
#: Bytes that separate words: the space and the controls from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``PIECE_BYTES``; null is empty."""
    if texts.null_count:
        texts = texts.cast(pa.string() if pa.types.is_null(texts.type) else texts.type).fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        size = max(n, PIECE_BYTES + 1)
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        known[base] = np.multiply.accumulate(powers)
    return known[base][:n]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ``gaps`` bytes, and for each text the index of its first word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~gaps[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])  # a word ends with its text
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each word; by default alike for words that differ only in A-Z against a-z."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = np.full(n, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + words[k:k + n])
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, in ascending order."""
    for _, data, offsets in pieces(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = shingle_hashes(words, size)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(runs[a:b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size))
