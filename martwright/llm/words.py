"""Words, word hashes and shingles of whole Arrow text columns, as numpy arrays.

A column's texts are treated as one byte buffer, in chunks, so no Python code runs per word.
Two word rules exist: runs of anything but ASCII white space, and runs of ASCII letters, digits
and non-ASCII characters. Both are rules about UTF-8 bytes, as every byte of a non-ASCII
character is above 0x7F.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 256  # a text's number within its chunk must fit in 8 bits, see distinct_shingles

_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: For lower-cased text.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 4, so swapped bytes change a word's hash
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Chunk:
    """Some consecutive texts: their bytes, and where each text begins (one more entry than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte positions of a chunk's words, and the first word of each text (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_texts: int = CHUNK_TEXTS) -> Iterator[Chunk]:
    """The column's UTF-8 bytes in chunks of whole texts; a null is an empty text.

    A chunk passes ``max_bytes`` only by its last text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "left"))
        last = min(max(last, first + 1), first + max_texts, len(texts))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(chunk: Chunk, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes``; a run never crosses texts."""
    inside = word_bytes[chunk.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[chunk.offsets[chunk.offsets < len(inside)]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[chunk.offsets[chunk.offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, chunk.offsets))


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number, modulo 2**64.

    Built anew for each chunk: a kept table would travel with every function that Spark ships.
    """
    low = np.full(2048, base, np.uint64)
    high = np.full(n // len(low) + 1, pow(base, len(low), 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.multiply.outer(np.multiply.accumulate(high), np.multiply.accumulate(low)).ravel()[:n]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: equal words have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = int(ends.max())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data[:size]] * _powers(_BASE, size), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts])


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of ``width`` words; a text with fewer words has all of them as one."""
    n = len(hashes)
    counts = np.diff(bounds)
    text_of = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][text_of] - np.arange(n)  # words from here to the text's end
    sums = hashes * _PLACES[0]
    for step in range(1, width):
        if n > step:
            following = hashes[step:] * _PLACES[step]
            following[left[:-step] <= step] = 0
            sums[:-step] += following
    short = counts[text_of] < width
    begins = np.zeros(n, bool)
    begins[bounds[:-1][counts > 0]] = True
    sums[short] += (counts[text_of[short]].astype(np.uint64)) * _PLACES[SHINGLE_WORDS]
    keep = np.where(short, begins, left >= width)
    return text_of[keep], mix(sums[keep])


def distinct_shingles(chunk: Chunk, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, 56-bit hash) of each text's distinct shingles of lower-cased words, in order."""
    data = LOWER[chunk.data]
    words = split_words(chunk)
    text, shingles = shingle_hashes(hash_words(data, words.starts, words.ends), words.bounds, width)
    keys = np.sort((text.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys >> np.uint64(56)).astype(np.int64), keys & np.uint64((1 << 56) - 1)
