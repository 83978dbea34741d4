"""Words of whole texts as 64-bit hashes, computed over Arrow batches.

The operators that compare word sequences (near duplicates, benchmark
passages, hashed n-grams) need the words of every text but never the words'
characters.  Here a batch of texts is one byte buffer: word borders and word
hashes come from a few numpy passes over it, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BYTES_AT_ONCE = 1 << 20

#: ASCII white space separates words; everything else belongs to them.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a letter separates words.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def powers(base: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of consecutive texts.

    ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``i`` in order;
    ``starts`` and ``ends`` are their byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; 0 for shorter words."""
        ends = np.minimum(self.starts + size, self.ends)
        found = mix((self.sums[ends] - self.sums[self.starts]) * powers(_INVERSE, max(20, len(self.data).bit_length()))[self.starts])
        return np.where(self.ends - self.starts >= size, found + np.uint64(size), np.uint64(0))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes, kinds: np.ndarray | None = None, fold: bool = True
) -> Words:
    """Split the texts ``data[offsets[i]:offsets[i + 1]]`` (UTF-8 bytes) at
    ``separators`` and hash each word, with A-Z taken as a-z if ``fold``.

    ``kinds`` maps bytes to 0, 1 or 2; words are also split between a byte of
    kind 1 and one of kind 2.
    """
    n = len(data)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    w = inside[data]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = w
    after = np.zeros(n + 1, dtype=bool)
    after[1:n] = w[1:]
    if kinds is not None and n:
        k = kinds[data]
        apart = (k[1:] ^ k[:-1]) != 3
        before[1:n] &= apart
        after[1:n] &= apart
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(w > before[:n])
    ends = np.flatnonzero(w > after[1:]) + 1
    size = max(20, int(n).bit_length())
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * powers(_BASE, size)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, size)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets, sums)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; a
    null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), at


def words_in_pieces(texts: pa.Array, separators: bytes, **options) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(first, last, words)`` for runs of whole texts of about a
    megabyte together, so that memory follows the longest text and not the
    batch."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _BYTES_AT_ONCE, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        lo, hi = offsets[first], offsets[last]
        yield first, last, hash_words(data[lo:hi], offsets[first : last + 1] - lo, separators, **options)
        first = last


def shingle_sets(texts: pa.Array, separators: bytes, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``length`` words as sorted hashes.  A
    shorter text is one run; a text without words has none."""
    for _, _, w in words_in_pieces(texts, separators):
        runs = {}
        for size in range(1, length + 1):
            value = np.zeros(max(0, len(w.hashes) - size + 1), dtype=np.uint64)
            if size == length or (np.diff(w.bounds) == size).any():
                for k in range(size):
                    value = value * np.uint64(_BASE) + w.hashes[k : k + len(value)]
                runs[size] = mix(value + np.uint64(size))
        for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
            size = min(length, b - a)
            own = np.sort(runs[size][a : b - size + 1]) if size else w.hashes[:0]
            new = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
