"""Word hashes and shingles of many texts at once, on Arrow's byte buffers.

A word's hash is a 64-bit polynomial over its UTF-8 bytes with A to Z
lower-cased; a shingle's hash combines the hashes of its words in order.  Two
different shingles share a hash with a probability of about 2**-64, so set sizes
and overlaps counted on hashes stand for those of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_P = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_P_INVERSE = pow(_P, -1, 1 << 64)

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters other than letters and digits part words.
NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_P))
_POWERS = {_P: powers(_P, CHUNK_BYTES), _P_INVERSE: powers(_P_INVERSE, CHUNK_BYTES)}


def cached_powers(base: int, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= CHUNK_BYTES else powers(base, n)


def prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``(sums[e] - sums[s]) * inverse[s]`` is the hash
    of values s to e, wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * cached_powers(_P, len(values)), out=sums[1:])
    return sums, cached_powers(_P_INVERSE, len(values) + 1)


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` are those of
    text i, ``sizes`` their lengths in bytes."""

    hashes: np.ndarray
    sizes: np.ndarray
    first: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and byte sizes of the runs of ``size`` words, and where each
        text's runs begin.  A text with fewer words is one run; one without
        words has none."""
        counts = np.diff(self.first)
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        start = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        left = np.repeat(np.minimum(counts, size), runs)
        hashes = left.astype(np.uint64)
        sizes = np.zeros(len(start), np.int64)
        for k in range(size):
            at = np.minimum(start + k, len(self.hashes) - 1)
            has = left > k
            hashes = np.where(has, hashes * np.uint64(_P) + self.hashes[at], hashes)
            sizes += np.where(has, self.sizes[at], 0)
        return mix(hashes), sizes, first


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string array in chunks of about CHUNK_BYTES: the first row's index, the
    bytes, and the offsets of the rows in them.  Null counts as empty text."""
    if pa.types.is_large_string(texts.type) or pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = BLANKS) -> Words:
    """The words of the texts that ``offsets`` cut out of ``data``."""
    if not len(data):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64))
    data = LOWER[data]
    inside = ~parting[data]
    fresh = np.empty(len(data), bool)
    fresh[0] = True
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    last = np.empty(len(data), bool)
    last[:-1] = fresh[1:] | ~inside[1:]
    last[-1] = True
    starts, ends = np.flatnonzero(fresh & inside), np.flatnonzero(last & inside) + 1
    sums, inverse = prefix_hashes(BYTE_VALUES[data])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, ends - starts, np.searchsorted(starts, offsets))
