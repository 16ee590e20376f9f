"""Texts as numpy arrays: word borders and hashes for a whole Arrow batch at once.

Words are runs of anything but the ASCII white space characters (space and
0x09-0x0D), letters A-Z count as a-z. A span's hash is a polynomial over its
bytes modulo 2**64, read off one running sum per batch, so that the hash of
any word or character n-gram costs two array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15  # any odd number
INVERSE = pow(BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
LOWER[[9, 10, 11, 12, 13]] = 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)
AS_WRITTEN[[9, 10, 11, 12, 13]] = 32


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about `size` bytes; rows stay whole and in order."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    return _powers(base, 1 << max(20, int(n - 1).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Texts:
    """A slice of texts: bytes in lower case (or as written), each text with one blank before and after it.

    `first` and `last` are the positions of a text's bytes in `data` (last
    exclusive); `start`, `end` those of its words, `word_doc` the text of
    each word and `doc_words` the number of words per text. NULL is an
    empty text.
    """

    def __init__(self, column: pa.Array, letters: np.ndarray = LOWER):
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        n = len(column)
        lengths = np.diff(offsets)
        self.first = (offsets[:-1] - offsets[0]) + np.arange(n) + 1
        self.last = self.first + lengths
        self.data = np.full(len(raw) + n + 1, 32, dtype=np.uint8)
        keep = np.ones(len(self.data), dtype=bool)
        keep[self.first - 1] = False
        keep[-1] = False
        self.data[keep] = letters[raw]
        blank = self.data == 32
        border = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.start, self.end = border[::2], border[1::2]
        self.word_doc = np.searchsorted(self.first, self.start, side="right") - 1
        self.doc_words = np.bincount(self.word_doc, minlength=n)
        self._sum: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.first)

    def _sums(self) -> np.ndarray:
        if self._sum is None:
            self._sum = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data + np.uint64(1)) * powers(BASE, len(self.data)), out=self._sum[1:])
        return self._sum

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans [start, end); equal bytes hash alike anywhere."""
        sums = self._sums()
        return (sums[end] - sums[start]) * powers(INVERSE, len(self.data) + 1)[start]

    def grams(self, n: int) -> np.ndarray:
        """The hash of the `n` bytes from every position on, blanks included."""
        sums = self._sums()
        return (sums[n:] - sums[:-n]) * powers(INVERSE, len(sums) - n)

    def words(self) -> np.ndarray:
        """Hash of every word, in text order."""
        return mix(self.spans(self.start, self.end))

    def totals(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Sums of `values` over the index ranges [start, end), which may be empty."""
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return np.where(end > start, sums[np.maximum(end, start)] - sums[start], 0.0)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes dealt over 2**bits buckets."""
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)
