"""Words of whole Arrow text columns, split and hashed with numpy.

Texts are handled as UTF-8 bytes.  Both word rules used here only exclude ASCII
characters, so every byte of a non-ASCII character belongs to a word and a table with one
entry per byte value decides everything.  A-Z hash like a-z unless told otherwise.

A word's hash is a polynomial over random 64-bit values of its bytes, taken from one
running sum over the slice, so the cost per byte does not depend on the word lengths.
Equal words always have equal hashes; different ones collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Numpy needs up to 50 times as much for a moment, and each of an executor's Python workers keeps it.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 50_000

_BYTES = np.arange(256)
_LETTER_OR_DIGIT = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: Words of ASCII letters and digits and any non-ASCII characters.
ALPHANUMERIC = _LETTER_OR_DIGIT
#: Words between ASCII white space (blank, tab to carriage return).
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_EXACT_VALUES = np.random.default_rng(20_240_601).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_VALUES = _EXACT_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_power_cache: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later slices of usual size."""
    kept = _power_cache.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1 << 20), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 16 * SLICE_BYTES:
            _power_cache[base] = kept
    return kept[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """(first row, row after the last, texts) slices of at most ``most_bytes``, or one
    longer text.  NULL texts become empty ones."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(ends, ends[lo] + most_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + SLICE_ROWS, len(texts))
        yield lo, hi, texts[lo:hi]
        lo = hi


class Words:
    """The words of one slice.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i are those
    numbered ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = True):
        self._values = _VALUES if fold_case else _EXACT_VALUES
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
        self.text_ends = bounds - bounds[0]
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = word_bytes[self.data]
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        start[self.text_ends[:-1]] |= inside[self.text_ends[:-1]]
        last = self.text_ends[1:][self.text_ends[1:] > 0] - 1
        end[last] |= inside[last]
        self.starts = np.flatnonzero(start)
        self.ends = np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.text_ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self._values[self.data] * _powers(_BASE, len(self.data)), out=sums[1:])
        return sums

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges, such as words or their first letters."""
        return mix64((self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, len(self.data) + 1)[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; positions near the end have none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i : len(words) - n + 1 + i]
    return mix64(out)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(elements, first): the distinct width-word shingles of every text as sorted 48-bit
    hashes, those of text i at first[i] to first[i + 1] - 1.

    A text with fewer words, but some, has its whole sequence as its only shingle.
    """
    n = words.counts
    doc = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    grams = ngram_hashes(words.hashes, width)
    whole = np.arange(len(grams)) + width <= np.repeat(words.first[1:], n)[: len(grams)]
    keys = [(doc[: len(grams)][whole] << np.uint64(48)) | (grams[whole] >> np.uint64(16))]
    for short in range(1, width):
        rows = np.flatnonzero(n == short)
        if len(rows):
            h = ngram_hashes(words.hashes, short)[words.first[rows]]
            keys.append((rows.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16)))
    key = np.sort(np.concatenate(keys))
    key = key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key
    first = np.searchsorted(key, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(48))
    return key & np.uint64((1 << 48) - 1), first


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of values[bounds[i] : bounds[i + 1]]."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    data = pa.py_buffer(np.ascontiguousarray(values).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), data])
