"""Document fingerprints by consistent weighted sampling.

A text's terms are its words together with the word before, weighted by their number.  Each
of 64 samples derives gamma and uniform numbers from a term's hash, the same for all texts,
and picks one term and a rounded weight (Ioffe 2010).  Two texts pick the same with a chance
equal to the generalised Jaccard similarity of their weights, however long they are, so the
share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rowaudit.llm.joins import prepare_session
from rowaudit.llm.textkernel import SPACED, Words, mix64, text_slices

SAMPLES = 64
#: Terms are told apart by this many bits of their hash; the others number the texts of a slice.
TERM_BITS = 48
#: Terms whose samples are computed at once (by 64 samples of 8 bytes).
BLOCK = 1 << 11
#: Text hashed at once; several fingerprint stages may share an executor.
SLICE_BYTES = 1 << 19

_SAMPLE_KEYS = np.random.default_rng(7_919).integers(1, 2**64 - 1, SAMPLES, dtype=np.uint64)


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Gamma(2, 1) numbers, each from the two halves of 64 random bits."""
    uniform = (bits.view(np.uint32).astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)
    return -np.log(uniform[:, ::2] * uniform[:, 1::2])


def _sampled(term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """ln a per term and sample; it tells the term and its rounded weight apart."""
    bits = mix64(term[:, None] ^ _SAMPLE_KEYS)
    r, log_c = _gamma(bits), np.log(_gamma(mix64(bits)))
    # The lowest bits hardly move r, so they serve as a number of their own.
    beta = (bits.astype(np.uint16).astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)
    value = log_c + r * (beta - 1)
    more = np.flatnonzero(weight > 1)
    if len(more):
        r, beta = r[more], beta[more]
        t = np.floor(np.log(weight[more]).astype(np.float32)[:, None] / r + beta)
        value[more] = log_c[more] - r * (t - beta + 1)
    return value


def signatures(texts: pa.Array) -> np.ndarray:
    """[texts, SAMPLES] 16-bit samples of one slice; texts without words have only zeros."""
    words = Words(texts, SPACED)
    before = np.r_[np.zeros(1, np.uint64), words.hashes[:-1]][: len(words.hashes)]
    before[words.first[:-1][words.counts > 0]] = 0
    term = mix64(words.hashes * np.uint64(3) + before) >> np.uint64(64 - TERM_BITS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    key, weight = np.unique((owner << np.uint64(TERM_BITS)) | term, return_counts=True)
    term, owner = key & np.uint64((1 << TERM_BITS) - 1), (key >> np.uint64(TERM_BITS)).astype(np.int64)
    least = np.full((len(texts), SAMPLES), np.inf, np.float32)
    for lo in range(0, len(key), BLOCK):
        part = slice(lo, lo + BLOCK)
        rows, first = np.unique(owner[part], return_index=True)
        found = np.minimum.reduceat(_sampled(term[part], weight[part]), first, axis=0)
        least[rows] = np.minimum(least[rows], found)
    out = ((mix64(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
    out[words.counts == 0] = 0
    return out


def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprints of an Arrow column of texts, 256 hex digits each.

    Equal texts have equal fingerprints.  NULL and empty texts, and texts of only white
    space, share the fingerprint of all zeros.
    """
    size, prints = 4 * SAMPLES, []
    for _, _, part in text_slices(texts, SLICE_BYTES):
        digits = signatures(part).astype(">u2").tobytes().hex()
        prints += [digits[i : i + size] for i in range(0, len(digits), size)]
    return pa.array(prints, pa.string())


def equal_share(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated similarity, 0 to 1, of the texts behind two columns of fingerprints."""
    a, b = (np.array(x.to_pylist(), f"S{4 * SAMPLES}").view("S4").reshape(len(x), SAMPLES) for x in (a, b))
    return pa.array((a == b).mean(axis=1))


def add_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the :func:`fingerprint` of ``text_col``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprint(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], names=[*batch.schema.names, name])

    prepare_session(docs.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(emit, f"{schema}, `{name}` string")


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return equal_share(a, b)


def likeness(a: str, b: str) -> Column:
    """Estimated similarity, 0 to 1, of the texts behind two fingerprint columns."""
    return _likeness(F.col(a), F.col(b))
