"""A membership filter of bounded size over 64-bit hashes.

The filter is a bitmap of 2**FILTER_BITS bits (4 MB) unless more are asked for, so it can
be sent to every task.  It never misses a hash it was built from; a fuller filter only
lets more other hashes pass, which a later exact join removes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25
#: 32 MB.
MOST_FILTER_BITS = 28


def bits_for(n: int) -> int:
    """Filter bits for ``n`` hashes: at most one in 64 is set, up to the largest filter."""
    return min(max(FILTER_BITS, (64 * n).bit_length()), MOST_FILTER_BITS)


def build_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast the bitmap of a bigint column; Spark merges it in pieces of 4 KB."""
    bit = F.shiftrightunsigned(F.col(column), 64 - bits) + 1  # the bitmap functions count from 1
    pieces = (
        hashes.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for piece, bits in pieces.collect():  # at most 2**bits / 32768 pieces of 4 KB
        at = (piece - 1) * 4096
        part = np.frombuffer(bits, np.uint8)[: len(bitmap) - at]
        bitmap[at : at + len(part)] = part
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each uint64 hash may have been among those the filter was built from."""
    bit = hashes >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _rows_that(pass_: bool, bitmap: Broadcast, key: str) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(key).to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(passes(bitmap.value, hashes) == pass_))

    return keep


def join_few(wide: DataFrame, narrow: DataFrame, key: str, narrow_key: str) -> DataFrame:
    """``wide`` left joined to ``narrow`` on bigint hashes, of which few rows have a match.

    Rows that the filter rules out stay where they are; only the others are shuffled.  The
    result has no ``narrow_key``.  ``narrow`` is read twice, so it should be a stored table.
    """
    bitmap = build_filter(narrow, narrow_key)
    apart = wide.mapInArrow(_rows_that(False, bitmap, key), wide.schema)
    near = wide.mapInArrow(_rows_that(True, bitmap, key), wide.schema)
    joined = near.join(narrow, near[key] == narrow[narrow_key], "left").drop(narrow_key)
    return joined.unionByName(apart, allowMissingColumns=True)
