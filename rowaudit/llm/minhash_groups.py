"""Near-duplicate groups by minhash with tensored bands, confirmed on whole shingle sets.

Texts are likely to share a minhash with the probability of their Jaccard similarity.  Plain
banding needs new minhashes for every table of keys.  Here two collections of BANDS short
bands, of ROWS minhashes each, are enough for BANDS ** 2 tables: the key of table (i, j) joins
band i of the first collection with band j of the second.  So 72 minhashes give 144 keys of
six minhashes each, in place of 864.

Two texts at the threshold of 0.85 share no key with a chance of 2e-5, more similar ones
with less (1e-7 from 0.91 on).  All that share one are candidates; links are confirmed on
their whole sets, see :mod:`rowaudit.llm.similar_sets`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.similar_sets import Likeness, groups_of_likeness
from rowaudit.llm.textkernel import mix64

BANDS, ROWS = 12, 3

_FACTORS = np.random.default_rng(20_250_311).integers(1, 2**63, (2, BANDS, ROWS), dtype=np.uint64) * 2 + 1


def short_bands(elements: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One hash per collection, band and set; the sets begin at ``start`` and none is empty."""
    bands = np.zeros((2, BANDS, len(start)), np.uint64)
    for side in range(2):
        for band in range(BANDS):
            for factor in _FACTORS[side, band]:
                smallest = np.minimum.reduceat(elements * factor, start)
                bands[side, band] = mix64(bands[side, band] ^ smallest)
    return bands


def tensored_keys(elements: np.ndarray, first: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, set number) of every set in each table."""
    sets = np.flatnonzero(np.diff(first))
    if not len(sets):
        return np.zeros(0, np.uint64), sets
    left, right = short_bands(elements, first[sets])
    table = np.arange(BANDS * BANDS, dtype=np.uint64).reshape(BANDS, BANDS, 1)
    keys = mix64(left[:, None] * np.uint64(3) + right[None, :] + mix64(table))
    return keys.ravel(), np.tile(sets, BANDS * BANDS)


ALIKE = Likeness(85, tensored_keys)


def minhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    component_id is the smallest id in the row's group, itself included, and ``kept`` marks
    the rows that have it.  NULL texts and texts without words have no shingles and form
    groups of their own; a NULL id is never kept.  Rows that repeat an id stay as they are.
    """
    groups = groups_of_likeness(docs, id_col, text_col, ALIKE)
    return groups.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def minhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document among texts that are at least 85% alike."""
    return minhash_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
