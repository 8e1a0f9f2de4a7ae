"""Near-duplicate groups by an exact Jaccard join on word shingles (PartEnum signatures).

Two texts link when their sets of five-word shingles have a Jaccard similarity of 0.8 or
more; groups are the connected components of these links.

* Sets are joined by size band, a power of two.  Of sets that link, the smaller one, of a
  elements, differs from the other in at most a / 4.  A set near the lower end of its band
  has signatures of the band below as well.
* From 64 elements on, the shingle domain is cut into hash ranges, and these into three
  partitions each.  There are so many ranges that linked sets differ in one element at most
  within at least one of them, and so are equal in two of its partitions.  Each two
  partitions of a range are a signature.
* In large bands about two ranges in five are that equal, so the first 40 are enough: all of
  them differ with a chance below 1e-8, and only for pairs at the threshold.
* Smaller sets use one partition per shingle.  Linked sets share all but a fifth of their
  shingles, hence two of the first n / 5 + 2, in an order that depends on the shingles alone,
  those that many texts hold last.  Each two of these are a signature.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.joins import broadcast_if_small, row_key, shuffle_files_removed
from rowaudit.llm.similar_sets import Likeness, grouped_rows, groups_of_likeness
from rowaudit.llm.textkernel import mix64

LARGE_BAND = 6
MOST_RANGES = 40

Signatures = tuple[np.ndarray, np.ndarray]


def _of_large_sets(elements: np.ndarray, first: np.ndarray, sets: np.ndarray, band: np.ndarray) -> Signatures:
    """Signatures of the sets with those numbers, as members of the given size bands."""
    size = np.diff(first)[sets]
    own = np.repeat(np.arange(len(sets)), size)
    e = elements[np.arange(len(own)) + np.repeat(first[sets] - (np.cumsum(size) - size), size)]
    ranges = ((2 << band) - 1) // 8 + 1
    part = ((e >> np.uint64(16)) * (3 * ranges)[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    inside = part < 3 * MOST_RANGES
    cell = own[inside] * (3 * MOST_RANGES) + part[inside]
    at = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]][: len(cell)])
    content = np.zeros(len(sets) * 3 * MOST_RANGES, np.uint64)
    content[cell[at]] = np.add.reduceat(mix64(e[inside]), at) if len(at) else 0
    content = content.reshape(len(sets), MOST_RANGES, 3)
    place = (band.astype(np.uint64)[:, None] << np.uint64(32)) + np.arange(3 * MOST_RANGES, dtype=np.uint64)
    place = mix64(place).reshape(content.shape)
    both = mix64(content ^ place) + mix64(np.roll(content, -1, axis=2) ^ place ^ np.uint64(1))
    filled = (content != 0) | (np.roll(content, -1, axis=2) != 0)
    return both[filled], sets[np.nonzero(filled)[0]]


def _of_small_sets(elements: np.ndarray, first: np.ndarray, sets: np.ndarray, common: np.ndarray) -> Signatures:
    """Each two of the first n / 5 + 2 elements of a set of n."""
    size = np.diff(first)[sets]
    own = np.repeat(np.arange(len(sets)), size)
    at = np.arange(len(own)) + np.repeat(first[sets] - (np.cumsum(size) - size), size)
    e, often = mix64(elements[at]), common[at]
    order = np.lexsort((e, often, own))
    own, e = own[order], e[order]
    start = np.cumsum(size) - size
    rank = np.arange(len(own)) - start[own]
    used = size // 5 + 2
    out = []
    for apart in range(1, int(used.max(initial=0))):
        i = np.flatnonzero(rank + apart < used[own])
        x, y = e[i], e[i + apart]
        out.append((mix64(np.minimum(x, y) * np.uint64(3) + np.maximum(x, y)), sets[own[i]]))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([s for s, _ in out]), np.concatenate([o for _, o in out])


def signatures(elements: np.ndarray, first: np.ndarray, common: np.ndarray) -> Signatures:
    """(signature, set number) of every two partitions that may be equal in a linked set."""
    size = np.diff(first).astype(np.int64)
    band = np.frexp(np.maximum(size, 1))[1].astype(np.int64) - 1  # of sizes 2**band to 2**(band + 1) - 1
    lower = np.frexp(np.maximum((4 * size + 4) // 5, 1))[1].astype(np.int64) - 1  # of the smallest set that can link
    small = np.flatnonzero((lower < LARGE_BAND) & (size > 3))  # smaller sets link to equal ones only
    large, also = np.flatnonzero(band >= LARGE_BAND), np.flatnonzero((lower >= LARGE_BAND) & (lower != band))
    parts = [
        _of_small_sets(elements, first, small, common),
        _of_large_sets(elements, first, large, band[large]),
        _of_large_sets(elements, first, also, lower[also]),
    ]
    return np.concatenate([s for s, _ in parts]), np.concatenate([o for _, o in parts])


ALIKE = Likeness(80, signatures)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    component_id is the smallest id in the row's group, itself included.  NULL texts and
    texts without words have no shingles, link with nothing and form groups of their own;
    rows that repeat an id keep one output row each.  A NULL id stays NULL and never names
    a group that has another id.
    """
    return groups_of_likeness(docs, id_col, text_col, ALIKE)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group, that with the smallest id, with all its columns.

    Texts without words all stay, but for exact repeats of a row's id and text.
    """
    with shuffle_files_removed(docs.sparkSession):
        members = grouped_rows(docs, id_col, text_col, ALIKE).checkpoint()
    stays = (
        members.filter("n_shingles > 0")
        .groupBy("component")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id")).alias("first"))
        .select(F.col("first.row_id").alias("row_id"), F.lit(True).alias("stays"))
    )
    goes = (
        members.filter("n_shingles > 0")
        .join(stays, "row_id", "left")
        .filter("stays IS NULL")
        .select(F.col("row_id").alias("_goes"))
        .distinct()
        .checkpoint()
    )
    key = row_key(id_col, text_col)
    left = docs.join(broadcast_if_small(goes), key == F.col("_goes"), "left_anti")
    repeated = members.groupBy("row_id").count().filter("count > 1").select(F.col("row_id").alias("_goes")).checkpoint()
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated)
    again = left.join(repeated, key == F.col("_goes"), "left_semi").dropDuplicates([id_col, text_col])
    return left.join(repeated, key == F.col("_goes"), "left_anti").unionByName(again)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document among texts that are at least 80% alike."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
