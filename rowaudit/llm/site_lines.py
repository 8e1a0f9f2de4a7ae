"""Drop lines that a site repeats on many of its pages (menus, footers, licence notes).

For every site and line the share of the site's pages that hold the line is taken; lines
above a share are boilerplate there and go from all its pages.  Equal pages count once, and so
do edited copies of a page, so that copies don't make its content look like boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.joins import broadcast_if_small, prepare_session
from rowaudit.llm.textkernel import SPACED, Words, mix64, shingle_sets, text_slices

#: A line on more than this share of a site's pages is boilerplate, if it is on enough pages.
#: Sentences that merely recur stay below it, on up to one page in twenty.
BOILERPLATE_RATIO = 0.05
#: Enough pages are this many, or more than half of a small site's, but three at least.
LEAST_PAGES = 10
FEWEST_PAGES = 3

#: Copies are told by their longer lines, in characters.  Menus are made of shorter ones, and
#: pages that share little else aren't copies.
TELLING_LINE = 40

#: Every page has this many keys, each made of the least of its shingles in KEY_PARTS orders.
KEYS, KEY_PARTS = 8, 4
SHINGLE_WORDS = 5
_ORDERS = np.random.default_rng(4_211).integers(1, 2**63, (KEYS, KEY_PARTS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _page_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, _, part in text_slices(batch.column("text")):
            shingles, first = shingle_sets(Words(part, SPACED), SHINGLE_WORDS)
            rows = np.flatnonzero(np.diff(first))
            if not len(rows):
                continue
            keys = []
            for number, orders in enumerate(_ORDERS):
                key = np.full(len(rows), number, np.uint64)
                for order in orders:
                    key = mix64(key ^ np.minimum.reduceat(mix64(shingles * order), first[rows]))
                keys.append(key.view(np.int64))
            site, page = (pa.concat_arrays([batch.column(c).take(pa.array(lo + rows))] * KEYS) for c in ("site", "page"))
            yield pa.RecordBatch.from_pydict({"site": site, "page": page, "key": pa.array(np.concatenate(keys))})


def page_copies(pages: DataFrame) -> DataFrame:
    """(copy, original) for the pages of (site, page, text) that are much like others of their site.

    Pages are compared by their lines of TELLING_LINE characters or more, those without any by
    all their lines.  Pages that share a key are copies.  A page goes with the largest group it
    or a copy of it shares a key with, so nearly all edited copies of a page are one group.
    """
    telling = F.array_join(F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(line)) >= TELLING_LINE), "\n")
    keys = (
        pages.select(F.xxhash64("site").alias("site"), "page", F.coalesce(F.nullif(telling, F.lit("")), "text").alias("text"))
        .mapInArrow(_page_keys, "site long, page long, key long")
        .select("page", F.xxhash64("site", "key").alias("key"))
        .distinct()
        .checkpoint()
    )
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
    best = (
        keys.join(broadcast_if_small(shared), "key").groupBy("page").agg(F.max(F.struct("n", "key")).alias("best")).checkpoint()
    )
    of_copies = keys.join(best, "page").groupBy("key").agg(F.max("best")["key"].alias("original"))
    return (
        best.select(F.col("page").alias("copy"), F.col("best.key").alias("key"))
        .join(of_copies, "key")
        .select("copy", "original")
        .checkpoint()
    )


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str, ratio: float, least_pages: int) -> DataFrame:
    """(site, lines): the hashes of each site's boilerplate lines, blank lines left out.

    A site has at most (mean lines per page) / ratio of them.
    """
    texts = pages.select(
        F.col(site_col).alias("site"), F.xxhash64(site_col, text_col).alias("page"), F.col(text_col).alias("text")
    ).filter(F.col("text").isNotNull())
    copies = broadcast_if_small(page_copies(texts))
    per_page = texts.join(copies, F.col("page") == F.col("copy"), "left").select(
        "site", F.coalesce("original", "page").alias("page"), F.split("text", "\n").alias("lines")
    )
    lines = (
        per_page.select("site", "page", F.explode("lines").alias("line"))
        .filter(F.trim("line") != "")
        .select("site", "page", _line_hash(F.col("line")).alias("line"))
    )
    # The distinct triples are counted in two steps, so no site or line is gathered in one task.
    holding = lines.distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("holding"))
    total = per_page.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    return (
        holding.filter(F.col("holding") >= min(FEWEST_PAGES, least_pages))
        .join(total, holding["site"].eqNullSafe(total["site"]))
        .filter(F.col("holding") >= F.least(F.lit(least_pages), F.greatest(F.lit(FEWEST_PAGES), F.floor(F.col("total") / 2) + 1)))
        .filter(F.col("holding") > ratio * F.col("total"))
        .groupBy(holding["site"])
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """``pages`` without their sites' boilerplate lines, and removed_lines, their number.

    All rows and columns stay.  A NULL text stays NULL; a page of nothing but boilerplate
    gets an empty text.  Pages without a site form one site.  A line has to be on
    ``least_pages`` pages, or on over half of a smaller site's and three at least.
    """
    prepare_session(pages.sparkSession)
    found = boilerplate_lines(pages, site_col, text_col, ratio, least_pages)
    found = found.select(F.col("site").alias("_site"), F.col("lines").alias("_boilerplate")).checkpoint()
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_boilerplate", _line_hash(line)))
    joined = pages.join(broadcast_if_small(found), F.col(site_col).eqNullSafe(F.col("_site")), "left")
    some = F.col("_boilerplate").isNotNull() & F.col(text_col).isNotNull()
    return joined.withColumn("_kept", F.when(some, kept)).select(
        *[
            (F.when(some, F.array_join("_kept", "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c))
            for c in pages.columns
            if c != "removed_lines"
        ],
        F.when(some, F.size(lines) - F.size("_kept")).otherwise(0).cast("long").alias("removed_lines"),
    )


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    cleaned = drop_boilerplate(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text"))
    return cleaned.select("doc_id", "source", "removed_lines", "text")
