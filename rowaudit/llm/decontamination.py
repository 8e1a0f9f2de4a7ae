"""Find benchmark passages in training documents by winnowed word n-grams.

A benchmark item is leaked where any 13 consecutive words of it occur in a document
(WINDOW_WORDS).  Both sides are fingerprinted by winnowing: of every WINNOW consecutive
8-word grams only the one with the smallest hash is kept, so any shared run of 13 words
has a kept gram in common.  Each kept gram carries the words around it; after the join on
the gram's hash the match is extended over them, and every 13-word window that is equal
counts.  Items shorter than the window are looked up whole, by one hash per length.

Most grams of the documents match nothing.  A fixed-size filter of the benchmark's hashes
removes them before the join, so only likely matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.hashfilter import build_filter, passes
from rowaudit.llm.joins import broadcast_if_small, prepare_session, row_key
from rowaudit.llm.textkernel import ALPHANUMERIC, Words, binary_rows, mix64, ngram_hashes, text_slices

WINDOW_WORDS = 13
GRAM_WORDS = 8
WINNOW = WINDOW_WORDS - GRAM_WORDS + 1
#: Words a kept gram carries: those of every window that holds it.
AROUND = WINDOW_WORDS + WINNOW - 1


def _kept_grams(words: Words) -> np.ndarray:
    """Word positions of the winnowed grams of all texts with at least one window."""
    grams = ngram_hashes(words.hashes, GRAM_WORDS)
    if len(grams) < WINNOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINNOW).min(axis=1)
    last = np.repeat(words.first[1:], words.counts)[: len(windows)]
    inside = np.arange(len(windows)) + WINDOW_WORDS <= last
    kept = np.zeros(len(grams), bool)
    for i in range(WINNOW):
        kept[i : i + len(windows)] |= inside & (grams[i : i + len(windows)] == windows)
    return np.flatnonzero(kept)


def _surroundings(words: Words, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """AROUND word hashes per gram, the gram's first word at place WINNOW - 1; 0 beyond the text."""
    place = at[:, None] + np.arange(1 - WINNOW, AROUND - WINNOW + 1)
    beyond = (place < words.first[text][:, None]) | (place >= words.first[text + 1][:, None])
    return np.where(beyond, np.uint64(0), words.hashes[np.clip(place, 0, len(words.hashes) - 1)])


def _fingerprints(words: Words, lengths: list[int], wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """(hash, window length, word position, text number, surrounding words) of each kept
    gram, and of each run of as many words as a short item has (without surroundings)."""
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    found = []
    at = _kept_grams(words)
    hashes = ngram_hashes(words.hashes, GRAM_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
    if wanted is not None:
        hit = passes(wanted, hashes)
        at, hashes = at[hit], hashes[hit]
    found.append((hashes, np.full(len(at), WINDOW_WORDS), at, owner[at], _surroundings(words, at, owner[at])))
    for n in lengths:
        runs = mix64(ngram_hashes(words.hashes, n) ^ np.uint64(n))
        at = np.flatnonzero(np.arange(len(runs)) + n <= words.first[1:][owner[: len(runs)]])
        if wanted is None:
            at = at[words.counts[owner[at]] == n]  # of an item, only the whole
        else:
            at = at[passes(wanted, runs[at])]
        found.append((runs[at], np.full(len(at), n), at, owner[at], np.zeros((len(at), AROUND), np.uint64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            words = Words(texts, ALPHANUMERIC)
            h, span, _, text, around = _fingerprints(words, list(range(1, WINDOW_WORDS)), None)
            ids = batch.column("item_id").slice(lo, hi - lo).take(pa.array(text))
            yield pa.RecordBatch.from_pydict(
                {
                    "hash": pa.array(h.view(np.int64)),
                    "span": pa.array(span.astype(np.int32)),
                    "item_id": ids,
                    "item_words": binary_rows(around.ravel(), np.arange(len(h) + 1) * AROUND),
                }
            )


def _document_fingerprints(wanted, lengths: list[int]) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("text")):
                words = Words(texts, ALPHANUMERIC)
                h, span, at, text, around = _fingerprints(words, lengths, wanted.value)
                order = np.argsort(text, kind="stable")
                bounds = np.searchsorted(text[order], np.arange(hi - lo + 1)).astype(np.int32)
                hits = pa.StructArray.from_arrays(
                    [
                        pa.array(h[order].view(np.int64)),
                        pa.array(span[order].astype(np.int32)),
                        pa.array((at - words.first[text])[order]),
                        binary_rows(around[order].ravel(), np.arange(len(h) + 1) * AROUND),
                    ],
                    ["hash", "span", "at", "words"],
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id").slice(lo, hi - lo),
                        "row_id": batch.column("row_id").slice(lo, hi - lo),
                        "n_words": pa.array(words.counts.astype(np.int64)),
                        "hits": pa.ListArray.from_arrays(pa.array(bounds), hits),
                    }
                )

    return emit


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the joined grams around which a whole window is equal, with the words it covers."""
    for batch in batches:
        n = batch.num_rows
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(n, AROUND)
            for c in ("words", "item_words")
        )
        same = (a == b) & (a != 0)
        span, at = batch.column("span").to_numpy(), batch.column("at").to_numpy()
        begin, end = np.full(n, AROUND), np.zeros(n, np.int64)
        for i in range(WINNOW):
            whole = same[:, i : i + WINDOW_WORDS].all(axis=1)
            begin = np.where(whole, np.minimum(begin, i), begin)
            end = np.where(whole, i + WINDOW_WORDS, end)
        short = span < WINDOW_WORDS
        begin = at + np.where(short, 0, begin - WINNOW + 1)
        end = at + np.where(short, span, end - WINNOW + 1)
        out = pa.RecordBatch.from_pydict(
            {
                "row_id": batch.column("row_id"),
                "item_id": batch.column("item_id"),
                "begin": pa.array(begin.astype(np.int64)),
                "end": pa.array(end.astype(np.int64)),
            }
        )
        yield out.filter(pa.array(end > begin))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row_id, n_words, n_hit, items) per row of ``docs``: its words, how many of them
    benchmark windows cover, and the ids of the benchmark items found, sorted as text.

    NULL and empty texts have no words; an item without words is never found.  Repeated
    rows of ``docs`` each get the same result, repeated items count once per distinct id,
    and an item with a NULL id covers words but isn't listed.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = (
        benchmark.select("item_id", "text")
        .mapInArrow(_item_fingerprints, f"hash long, span int, item_id {item_type}, item_words binary")
        .distinct()
        .checkpoint()
    )
    wanted = build_filter(items, "hash")
    lengths = [r[0] for r in items.filter(F.col("span") < WINDOW_WORDS).select("span").distinct().collect()]
    found = (
        docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_id"), F.col(text_col).alias("text"))
        .mapInArrow(
            _document_fingerprints(wanted, sorted(lengths)),
            f"id {id_type}, row_id long, n_words long, hits array<struct<hash:long,span:int,at:long,words:binary>>",
        )
        .checkpoint()
    )
    covered = (
        found.select("row_id", F.explode("hits").alias("hit"))
        .select("row_id", "hit.*")
        .distinct()
        .join(items, ["hash", "span"])
        .select("row_id", "item_id", "span", "at", "words", "item_words")
        .mapInArrow(_extend, f"row_id long, item_id {item_type}, begin long, end long")
        .distinct()
        .checkpoint()
    )
    n_hit = (
        covered.select("row_id", F.explode(F.sequence("begin", F.col("end") - 1)).alias("word"))
        .distinct()
        .groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    names = covered.groupBy("row_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    return (
        found.drop("hits")
        .join(n_hit, "row_id", "left")
        .join(names, "row_id", "left")
        .select(
            F.col("id").alias(id_col),
            "row_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def contaminated() -> Column:
    """A twentieth or more of the words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    leaked = benchmark_hits(docs, benchmark).filter(contaminated())
    leaked = leaked.select(F.col("row_id").alias("_leaked")).distinct().checkpoint()
    return docs.join(broadcast_if_small(leaked), row_key() == F.col("_leaked"), "left_anti")


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those covered by benchmark passages, and a digest of the items."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    hits = benchmark_hits(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
