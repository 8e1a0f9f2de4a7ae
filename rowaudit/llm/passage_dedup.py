"""Remove passages that occur before in the corpus.

Words are compared without regard to case and white space.  First whole lines (or paragraphs)
with equal digests go, then every other run of ``least_words`` words that occurs before, also
inside lines that differ or across their ends.  Of all equal passages the one in the document
with the smallest id stays, the first if a document repeats it.  A short line that repeats on
its own, such as a heading or licence note, stays everywhere.

No run of ``least_words`` words is left twice, and only words of such runs go.  Whole lines go
first since they are cheap to compare; runs of words that went with them aren't looked at again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.llm.hashfilter import bits_for, build_filter, join_few, passes
from rowaudit.llm.joins import broadcast_if_small, prepare_session, row_key, shuffle_files_removed
from rowaudit.llm.textkernel import SPACED, Words, ngram_hashes, text_slices

LEAST_WORDS = 20
#: Passages whose anchor occurs this often are compared by partial aggregates, so that no task gets all of one.
COMMON = 1000


def _units(separator: str, least_words: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, begin, end, digest = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                at = 0
                for unit in (text.as_py() or "").split(separator):
                    words = unit.lower().split()
                    if len(words) >= least_words:
                        row.append(i)
                        begin.append(at)
                        end.append(at + len(unit))
                        digest.append(hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest())
                    at += len(unit) + len(separator)
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(rows),
                    "row_id": batch.column("row_id").take(rows),
                    "begin": pa.array(begin, pa.int64()),
                    "end": pa.array(end, pa.int64()),
                    "digest": pa.array(digest, pa.binary()),
                }
            )

    return emit


def _words(texts: list[str], removed: list, separator: str) -> tuple[Words, np.ndarray]:
    """The texts' words, and for each whether it is in a removed line."""
    joined, gone = [], []
    for text, spans in zip(texts, removed, strict=True):
        begins = {s["begin"] for s in spans or ()}
        words = text.lower().split()
        if begins:
            at = 0
            for line in text.split(separator):
                gone.append(np.full(len(line.split()), at in begins))
                at += len(line) + len(separator)
        else:
            gone.append(np.zeros(len(words), bool))
        joined.append(" ".join(words))
    return Words(pa.array(joined, pa.large_string()), SPACED), np.concatenate([np.zeros(0, bool), *gone])


def _passages(separator: str, least_words: int, repeated: Broadcast | None, common: Broadcast | None = None) -> Callable:
    """Without ``repeated``, the anchors of all passages of ``least_words`` words; with it, the
    passages whose anchor it holds, and whether ``common`` holds it too.

    A passage's anchor is the least hash of the shorter word runs inside it, so equal passages
    have equal anchors, and overlapping ones mostly share theirs.
    """
    choices = max(1, 2 * least_words // 5)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, part in text_slices(batch.column("text")):
                gone = batch.column("removed")[lo:hi].to_pylist()
                words, gone = _words(part.to_pylist(), gone, separator)
                if len(gone) < least_words:
                    continue
                left = np.r_[0, np.cumsum(~gone)]
                text = np.repeat(np.arange(hi - lo), words.counts)
                whole = text[: len(text) - least_words + 1] == text[least_words - 1 :]
                start = np.flatnonzero(whole & (left[least_words:] > left[:-least_words]))
                runs = ngram_hashes(words.hashes, least_words - choices + 1)
                anchor = start + np.lib.stride_tricks.sliding_window_view(runs, choices)[start].argmin(axis=1)
                if repeated is None:
                    yield pa.RecordBatch.from_pydict({"hash": pa.array(runs[np.unique(anchor)].view(np.int64))})
                    continue
                near = passes(repeated.value, runs[anchor])
                start, anchor = start[near], anchor[near]
                text = np.searchsorted(words.first, start, "right") - 1
                rows = pa.array(lo + text)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id").take(rows),
                        "row_id": batch.column("row_id").take(rows),
                        "word": pa.array(start - words.first[text]),
                        "hash": pa.array(ngram_hashes(words.hashes, least_words)[start].view(np.int64)),
                        "common": pa.array(passes(common.value, runs[anchor])),
                    }
                )

    return emit


def _without(text: str, lines: list, passages: list, separator: str, least_words: int) -> tuple[str, list]:
    """The text without whole lines and the passages that start at the given words, and the
    spans taken out.  A line of which no word is left goes with one separator beside it."""
    gone, covered = {s["begin"] for s in lines}, set()
    for word in passages:
        covered.update(range(word, word + least_words))
    kept, spans, at, first = [], [], 0, 0
    for line in text.split(separator):
        words = [m.span() for m in re.finditer(r"\S+", line)]
        out = [i for i in range(len(words)) if first + i in covered]
        if at in gone or (words and len(out) == len(words)):
            spans.append({"begin": at, "end": at + len(line)})
        else:
            left, done = [], 0
            begins = [i for i in out if first + i - 1 not in covered or i == 0]
            ends = [i + 1 for i in out if first + i + 1 not in covered or i + 1 == len(words)]
            for i, j in zip(begins, ends, strict=True):
                # The white space after the words goes with them, at the end of a line that before them.
                begin, end = (words[i][0], words[j][0]) if j < len(words) else (words[i - 1][1], len(line))
                left.append(line[done:begin])
                spans.append({"begin": at + begin, "end": at + end})
                done = end
            kept.append("".join(left) + line[done:])
        at += len(line) + len(separator)
        first += len(words)
    return separator.join(kept), spans


def _cut(separator: str, least_words: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            columns = (batch.column(c) for c in ("_text", "_lines", "_passages"))
            for text, lines, passages in zip(*columns, strict=True):
                text, lines, passages = text.as_py(), lines.as_py() or [], passages.as_py() or []
                if lines or passages:
                    text, lines = _without(text, lines, passages, separator, least_words)
                texts.append(text)
                removed.append(lines)
            spans = pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), spans, pa.array(texts, pa.string())], names=[batch.schema.names[0], "removed", "text"]
            )

    return emit


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    separator: str = "\n",
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """(id, removed, text) per row of ``docs``: the text without passages that occur earlier, and
    the removed spans' offsets in the original text, in characters.

    All rows stay.  NULL texts stay NULL; a text of which nothing is left is empty.  Rows that
    repeat both id and text count as one.  A NULL id ranks last.
    """
    prepare_session(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_id"), F.col(text_col).alias("text")
    )
    schema = f"id {id_type}, row_id long, begin long, end long, digest binary"
    with shuffle_files_removed(docs.sparkSession):
        units = texts.mapInArrow(_units(separator, least_words), schema).checkpoint()
        place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id", "begin")
        firsts = (
            units.groupBy("digest")
            .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1")
            .select("digest", "first")
            .checkpoint()
        )
        removed = (
            units.join(broadcast_if_small(firsts), "digest")
            .filter((F.col("row_id") != F.col("first.row_id")) | (F.col("begin") != F.col("first.begin")))
            .groupBy(F.col("row_id").alias("_row"))
            .agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("removed"))
            .checkpoint()
        )
        rest = join_few(texts, removed, "row_id", "_row")
        anchors = rest.mapInArrow(_passages(separator, least_words, None), "hash long")
        counts = anchors.groupBy("hash").count().filter("count > 1").checkpoint()
        repeated = build_filter(counts, "hash", bits_for(counts.count()))
        common = build_filter(counts.filter(F.col("count") >= COMMON), "hash")
        schema = f"id {id_type}, row_id long, word long, hash long, common boolean"
        passages = rest.mapInArrow(_passages(separator, least_words, repeated, common), schema).checkpoint()
        place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id", "word")
        firsts = (
            passages.filter("common")
            .groupBy("hash")
            .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1")
            .select("hash", "first")
            .checkpoint()
        )
        # Equal passages have equal anchors, so all of them are on the same side.
        often = passages.filter("common").join(broadcast_if_small(firsts), "hash").select("row_id", "word", "first")
        # Dealt out before the places are made, which would double the rows on their way.
        seldom = passages.filter("not common").repartition("hash")
        seldom = seldom.withColumn("first", F.min(place).over(Window.partitionBy("hash")))
        # A passage that overlaps its own first occurrence is part of it.
        again = (
            often.unionByName(seldom.select("row_id", "word", "first"))
            .filter((F.col("row_id") != F.col("first.row_id")) | (F.col("word") >= F.col("first.word") + least_words))
            .groupBy(F.col("row_id").alias("_row"))
            .agg(F.collect_set("word").alias("_passages"))
            .checkpoint()
        )
        spans = removed.join(again, "_row", "full").checkpoint()
    return (
        join_few(texts, spans, "row_id", "_row")
        .select(F.col("id").alias(id_col), F.col("removed").alias("_lines"), "_passages", F.col("text").alias("_text"))
        .mapInArrow(
            _cut(separator, least_words),
            f"`{id_col}` {id_type}, removed array<struct<begin:long,end:long>>, text string",
        )
    )


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that occur in one before it."""
    return drop_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
