"""Text quality by similarity-weighted votes of labelled documents in latent-semantic space.

A document's terms are its pairs of neighbouring bytes, and whether neighbouring words are
equal, so the space separates prose from shouting, symbol noise, tables and repetition in any
language.  Log counts are weighted by inverse document frequency and projected on the main
singular vectors of a sample of labelled documents.  That sample's vectors, a bounded
number, go to every task; each document is compared with all of them, a block at a time, and
its nearest neighbours vote with their labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.labelled import held_out, training_rows
from rowaudit.llm.textkernel import SPACED, Words, text_slices

#: Labelled documents that vote, at most (about): 4096 vectors of 64 numbers are 1 MB.
VOTERS = 4096
TERMS = 4096
DIMENSIONS = 64
NEIGHBOURS = 15
#: Documents compared with all voters at once.
BLOCK = 1024


@dataclass
class Voters:
    """How to place a text in the space, and the labelled vectors there."""

    term_of_pair: np.ndarray  # term number of each byte pair, TERMS - 1 for the rare ones
    projection: np.ndarray  # [terms, dimensions], inverse document frequency included
    vectors: np.ndarray  # [voters, dimensions], of length 1
    labels: np.ndarray


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, pair) of all neighbouring bytes."""
    owner = np.repeat(np.arange(len(words.counts)), np.diff(words.text_ends))
    pair = words.data[:-1].astype(np.int64) * 256 + words.data[1:]
    same = owner[1:] == owner[:-1]
    return owner[:-1][same], pair[same]


def _pair_counts(texts: pa.Array, term_of_pair: np.ndarray) -> np.ndarray:
    """Term counts per text; the last columns are for rare pairs and repeated words."""
    words = Words(texts, SPACED)
    n = len(texts)
    owner, pair = _pairs(words)
    counts = np.bincount(owner * TERMS + term_of_pair[pair], minlength=n * TERMS).reshape(n, TERMS)
    word_owner = np.repeat(np.arange(n), words.counts)
    again = (words.hashes[1:] == words.hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    counts[:, -1] = np.bincount(word_owner[1:][again], minlength=n)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts.astype(np.float32)))


def _pair_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for _, _, texts in text_slices(batch.column("text")):
            totals += np.bincount(_pairs(Words(texts, SPACED))[1], minlength=1 << 16)
    found = np.flatnonzero(totals)
    yield pa.RecordBatch.from_pydict({"pair": pa.array(found), "n": pa.array(totals[found])})


def _term_weights(term_of_pair: np.ndarray) -> Callable:
    """The terms of each labelled text, without the text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("text")):
                weights = _weighted(_pair_counts(texts, term_of_pair))
                row, term = np.nonzero(weights)
                first = pa.array(np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": batch.column("key").slice(lo, hi - lo),
                        "label": batch.column("label").slice(lo, hi - lo),
                        "terms": pa.ListArray.from_arrays(first, pa.array(term.astype(np.int16))),
                        "weights": pa.ListArray.from_arrays(first, pa.array(weights[row, term])),
                    }
                )

    return emit


def _main_directions(rows: np.ndarray) -> np.ndarray:
    """The DIMENSIONS main right singular vectors of ``rows``, by subspace iteration."""
    basis = np.random.default_rng(1).standard_normal((rows.shape[1], 2 * DIMENSIONS)).astype(np.float32)
    for _ in range(10):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, right = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ right[:DIMENSIONS].T


def fit_voters(training: DataFrame) -> Voters | None:
    """Learn terms, space and vectors from (text, label) rows, a bounded sample.

    The texts stay in the tasks; only pair totals and each text's terms leave them.  Without
    any rows there are no voters.
    """
    totals = training.select("text").mapInArrow(_pair_totals, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    common = [row.pair for row in totals.orderBy(F.desc("n"), "pair").limit(TERMS - 2).collect()]
    term_of_pair = np.full(1 << 16, TERMS - 2)
    term_of_pair[common] = np.arange(len(common))
    sample = (
        training.select("text", "label", F.xxhash64("text", "label").alias("key"))
        .mapInArrow(_term_weights(term_of_pair), "key long, label int, terms array<short>, weights array<float>")
        .toArrow()
        .sort_by("key")
        .combine_chunks()
    )
    if not sample.num_rows:
        return None
    rows = np.zeros((sample.num_rows, TERMS), np.float32)
    terms, weights = sample.column("terms"), sample.column("weights")
    owner = np.repeat(np.arange(sample.num_rows), pc.list_value_length(terms).to_numpy())
    rows[owner, pc.list_flatten(terms).to_numpy()] = pc.list_flatten(weights).to_numpy()
    weight = (np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))) + 1).astype(np.float32)
    rows *= weight
    directions = _main_directions(rows)
    return Voters(term_of_pair, directions * weight[:, None], _unit(rows @ directions), sample.column("label").to_numpy())


def vote(voters: Voters, texts: pa.Array) -> np.ndarray:
    """Share of label 1 among each text's nearest voters, weighted by cosine similarity."""
    scores = []
    near = min(NEIGHBOURS, len(voters.labels))
    for lo in range(0, len(texts), BLOCK):
        place = _unit(_weighted(_pair_counts(texts[lo : lo + BLOCK], voters.term_of_pair)) @ voters.projection)
        cosine = place @ voters.vectors.T
        best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 1e-6).astype(float) ** 4
        scores.append((weight * voters.labels[best]).sum(axis=1) / weight.sum(axis=1))
    return np.concatenate(scores) if scores else np.zeros(0)


def _score(voters) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("_text")):
                out = {c: batch.column(c).slice(lo, hi - lo) for c in batch.schema.names if c != "_text"}
                empty = np.diff(Words(texts, SPACED).first) == 0
                out["score"] = pa.array(np.where(empty, 0.0, np.clip(vote(voters.value, texts), 0, 1)))
                yield pa.RecordBatch.from_pydict(out)

    return emit


def quality_scores(docs: DataFrame, training: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and a score from 0 to 1, higher for better text.

    ``training`` holds (text, label) rows, a bounded sample.  Without any, all texts score
    one half.  NULL texts and texts without words score 0.  A column ``score`` of
    ``docs`` is left out.
    """
    keep = [c for c in keep if c != "score"]
    voters = fit_voters(training)
    kept = docs.select(*keep, F.col(text_col).alias("_text"))
    if voters is None:
        has_words = F.coalesce(F.col("_text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        return kept.withColumn("score", F.when(has_words, 0.5).otherwise(0.0)).drop("_text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(voters)), f"{schema}, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, judged by the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    training = training_rows(docs, labels, "quality", VOTERS)
    return quality_scores(docs, training, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
