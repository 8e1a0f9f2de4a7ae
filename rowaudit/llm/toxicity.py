"""Tag toxic words with a linear-chain conditional random field and score documents.

The field has two states per word, clean and toxic.  A word's features are the word itself
and its first 4, 5 and 6 bytes, as far as they are in the lexicon: features that labelled
toxic documents hold far more often than others.  Words without such a feature share one
weight, so a stretch of them acts as a power of one 2x2 matrix and the forward-backward
pass only stops at words that have some.  It is exact for texts of any length.

Labelled words for training come from labelled documents: in toxic ones the words with a
lexicon feature are toxic, every other word is clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.labelled import held_out, training_rows
from rowaudit.llm.textkernel import ALPHANUMERIC, Words, mix64, text_slices

PREFIX_BYTES = (4, 5, 6)
#: Labelled documents the lexicon and the field are learned from, at most (about).
TRAINING_DOCS = 20_000
LEXICON_SIZE = 20_000
SEGMENT_WORDS = 32
#: Segments start anew in every slice, so few slices lose few words.
SEGMENT_SLICE_BYTES = 4 << 20
SEGMENTS = 20_000


@dataclass
class TokenField:
    """Weights of the toxic state against the clean one; entry -1 of ``weights`` is 0."""

    lexicon: np.ndarray  # sorted feature hashes
    weights: np.ndarray  # one per lexicon entry, then 0 for words without
    bias: float
    transition: np.ndarray  # [from, to] log weights


def word_features(words: Words) -> np.ndarray:
    """One row per word: hashes of the word and its first bytes, 0 where it is shorter."""
    columns = [words.hashes]
    length = words.ends - words.starts
    for n in PREFIX_BYTES:
        ends = np.minimum(words.starts + n, words.ends)
        columns.append(np.where(length >= n, mix64(words.span_hashes(words.starts, ends) ^ np.uint64(n)), 0))
    return np.stack(columns, axis=1)


def lexicon_places(lexicon: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Place of every feature in the lexicon, or -1."""
    if not len(lexicon):
        return np.full(features.shape, -1)
    at = np.minimum(np.searchsorted(lexicon, features), len(lexicon) - 1)
    return np.where(lexicon[at] == features, at, -1)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a slice each feature occurs."""
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            words = Words(texts, ALPHANUMERIC)
            toxic = batch.column("label").slice(lo, hi - lo).to_numpy(zero_copy_only=False) > 0
            features = word_features(words)
            doc = np.repeat(np.repeat(np.arange(hi - lo), words.counts), features.shape[1])
            order = np.lexsort((doc, features.ravel()))
            f, doc = features.ravel()[order], doc[order]
            once = np.r_[True, (f[1:] != f[:-1]) | (doc[1:] != doc[:-1])][: len(f)] & (f != 0)
            f, doc = f[once], doc[once]
            at = np.flatnonzero(np.r_[True, f[1:] != f[:-1]][: len(f)])
            n_toxic = np.add.reduceat(toxic[doc].astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
            n = np.diff(np.r_[at, len(f)])
            yield pa.RecordBatch.from_pydict(
                {"feature": pa.array(f[at].view(np.int64)), "n_toxic": pa.array(n_toxic), "n": pa.array(n)}
            )


def _strongest(candidates: np.ndarray, evidence: np.ndarray) -> Callable:
    """The candidate with the most evidence in each toxic document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in text_slices(batch.column("text")):
                words = Words(texts, ALPHANUMERIC)
                places = lexicon_places(candidates, word_features(words))
                best = np.r_[evidence, 0.0][places].argmax(axis=1)
                best = places[np.arange(len(places)), best]
                owner = np.repeat(np.arange(len(texts)), words.counts)[best >= 0]
                best = best[best >= 0]
                order = np.lexsort((-evidence[best], owner))
                top = best[order][np.r_[True, np.diff(owner[order]) > 0][: len(order)]]
                yield pa.RecordBatch.from_pydict({"place": pa.array(top.astype(np.int64))})

    return emit


def learn_lexicon(training: DataFrame) -> np.ndarray:
    """Features that explain the toxic label.

    Candidates have a share of toxic documents too high for chance, given how many features
    there are.  Copies of one toxic document make all its words candidates, so only those
    stay that have the most evidence of all in some toxic document.
    """
    total = training.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    if not total.toxic or total.toxic == total.n:
        return np.zeros(0, np.uint64)
    counts = (
        training.mapInArrow(_feature_counts, "feature long, n_toxic long, n long")
        .groupBy("feature")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
        .checkpoint()
    )
    evidence = F.col("n_toxic") * F.log(F.col("n_toxic") / (F.col("n") + 1) / (total.toxic / total.n))
    best = (
        counts.filter((F.col("n_toxic") >= 0.9 * F.col("n")) & (evidence > float(np.log(max(2, counts.count())))))
        .orderBy(evidence.desc(), "feature")
        .limit(LEXICON_SIZE)
    )
    rows = sorted((r.feature % 2**64, r.evidence) for r in best.select("feature", evidence.alias("evidence")).collect())
    candidates, weight = np.array([f for f, _ in rows], np.uint64), np.array([e for _, e in rows])
    used = training.filter("label > 0").mapInArrow(_strongest(candidates, weight), "place long").distinct().collect()
    return candidates[sorted(r.place for r in used)]


def _segments(lexicon: np.ndarray) -> Callable:
    """Stretches of words as lexicon places and labels: all with a lexicon word, one in 50 others."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("text"), SEGMENT_SLICE_BYTES):
                toxic = batch.column("label").slice(lo, hi - lo).to_numpy(zero_copy_only=False) > 0
                # Hashing takes much more memory than the places, so it goes by smaller slices.
                counts, places = [], []
                for _, _, part in text_slices(texts):
                    words = Words(part, ALPHANUMERIC)
                    counts.append(words.counts)
                    places.append(lexicon_places(lexicon, word_features(words)).astype(np.int32))
                counts, places = np.concatenate(counts), np.concatenate(places)
                n = len(places) // SEGMENT_WORDS
                places = places[: n * SEGMENT_WORDS]
                found = (places >= 0).any(axis=1)
                state = found & np.repeat(toxic, counts)[: len(found)]
                keep = found.reshape(n, -1).any(axis=1) | (np.arange(n) % 50 == 0)
                yield pa.RecordBatch.from_pydict(
                    {
                        "places": pa.array(list(places.reshape(n, -1)[keep]), pa.list_(pa.int32())),
                        "states": pa.array(list(state.reshape(n, -1)[keep].astype(np.int32)), pa.list_(pa.int32())),
                    }
                )

    return emit


def fit_field(lexicon: np.ndarray, places: np.ndarray, states: np.ndarray, steps: int = 150) -> TokenField:
    """Maximise the likelihood of the labelled words by gradient ascent (Adam).

    places: [sequences, words, features] places in the lexicon; states: [sequences, words].
    """
    size = len(lexicon)
    value = np.zeros(size + 2 + 4)  # weights, the fixed 0 of unknown features, bias, transitions
    value[size + 1] = -3.0
    mean, square = np.zeros_like(value), np.zeros_like(value)
    rows, length = states.shape
    place = np.where(places < 0, size, places)

    def sums(per_word: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        spread = np.bincount(place.ravel(), np.repeat(per_word.ravel(), place.shape[2]), size + 1)
        return np.r_[spread, per_word.sum(), pairs.ravel()]

    moves = np.stack([[((states[:, :-1] == i) & (states[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    wanted = sums(states.astype(float), moves.astype(float))
    for step in range(1, steps + 1):
        score = value[place].sum(axis=2) + value[size + 1]
        emit = np.exp(np.stack([np.minimum(-score, 0), np.minimum(score, 0)], axis=2))
        move = np.exp(value[size + 2 :].reshape(2, 2))
        forward, backward = np.empty((rows, length, 2)), np.ones((rows, length, 2))
        forward[:, 0] = emit[:, 0]
        for t in range(1, length):
            forward[:, t] = (forward[:, t - 1] @ move) * emit[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            backward[:, t] = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        marginal = forward * backward
        marginal /= marginal.sum(axis=2, keepdims=True)
        pair = forward[:, :-1, :, None] * move * (emit[:, 1:] * backward[:, 1:])[:, :, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        slope = (wanted - sums(marginal[:, :, 1], pair.sum(axis=(0, 1)))) / rows - 1e-4 * value
        slope[size] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value += 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return TokenField(lexicon, value[: size + 1], float(value[size + 1]), value[size + 2 :].reshape(2, 2))


def train(training: DataFrame) -> TokenField:
    """Learn lexicon and field from (text, label) rows; without both labels nothing is toxic."""
    lexicon = learn_lexicon(training)
    if not len(lexicon):
        return TokenField(lexicon, np.zeros(1), -20.0, np.zeros((2, 2)))
    segments = training.mapInArrow(_segments(lexicon), "places array<int>, states array<int>")
    kept = segments.orderBy(F.xxhash64("places")).limit(SEGMENTS).toPandas()  # a bounded sample
    places = np.stack(kept["places"]).reshape(len(kept), SEGMENT_WORDS, -1)
    return fit_field(lexicon, places, np.stack(kept["states"]))


def toxic_marginals(field: TokenField, places: np.ndarray, at: np.ndarray, first: np.ndarray, n_words: np.ndarray):
    """Probability of the toxic state for the words with a lexicon feature.

    places: their lexicon places; at: their position in their text; first: text i has those
    from first[i] to first[i + 1] - 1; n_words: words per text.
    """
    score = field.weights[places].sum(axis=1) + field.bias
    emit = np.exp(np.stack([np.minimum(-score, 0), np.minimum(score, 0)], axis=1))
    move = np.exp(field.transition)
    plain = move * np.exp([min(-field.bias, 0), min(field.bias, 0)])  # a step onto an unknown word
    # plain**g, scaled, is steady + ratio**g * fading: the two projections of its eigenvectors.
    roots, vectors = np.linalg.eig(plain)
    big = int(np.argmax(roots))
    inverse = np.linalg.inv(vectors)
    steady = np.outer(vectors[:, big], inverse[big])
    fading = np.outer(vectors[:, 1 - big], inverse[1 - big])
    ratio = roots[1 - big] / roots[big]

    def stretch(gap: np.ndarray) -> np.ndarray:
        return steady + (ratio ** gap.astype(float))[:, None, None] * fading

    forward, backward = np.ones((len(at), 2)), np.ones((len(at), 2))
    count = np.diff(first)
    start = np.exp([min(-field.bias, 0), min(field.bias, 0)])
    for k in range(count.max(initial=0)):
        i = first[:-1][count > k] + k
        if k == 0:
            gap = at[i]
            before = np.einsum("j,njk->nk", start, stretch(np.maximum(gap - 1, 0))) @ move
            before = np.where((gap == 0)[:, None], 1.0, before)
        else:
            before = np.einsum("nj,njk->nk", forward[i - 1], stretch(at[i] - at[i - 1] - 1)) @ move
        forward[i] = before * emit[i]
        forward[i] /= forward[i].sum(axis=1, keepdims=True)
        i = first[1:][count > k] - 1 - k
        if k == 0:
            gap = n_words[count > k] - 1 - at[i]
            after = stretch(gap).sum(axis=2)
        else:
            after = np.einsum("njk,nk->nj", stretch(at[i + 1] - at[i] - 1), (emit[i + 1] * backward[i + 1]) @ move.T)
        backward[i] = after / after.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def _score(field: TokenField) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("_text")):
                words = Words(texts, ALPHANUMERIC)
                places = lexicon_places(field.lexicon, word_features(words))
                word = np.flatnonzero((places >= 0).any(axis=1))
                first = np.searchsorted(word, words.first)
                owner = np.repeat(np.arange(hi - lo), np.diff(first))
                toxic = toxic_marginals(field, places[word], word - words.first[owner], first, words.counts)
                clean = np.bincount(owner, np.log1p(-np.minimum(toxic, 1 - 1e-12)), hi - lo)
                bad = toxic >= 0.5
                chars = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                text_start = chars[words.text_ends[owner[bad]]]
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(chars[words.starts[word[bad]]] - text_start),
                        pa.array(chars[words.ends[word[bad]]] - text_start),
                    ],
                    ["begin", "end"],
                )
                bounds = np.searchsorted(owner[bad], np.arange(hi - lo + 1)).astype(np.int32)
                out = {c: batch.column(c).slice(lo, hi - lo) for c in batch.schema.names if c != "_text"}
                out["score"] = pa.array(np.maximum(-np.expm1(clean), 0))
                out["toxic_spans"] = pa.ListArray.from_arrays(pa.array(bounds), spans)
                yield pa.RecordBatch.from_pydict(out)

    return emit


def toxic_scores(docs: DataFrame, field: TokenField, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, a score from 0 to 1 (the chance that any word is
    toxic) and the character offsets of words that probably are.

    NULL and empty texts score 0 and have no spans.  Columns of ``docs`` named like the new ones
    are left out.
    """
    keep = [c for c in keep if c not in ("score", "toxic_spans")]
    kept = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(_score(field), f"{schema}, score double, toxic_spans array<struct<begin:long,end:long>>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    field = train(training_rows(docs, labels, "toxic", TRAINING_DOCS))
    return toxic_scores(docs, field, ["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )
