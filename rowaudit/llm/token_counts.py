"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text, and dynamic programming
over its positions carries the best total score and how many pieces reach it.  The rules are
those of unigram tokenizers: blanks are written as U+2581 and one stands before the text; of
equally good ways into a position the one with the longest last piece wins; a character that
is no piece itself may be taken for 10 less than the lowest score, and then counts as one
token per UTF-8 byte.

No piece has a blank after another character, so words are counted on their own, and each
worker remembers the counts of the words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from rowaudit.llm.joins import prepare_session

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 300_000, 64
_WORD = re.compile(f"{BLANK}+[^{BLANK}]*")


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    return [(model.id_to_piece(i), model.get_score(i)) for i in pieces]


class TokenCounter(dict):
    """Maps words, written without their leading blank, to their token counts."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary:
            self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.by_word = not any(BLANK in piece.lstrip(BLANK) for piece, _ in vocabulary)

    def best_path(self, text: str) -> int:
        ending: list[list] = [[] for _ in range(len(text) + 1)]
        if len(self.automaton):
            for last, match in self.automaton.iter(text):  # the longest first
                ending[last + 1].append(match)
        best, count = [0.0], [0]
        for end in range(1, len(text) + 1):
            top, pieces, single = None, 0, False
            for length, score in ending[end]:
                total = best[end - length] + score
                single |= length == 1
                if top is None or total > top:
                    top, pieces = total, count[end - length] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top = best[end - 1] + self.unknown
                pieces = count[end - 1] + len(text[end - 1].encode())
            best.append(top)
            count.append(pieces)
        return count[-1]

    def __missing__(self, word: str) -> int:
        n = self.best_path(BLANK + word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return self.best_path(BLANK + text.replace(" ", BLANK))
        if text[0] != " " and text[-1] != " " and "  " not in text and BLANK not in text:
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(self[word[1:]] for word in _WORD.findall(BLANK + text.replace(" ", BLANK)))


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], keep: list[str], text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row and n_tokens; NULL and empty texts have none.

    A column ``n_tokens`` of ``docs`` is left out.
    """
    keep = [c for c in keep if c != "n_tokens"]
    prepare_session(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            out = {c: batch.column(c) for c in batch.schema.names if c != "_text"}
            out["n_tokens"] = pa.array([counter.count(t.as_py()) for t in batch.column("_text")], pa.int64())
            yield pa.RecordBatch.from_pydict(out)

    kept = docs.select(*keep, docs[text_col].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(count, f"{schema}, n_tokens long")


def document_tokens(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document.  The model file defaults to the 32,000-piece one in the
    folder that TOKENIZER_DIR names."""
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary, ["doc_id"])
