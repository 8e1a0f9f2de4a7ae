"""Find stretches of text that repeat themselves, such as looping output or pasted rows.

A run is a stretch of words with smallest period q (words q apart are equal) that holds at
least four periods and six words and can't be extended.  Runs are found on a grammar of the
text, built as Re-Pair does: the more frequent of two overlapping pairs of neighbours becomes
a new symbol, again and again, until one symbol is left.

* Every pair of neighbours within a run occurs three times or more in its document.  Only
  stretches made of such pairs go into the grammar, one grammar for all texts of a slice.
* A run lies whole within some symbol and crosses the boundary between its two halves.  So
  each symbol's boundary is examined once, for periods up to a quarter of its length.
* What was found there is carried to all places where the symbol stands.  Runs that go on
  beyond the symbol are dropped: a larger symbol holds them whole.

Each text is handled whole within one task, in memory proportional to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.llm.joins import prepare_session
from rowaudit.llm.textkernel import SPACED, Words, mix64, ngram_hashes, text_slices

#: A run holds this many periods at least.  The search at a boundary relies on it: two of
#: them lie on the same side.
LEAST_PERIODS = 4
LEAST_WORDS = 6

#: Periods tried at once at the boundaries of symbols.
TRIED_AT_ONCE = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Symbols:
    """The symbols of a grammar: where each stands first, and every place where it stands."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    #: Symbol number and start of every occurrence, ordered by symbol.
    symbol_at: np.ndarray
    place: np.ndarray


def _repeated_stretches(words: Words) -> np.ndarray:
    """Word numbers (first, after the last) of stretches whose pairs all occur three times."""
    n = words.counts
    if len(words.hashes) < LEAST_WORDS:
        return np.zeros((0, 2), np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    same_text = owner[1:] == owner[:-1]
    pairs = mix64(ngram_hashes(words.hashes, 2) ^ mix64(owner[:-1].astype(np.uint64)))
    order = np.argsort(pairs)
    ordered = pairs[order]
    at = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    times = np.diff(np.r_[at, len(ordered)])
    often = np.zeros(len(pairs), bool)
    often[order] = np.repeat(times >= LEAST_PERIODS - 1, times)
    often &= same_text
    edges = np.flatnonzero(np.diff(np.r_[False, often, False].astype(np.int8))).reshape(-1, 2)
    stretches = edges + [0, 1]
    return stretches[stretches[:, 1] - stretches[:, 0] >= LEAST_WORDS]


def _grammar(ids: np.ndarray, part: np.ndarray) -> Symbols:
    """Replace pairs within each part by symbols, the more frequent pair first, until every
    part is one symbol."""
    symbol, start, end = ids, np.arange(len(ids)), np.arange(1, len(ids) + 1)
    following = int(ids.max(initial=0)) + 1
    found, made = [], 0
    while True:
        inside = part[1:] == part[:-1]
        if not inside.any():
            break
        pair = (symbol[:-1].astype(np.uint64) << np.uint64(32)) | symbol[1:].astype(np.uint64)
        kinds, kind, times = np.unique(pair, return_inverse=True, return_counts=True)
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((mix64(kinds), times))] = np.arange(1, len(kinds) + 1)
        rank = np.where(inside, rank[kind], 0)
        # Equal pairs in a row, as in "a a a a": every other one is replaced.
        first = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
        height = np.r_[0, rank[first], 0]
        top = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:])
        length = np.diff(np.r_[first, len(rank)])
        offset = np.arange(len(rank)) - np.repeat(first, length)
        at = np.flatnonzero(np.repeat(top, length) & (offset % 2 == 0))
        used, first_at, new = np.unique(kind[at], return_index=True, return_inverse=True)
        found.append((start[at][first_at], end[at][first_at], end[at + 1][first_at], made + new, start[at]))
        symbol, end = symbol.copy(), end.copy()
        symbol[at], end[at] = following + new, end[at + 1]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        symbol, start, end, part = symbol[stays], start[stays], end[stays], part[stays]
        following, made = following + len(used), made + len(used)
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
    order = np.argsort(columns[3], kind="stable")
    return Symbols(*columns[:3], columns[3][order], columns[4][order])


class _Blocks:
    """Compares blocks of a sequence by hash."""

    def __init__(self, values: np.ndarray):
        self.power = np.full(len(values) + 1, _BASE)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix64(values.astype(np.uint64) + np.uint64(1)) * self.power[:-1], out=self.sums[1:])

    def equal(self, x: np.ndarray, shift: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the n values from x on equal those from x + shift on."""
        here, there = self.sums[x + n] - self.sums[x], self.sums[x + shift + n] - self.sums[x + shift]
        return here * self.power[shift] == there

    def reach(self, x: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many values from x on, or before x, equal those ``shift`` further on."""
        low, high = np.zeros(len(x), np.int64), most.copy()
        while (open_ := low < high).any():
            n = (low + high + 1) // 2
            good = self.equal(x - n if back else x, shift, n)
            low, high = np.where(open_ & good, n, low), np.where(open_ & ~good, n - 1, high)
        return low


def _crossing_runs(symbols: Symbols, blocks: _Blocks) -> np.ndarray:
    """Rows (symbol, start, end, period) of the runs across the middle of each symbol, as
    long as they are within its first occurrence."""
    periods = (symbols.end - symbols.start) // LEAST_PERIODS
    ends = np.cumsum(periods)
    out = [np.zeros((0, 4), np.int64)]
    lo = 0
    while lo < len(periods):
        hi = max(int(np.searchsorted(ends, ends[lo] - periods[lo] + TRIED_AT_ONCE, "right")), lo + 1)
        n = periods[lo:hi]
        s = np.repeat(np.arange(lo, hi), n)
        q = np.arange(1, len(s) + 1) - np.repeat(np.cumsum(n) - n, n)
        for side in (0, 2):  # two periods after the middle, or two before it
            x = symbols.middle[s] - side * q
            fits = (x >= symbols.start[s]) & (x + 2 * q <= symbols.end[s])
            own, period, x = s[fits], q[fits], x[fits]
            hit = blocks.equal(x, period, period)
            own, period, x = own[hit], period[hit], x[hit]
            start = x - blocks.reach(x, period, x - symbols.start[own], True)
            end = x + period + blocks.reach(x, period, symbols.end[own] - x - period, False)
            keep = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            out.append(np.column_stack([own, start, end, period])[keep])
        lo = hi
    return _smallest_periods(np.concatenate(out))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch: a run of period q also repeats after 2q, 3q and so on."""
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1)]] if len(runs) else runs


def find_runs(words: Words) -> np.ndarray:
    """Rows (start, end, period) in word numbers of the slice, by start, then period."""
    stretches = _repeated_stretches(words)
    if not len(stretches):
        return np.zeros((0, 3), np.int64)
    length = stretches[:, 1] - stretches[:, 0]
    part = np.repeat(np.arange(len(length)), length)
    behind = stretches[:, 0] - (np.cumsum(length) - length)  # from a place in the parts to its word number
    ids = np.unique(words.hashes[np.arange(len(part)) + behind[part]], return_inverse=True)[1]
    symbols = _grammar(ids, part)
    runs = _crossing_runs(symbols, _Blocks(ids))

    low, high = (np.searchsorted(symbols.symbol_at, runs[:, 0], side) for side in ("left", "right"))
    run = np.repeat(np.arange(len(runs)), high - low)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    moved = symbols.place[low[run] + nth] - symbols.start[runs[run, 0]]
    start, end, period = runs[run, 1] + moved, runs[run, 2] + moved, runs[run, 3]
    before, after = np.maximum(start - 1, 0), np.minimum(end, len(ids) - 1)
    goes_on = (start > 0) & (part[before] == part[start]) & (ids[before] == ids[before + period])
    goes_on |= (end < len(ids)) & (part[after] == part[start]) & (ids[after] == ids[after - period])
    whole = np.column_stack([start, end, period])[~goes_on]
    whole[:, :2] += behind[part[whole[:, 0]]][:, None]
    whole = np.unique(whole, axis=0)
    return whole[np.lexsort((whole[:, 2], whole[:, 0]))]


def _collapsed(text: str, dropped: np.ndarray) -> str:
    words = text.encode().split()  # bytes split at ASCII white space only
    if dropped.any():
        words = [words[i] for i in np.flatnonzero(~dropped)]
    return b" ".join(words).decode()


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            words = Words(texts, SPACED, fold_case=False)
            runs = find_runs(words)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            dropped = np.cumsum(change)[:-1] > 0
            bounds = np.searchsorted(runs[:, 0], words.first).astype(np.int32)
            first_word = np.repeat(words.first[:-1], np.diff(bounds))
            items = pa.StructArray.from_arrays(
                [
                    pa.array(runs[:, 0] - first_word),
                    pa.array(runs[:, 1] - runs[:, 0]),
                    pa.array(runs[:, 2]),
                ],
                ["start", "length", "period"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(lo, hi - lo),
                    pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), items),
                    pa.array(
                        [
                            _collapsed(t, dropped[a:b])
                            for t, a, b in zip(texts.to_pylist(), words.first[:-1], words.first[1:], strict=True)
                        ],
                        pa.string(),
                    ),
                ],
                ["id", "n_words", "runs", "collapsed"],
            )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``.

    Words stand between ASCII white space and count as equal only if they are the same, case
    included.  ``runs`` lists (start, length, period) in words, from 0 on, by start, then
    period.  ``collapsed`` is the text with one period of each run left, its words joined by
    blanks.  NULL texts and texts without words have no runs and an empty collapsed text;
    repeated rows give one row each.
    """
    prepare_session(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(
            _runs_of_texts,
            f"id {id_type}, n_words long, runs array<struct<start long, length long, period long>>, collapsed string",
        )
        .withColumnRenamed("id", id_col)
    )
