"""Repair the structure of conversations at the least cost, by weighted parsing of their turns.

A repaired conversation is empty or alternates between user and assistant, after one system
turn at most, and ends with the assistant.  Every turn is kept, given another role or
deleted, and empty turns are inserted.  The edits of a conversation are written as one letter
each, K, R, D and I; of equally cheap repairs the one with the smallest letters counts.

The repair is found as by Cocke, Younger and Kasami.  The grammar is in Chomsky normal form:
a nonterminal (p, q) derives every piece of a conversation that leads from a last role p to a
last role q, and its rules are (p, q) -> (p, r) (r, q).  A span of turns has one cell per
nonterminal with its cheapest (cost, letters).  Spans of one turn are closed under insertion,
longer ones are combined from shorter ones.  The rules hold for every r, so each way to
split a span gives the same cells, and one split is enough.

Equally cheap letters are never the start of one another, since a longer one would hold more
insertions.  So the smallest letters of a span are made of those of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.llm.joins import prepare_session

#: Initials of the roles that may follow a role; the empty string stands for the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles that may be the last.
LAST = ("", "a")
#: Roles that a turn can be given, and that inserted turns have.
GIVEN = {"u": "user", "a": "assistant"}

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: Cells of spans up to this length are kept, as many conversations share them.
KEPT_SPAN = 8

MUST_GO = "-"

Cells = dict[tuple[str, str], tuple[int, str]]


def _cheapest(options: Iterator[tuple[tuple[str, str], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for symbol, edit in options:
        if symbol not in cells or edit < cells[symbol]:
            cells[symbol] = edit
    return cells


def _combined(left: Cells, right: Cells) -> Cells:
    return _cheapest(
        ((p, q), (cost + more, letters + rest))
        for (p, r), (cost, letters) in left.items()
        for (r2, q), (more, rest) in right.items()
        if r == r2
    )


def _insertions() -> Cells:
    """What inserted turns alone derive.  A way through every role once is long enough."""
    nothing = {(p, p): (0, "") for p in FOLLOWERS}
    once = {(p, q): (INSERT, "I") for p, after in FOLLOWERS.items() for q in after if q in GIVEN}
    cells = _cheapest(iter([*nothing.items(), *once.items()]))
    for _ in FOLLOWERS:
        cells = _combined(cells, cells)
    return cells


INSERTIONS = _insertions()


@lru_cache(maxsize=256)
def _turn(kind: str) -> Cells:
    """Cells of one turn: its role's initial, in upper case if its text is cut off."""

    def edits() -> Iterator[tuple[tuple[str, str], tuple[int, str]]]:
        extra = CUT_OFF if kind.isupper() else 0
        for p, after in FOLLOWERS.items():
            yield (p, p), (DELETE, "D")
            for q in after if kind != MUST_GO else "":
                if q == kind.lower():
                    yield (p, q), (extra, "K")
                if q in GIVEN:
                    yield (p, q), (RELABEL + extra, "R")

    return _combined(_combined(INSERTIONS, _cheapest(edits())), INSERTIONS)


@lru_cache(maxsize=1 << 16)
def _short_span(kinds: str) -> Cells:
    return _split(kinds)


def _split(kinds: str) -> Cells:
    if len(kinds) == 1:
        return _turn(kinds)
    half = 1 << ((len(kinds) - 1).bit_length() - 1)
    left, right = (_short_span(k) if len(k) <= KEPT_SPAN else _split(k) for k in (kinds[:half], kinds[half:]))
    return _combined(left, right)


def cheapest_repair(kinds: str) -> tuple[int, str]:
    """(cost, letters) for turns given by one character each: the initial of the role, in
    upper case if the text is cut off, or ``-`` for a turn that has to be deleted."""
    if not kinds:
        return 0, ""
    cells = _short_span(kinds) if len(kinds) <= KEPT_SPAN else _split(kinds)
    return min(cells["", q] for q in LAST if ("", q) in cells)


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _filled(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one blank."""
    blank = F.lit(" ")
    return turns.select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order, of which only one letter is held."""
    names = ("blank", "duplicate", "truncated", "illegal", "new_turn")
    conversation, kind_type = None, pa.int64()

    def finished(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 8
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind_type), *(pa.array(c, pa.int64()) for c in columns[1:7]), pa.array(columns[7], pa.string())],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )

    def row(c: dict) -> tuple:
        gaps = c["high"] - c["low"] + 1 - c["new_turn"] if c["low"] is not None else 0
        return (c["id"], gaps, *(c[n] for n in names[:4]), *cheapest_repair(c["kinds"].decode()))

    for batch in batches:
        rows, kind_type = [], batch.schema.field("conv_id").type
        columns = {n: batch.column(n).to_pylist() for n in ("conv_id", "turn", "kind", *names)}
        for i, conv_id in enumerate(columns["conv_id"]):
            if conversation is None or conversation["id"] != conv_id:
                if conversation is not None:
                    rows.append(row(conversation))
                conversation = {"id": conv_id, "low": None, "high": None, "kinds": bytearray(), **dict.fromkeys(names, 0)}
            turn = columns["turn"][i]
            if turn is not None:
                conversation["low"] = turn if conversation["low"] is None else conversation["low"]
                conversation["high"] = turn
            conversation["kinds"] += columns["kind"][i].encode()
            for n in names:
                conversation[n] += columns[n][i]
        yield finished(rows)
    if conversation is not None:
        yield finished([row(conversation)])


def repair_plan(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation.

    ``turns`` has conv_id, turn, role and text; turns are ordered by turn, NULL first, then
    role and text.  Each counts as blank (no text), duplicate (role and text stood before) or truncated
    (the text doesn't end a sentence), the first that holds.  Blank and duplicate turns have to
    go.  ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the
    missing turn numbers.  ``audit`` holds the letters of the edits, insertions included.
    NULL roles and texts count as one blank; rows with a NULL conv_id are one conversation.
    """
    prepare_session(turns.sparkSession)
    by_conversation = Window.partitionBy("conv_id").orderBy(*_in_order())
    same_text = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    allowed = [p + q for p, after in FOLLOWERS.items() if p for q in after]
    known = _initial(F.col("role")).isin([p for p in FOLLOWERS if p])
    initial = F.when(known, _initial(F.col("role"))).otherwise("x")
    seen = (
        _filled(turns)
        .select(
            "conv_id",
            "turn",
            "role",
            "text",
            (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
            (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
        )
        .repartition("conv_id")
        .withColumn("again", F.row_number().over(same_text) > 1)
        .withColumns(
            {
                "position": F.row_number().over(by_conversation),
                "before": F.lag(_initial(F.col("role"))).over(by_conversation),
                "turn_before": F.lag("turn").over(by_conversation),
            }
        )
    )
    faults = {
        "blank": F.col("blank"),
        "duplicate": ~F.col("blank") & F.col("again"),
        "truncated": ~F.col("blank") & ~F.col("again") & F.col("truncated"),
        "illegal": F.col("before").isNotNull() & ~F.concat("before", _initial(F.col("role"))).isin(allowed),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")),
    }
    kind = F.when(F.col("blank") | F.col("again"), MUST_GO).when(F.col("truncated"), F.upper(initial)).otherwise(initial)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        seen.select(
            "conv_id",
            "position",
            F.col("turn").cast("long").alias("turn"),
            kind.alias("kind"),
            *[c.cast("int").alias(n) for n, c in faults.items()],
        )
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(_plan, f"conv_id {conv_type}, {PLAN}")
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the letters that stand before each conversation's turns, one turn at a time."""
    letters, at, last, place = "", 0, "", 0
    for batch in batches:
        rows = []

        def give(conv_id, role: str, text: str) -> None:
            nonlocal last, place
            last, place = role[:1], place + 1
            rows.append((conv_id, place, role, text))

        def insert(conv_id) -> None:
            nonlocal at
            while letters[at : at + 1] == "I":
                give(conv_id, next_given(last), "")
                at += 1

        columns = (batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))
        for conv_id, audit, role, text in zip(*columns, strict=True):
            if audit is not None:
                letters, at, last, place = audit, 0, "", 0
                insert(conv_id)
                continue
            edit, at = letters[at], at + 1
            if edit != "D":
                give(conv_id, next_given(last) if edit == "R" else role, text)
            insert(conv_id)
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text"]
        )


def next_given(last: str) -> str:
    """The role that an inserted or relabelled turn has after a role."""
    return next(GIVEN[q] for q in FOLLOWERS[last] if q in GIVEN)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits of :func:`repair_plan`.

    A conversation's rows follow each other in one partition, in order.  They are edited as a
    stream, so a conversation of any length needs the memory of its letters and one batch.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    own = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    return (
        own.unionByName(plan.select("conv_id", "audit"), allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_edited, f"conv_id {conv_type}, place long, role string, text string")
    )
