"""Format conversations for training by a declarative template, and read them back.

A template names the markers around a turn, the roles that may follow each other and the
roles whose text is learned.  Turns become text segments, each with a flag that says whether
it counts for the loss.  Control strings inside a text get a backslash after their first
character, one more if some are there already, so no text can end a turn or open another and
reading it back gives the text as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and rules of a chat format."""

    turn_open: str = "<|im_start|>"
    role_end: str = "\n"
    turn_close: str = "<|im_end|>\n"
    #: Strings that tokenizers may read as control tokens, besides the markers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    #: Roles that may come after a role; None stands for the start.
    followers: dict = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def control_pattern(self) -> str:
        """First character, backslashes so far and rest of any control string."""
        strings = sorted({self.turn_open.strip(), self.turn_close.strip(), *self.reserved}, key=len, reverse=True)
        return "|".join(f"(?<={re.escape(s[0])})(?=\\\\*{re.escape(s[1:])})" for s in strings)


CHAT = ChatTemplate()


def _escaped(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, template.control_pattern(), r"\\")


def _role_line(role: Column, template: ChatTemplate) -> Column:
    """The role on one line: backslashes doubled, line ends written as backslash n."""
    plain = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return _escaped(plain, template)


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """(conv_id, position, part, text, loss, in_order): three segments per turn, its opening,
    its text and its closing.  A conversation is the concatenation of its segments.

    Turns are ordered by turn, then role and text.  in_order says whether the role may follow
    the one before; turns that may not are formatted all the same.  NULL roles and texts are
    empty ones, and rows with a NULL conv_id form one conversation.
    """
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role = F.coalesce("role", F.lit(""))
    allowed = F.lit(False)
    for before, after in template.followers.items():
        same = F.col("before").isNull() if before is None else F.col("before") == before
        allowed = allowed | (same & role.isin(*after))

    def segment(part: int, text: Column, loss: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), text.alias("text"), loss.alias("loss"))

    opening = F.concat(F.lit(template.turn_open), _role_line(role, template), F.lit(template.role_end))
    segments = F.array(
        segment(0, opening, F.lit(False)),
        segment(1, _escaped(F.coalesce("text", F.lit("")), template), role.isin(*template.learned_roles)),
        segment(2, F.lit(template.turn_close), F.lit(False)),
    )
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .withColumns({"position": F.row_number().over(turns), "before": F.lag(role).over(turns)})
        .select("conv_id", "position", F.coalesce(allowed, F.lit(False)).alias("in_order"), F.explode(segments).alias("s"))
        .select("conv_id", "position", "s.part", "s.text", "s.loss", "in_order")
    )


class ChatReader:
    """Reads one formatted conversation, segment by segment, into digests of its turns."""

    def __init__(self, template: ChatTemplate):
        strings = {template.turn_open.strip(), template.turn_close.strip(), *template.reserved}
        self.control = re.compile("|".join(f"(?<={re.escape(s[0])})\\\\(?=\\\\*{re.escape(s[1:])})" for s in strings))
        self.template = template
        self.waiting = ""
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order = True

    def plain(self, text: str) -> str:
        return self.control.sub("", text)

    def feed(self, text: str, loss: bool, in_order: bool) -> None:
        self.formatted_chars += len(text)
        self.in_order &= in_order
        if loss:
            learned = self.plain(text)
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())
        self.waiting += text
        while (end := self.waiting.find(self.template.turn_close)) >= 0:
            turn, self.waiting = self.waiting[:end], self.waiting[end + len(self.template.turn_close) :]
            role, _, said = turn.removeprefix(self.template.turn_open).partition(self.template.role_end)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.plain(role))
            self.turns.update(f"{role}\n{self.plain(said)}\n".encode())
            self.n_turns += 1


def _read(template: ChatTemplate) -> Callable:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order")

    def row(conv_id, r: ChatReader) -> tuple:
        return (
            conv_id, r.n_turns, r.turns.hexdigest(), r.loss_chars, r.learned.hexdigest(), r.formatted_chars, r.in_order
        )

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current, kind = None, None, pa.int64()
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "in_order"))
            for conv_id, text, loss, in_order in zip(*columns, strict=True):
                if reader is None or conv_id != current:
                    if reader is not None:
                        done.append(row(current, reader))
                    reader, current = ChatReader(template), conv_id
                reader.feed(text, loss, in_order)
            yield _batch(done, names, kind)
        if reader is not None:
            yield _batch([row(current, reader)], names, kind)

    return emit


def _batch(rows: list[tuple], names: tuple[str, ...], kind: pa.DataType) -> pa.RecordBatch:
    types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def read_back(segments: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Per conversation, read from its formatted text: turns, digests of the turns and of the
    learned text, lengths in characters, and whether all turns are in order.

    A conversation is read as a stream, so one of any length needs the memory of one turn.
    """
    kind = segments.schema["conv_id"].dataType.simpleString()
    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "part")
        .mapInArrow(
            _read(template),
            f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long, in_order boolean",
        )
    )
