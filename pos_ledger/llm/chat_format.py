"""Chat formatting that learns a template's layout by rendering it.

The template is a black box: a function from turns to text. Each prefix of a
conversation is rendered and compared with the one before. What is new is
the turn just added; what the template writes when asked to open a turn is
the turn's head, and what it writes after an empty turn is its tail, so the
text between them is known without parsing. A template that changes what it
wrote earlier is detected, and such a conversation gets no spans, since a
loss mask on it would point at the wrong text.

A null text counts as empty and a null role as ``user``. Turns are ordered by
number, then role and text, nulls first; repeated rows are repeated turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
#: Renders turns; with a role as second argument it also opens a turn of that role.
Template = Callable[[list[Turn], str | None], str]

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Make control strings harmless: every ``<|`` gets a backslash between, and those that have some get one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def marked_turns(turns: list[Turn], opening: str | None = None) -> str:
    """The default template: every turn between control strings, role and text on lines of their own."""
    head = "" if opening is None else f"{OPEN}{escape_role(opening)}\n"
    return "".join(f"{OPEN}{escape_role(role)}\n{escape(text)}{CLOSE}\n" for role, text in turns) + head


@lru_cache(maxsize=256)
def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


@lru_cache(maxsize=256)
def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Span(NamedTuple):
    """Where a turn lies in the formatted text: the turn itself, and the text it says."""

    start: int
    text_start: int
    text_end: int
    end: int


def render_turns(turns: list[Turn], template: Template = marked_turns) -> tuple[str, list[Span] | None]:
    """The formatted conversation and a span for each turn; None if the template rewrites earlier turns."""
    spans, before = [], template([], None)
    for k, (role, _) in enumerate(turns):
        opened = template(turns[:k], role)
        blank = template([*turns[:k], (role, "")], None)
        now = template(turns[: k + 1], None)
        if not (opened.startswith(before) and blank.startswith(opened) and now.startswith(opened)):
            return template(turns, None), None
        tail = blank[len(opened) :]
        if not now.endswith(tail) or len(now) < len(blank):
            return template(turns, None), None
        spans.append(Span(len(before), len(opened), len(now) - len(tail), len(now)))
        before = now
    return before, spans


def parse_turns(formatted: str) -> list[Turn]:
    """Read turns back from text made by :func:`marked_turns`."""
    found = re.findall(rf"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}\n", formatted, re.DOTALL)
    return [(unescape_role(role), unescape(text)) for role, text in found]


def conversations(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and its ordered ``turns`` (role and text)."""
    said = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))


def turns_of(rows: pa.ListArray) -> list[list[Turn]]:
    """The turns of each conversation, read column by column."""
    said = zip(*(rows.flatten().field(name).to_pylist() for name in ("role", "text")), strict=True)
    return [list(islice(said, n)) for n in rows.value_lengths().to_pylist()]


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, learn: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``rewrites_history``.

    ``loss_spans`` are the start and end, in code points of ``formatted``, of
    every text said by a role of ``learn``; null if the template rewrites
    history.
    """

    def batch(rows: pa.Array) -> pa.Array:
        found = []
        for said in turns_of(rows):
            text, spans = render_turns(said, template)
            loss = spans and [
                {"start": s.text_start, "end": s.text_end} for (role, _), s in zip(said, spans, strict=True) if role in learn
            ]
            found.append({"formatted": text, "loss_spans": loss, "rewrites_history": spans is None})
        return pa.array(found, arrow_kind)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    arrow_kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span)), ("rewrites_history", pa.bool_())])
    kind = "struct<formatted: string, loss_spans: array<struct<start: bigint, end: bigint>>, rewrites_history: boolean>"
    rendered = F.arrow_udf(batch, kind).asNondeterministic()("turns")
    return conversations(turns).select("conv_id", rendered.alias("_r")).select("conv_id", "_r.*")


def read_back(formatted: Column, loss_spans: Column) -> Column:
    """What formatted text says, from the text alone: its ``turns`` and the unescaped ``loss`` text."""

    def batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = [{"role": role, "text": said} for role, said in parse_turns(text)]
            found.append({"turns": turns, "loss": "".join(unescape(text[s["start"] : s["end"]]) for s in own or ())})
        return pa.array(found, arrow_kind)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    arrow_kind = pa.struct([("turns", pa.list_(turn)), ("loss", pa.string())])
    kind = "struct<turns: array<struct<role: string, text: string>>, loss: string>"
    return F.arrow_udf(batch, kind).asNondeterministic()(formatted, loss_spans)
