"""Render conversations through any chat template and find each turn in the output.

The template is a black box: a function from turns to text. Turns are
rendered as growing prefixes, and where two consecutive outputs part is
where the next turn begins. A template that changes what it wrote before is
found out at once. The spans give the loss mask: the text of every assistant
turn, and nothing between.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# A private character that stands for a text to find its place.
MARK = "\ue000"


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[list[Turn]], str]


class RewritesHistory(ValueError):
    """The template changed the rendering of earlier turns when one was added."""


def escape(text: str) -> str:
    r"""Break up ``<|`` so that no control string is left: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Keep a role on its line, reversibly."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between its marks, texts escaped."""
    return "".join(f"{START}{escape_role(t.role)}\n{escape(t.text)}{END}\n" for t in turns)


class Part(NamedTuple):
    """Where a turn, and its text within, begin and end in the rendering."""

    begin: int
    end: int
    text_begin: int
    text_end: int


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[Part]]:
    """The rendering of all turns, and each turn's part of it.

    Every prefix of the conversation is rendered, and each must begin with the
    one before it. The text is where a mark stands when the turn is rendered
    with the mark as its text.
    """
    before, parts = template([]), []
    for i, turn in enumerate(turns):
        after = template(turns[:i + 1])
        if not after.startswith(before):
            raise RewritesHistory(f"turn {i} changes how the turns before it are rendered")
        marked = template([*turns[:i], turn._replace(text=MARK)])
        text_at = marked.index(MARK, len(before))
        parts.append(Part(len(before), len(after), text_at, text_at + len(after) - len(marked) + len(MARK)))
        before = after
    return before, parts


def format_conversations(turns: DataFrame, conversation: str, order: str, role: str = "role",
                         text: str = "text", template: Template = marked_turns) -> DataFrame:
    """``conversation, formatted, spans``: one row per conversation.

    Turns are ordered by the order column (null first), then role and text;
    a null role or text is empty. Repeated rows are repeated turns. Rows
    without a conversation id form one conversation. ``spans`` are the
    (first, last + 1) characters under the loss mask. Other columns are
    ignored.
    """
    schema = T.StructType([
        T.StructField(conversation, turns.schema[conversation].dataType), T.StructField("formatted", T.StringType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))])

    def render(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["__order", "__role", "__text"], na_position="first")
        said = [Turn(*t) for t in zip(rows["__role"], rows["__text"], strict=True)]
        formatted, parts = locate_turns(said, template)
        spans = [[p.text_begin, p.text_end] for t, p in zip(said, parts, strict=True)
                 if t.role == TRAINED_ROLE]
        return pd.DataFrame({conversation: rows["__id"].iloc[:1].array, "formatted": [formatted],
                             "spans": [spans]})

    def text_of(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    return turns.select(F.col(conversation).alias("__id"), F.col(order).alias("__order"),
                        text_of(role).alias("__role"), text_of(text).alias("__text")) \
        .groupBy("__id").applyInPandas(render, schema)


def parse_turns(formatted: str) -> Iterator[Turn]:
    """Read the turns back from the default template's output."""
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        yield Turn(unescape_role(role), unescape(text[:text.rindex(END)]))


def read_back(formatted: DataFrame, conversation: str) -> DataFrame:
    """Digests of what the default template's output holds, one row per conversation.

    ``n_turns`` and ``turns_sha256`` cover every turn's role and text, each
    followed by a line feed; ``loss_chars`` and ``loss_sha256`` the unescaped
    text under the loss mask; ``formatted_chars`` is the output's length.
    """
    schema = T.StructType([
        T.StructField(conversation, formatted.schema[conversation].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py()
                turns = list(parse_turns(text))
                loss = "".join(unescape(text[a:b]) for a, b in spans.as_py())
                rows.append((len(turns), sha256("".join(f"{t.role}\n{t.text}\n" for t in turns)), len(loss),
                             sha256(loss), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))],
                                                 names=schema.fieldNames())

    return formatted.select(conversation, "formatted", "spans").mapInArrow(run, schema)
