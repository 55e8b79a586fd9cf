"""A chat template with a loss mask, and its exact inverse, in built-in expressions.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>

Any other role is written ``[ROLE]role[TEXT]text[/ROLE]``. In texts and roles, a backslash is
doubled and a control string gets one after its first character, as in ``[\\INST]``. So no text can
pass for a mark, neither to a tokenizer nor to the reader here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"

_OPENING_MARKERS = [OTHER_ROLE, *(opening for opening, _ in ROLE_MARKERS.values())]
_CLOSING_MARKERS = [OTHER_END, *(closing for _, closing in ROLE_MARKERS.values())]
CONTROL_STRINGS = (BOS_TOKEN, OTHER_TEXT, *_OPENING_MARKERS, *_CLOSING_MARKERS)


def _regex_alternation(marks: list[str] | tuple[str, ...]) -> str:
    return "|".join(map(re.escape, marks))


def escape(text: Column) -> Column:
    return regexp_replace(
        text, rf"(?=\\|{_regex_alternation(CONTROL_STRINGS)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def render_conversations(
    messages: DataFrame, turns_per_row: int | None = None
) -> DataFrame:
    """Turn rows ``(conv_id, turn, role, text)`` into rows ``(conv_id, formatted, loss_spans)``.

    A loss span covers an assistant's escaped text, as ``start`` (from 0) and ``length`` in UTF-8
    bytes. A conversation is one row. Where that could be too much for a row, ``turns_per_row``
    cuts it at multiples of so many turn numbers into rows that also have a ``part``.

    Turns are in the order of ``turn``, nulls last, then of role and text; repeated rows are all
    kept. A null role or text is empty, and a null ``conv_id`` is one conversation. Other columns
    are ignored, and an empty table gives no rows.
    """
    turns = messages.selectExpr(
        "conv_id",
        "turn",
        "nvl(STRING(role), '') AS role",
        "nvl(STRING(text), '') AS text",
    )
    keys = ["conv_id"]
    if turns_per_row:
        turns = turns.selectExpr("*", f"turn DIV {turns_per_row} AS part")
        keys = [*keys, "part"]

    role = col("role")
    opening = concat(lit(OTHER_ROLE), escape(role), lit(OTHER_TEXT))
    closing = lit(OTHER_END)
    for name, marks in ROLE_MARKERS.items():
        opening = when(role == name, marks[0]).otherwise(opening)
        closing = when(role == name, marks[1]).otherwise(closing)

    in_order = Window.partitionBy(*keys).orderBy(asc_nulls_last("turn"), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        turns.withColumn("written", concat(opening, escape(col("text")), closing))
        .withColumn("size", octet_length("written").cast("bigint"))
        .withColumn("offset", F.sum("size").over(so_far) - col("size") + len(BOS_TOKEN))
    )
    before, after = map(len, ROLE_MARKERS["assistant"])
    span = expr(
        f"struct(offset + {before} AS start, size - {before + after} AS length)"
    )
    written = sort_array(collect_list(struct("offset", "written")))["written"]
    return placed.groupBy(*keys).agg(
        concat(lit(BOS_TOKEN), array_join(written, "")).alias("formatted"),
        sort_array(collect_list(when(role == "assistant", span))).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of each turn, from the formatted text alone."""

    def read(turn: Column) -> Column:
        between_marks = split(turn, _regex_alternation(CONTROL_STRINGS))
        role = unescape(between_marks[1])
        for name, (opening, _) in ROLE_MARKERS.items():
            role = when(turn.startswith(opening), name).otherwise(role)
        return struct(
            role.alias("role"), unescape(element_at(between_marks, -2)).alias("text")
        )

    pieces = split(formatted, f"(?={_regex_alternation(_OPENING_MARKERS)})")
    return transform(F.filter(pieces, lambda _, place: place > 0), read)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each loss span."""

    def cut(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                substring(data, span.start + 1, span.length).cast("string")
            ),
        )

    # As the variable of a function, the text is turned into bytes once and not once per span.
    return transform(array(formatted.cast("binary")), cut)[0]
