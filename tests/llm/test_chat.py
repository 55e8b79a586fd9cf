"""Tests for chat message reconstruction and templating. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from strongroom.llm.chat_events import reconstruct_messages
from strongroom.llm.chat_template import (
    CONTROL_STRINGS,
    extract_loss_texts,
    parse_turns,
    render_conversations,
)
from tests.llm.corpus import table, sort_rows

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_replay(events: list[tuple]) -> list[tuple]:
    texts = {}
    for conv_id, _, turn, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        key = conv_id, turn, role
        if kind in ("message", "edit", "regenerate"):
            texts[key] = text or ""
        elif kind == "delete":
            texts[key] = None
        elif kind == "delta" and texts.get(key, "") is not None:
            texts[key] = texts.get(key, "") + (text or "")
    return sort_rows((*key, text) for key, text in texts.items() if text is not None)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_reconstruction_matches_reference_replay(request, session):
    rng, events = random.Random(0), []
    kinds = ["message", "edit", "regenerate", "delete", "ping", None, *["delta"] * 8]
    for seq in range(1500):
        conv_id = rng.choice([0, None, *range(1, 60)] if seq % 2 else [0])
        turn = rng.choice([0, 1, 2, None])
        role = "assistant" if turn == 1 else "user"
        text = rng.choice([None, "", "a", f"{seq} "])
        events += [(conv_id, seq, turn, rng.choice(kinds), role, text)] * rng.randint(
            1, 2
        )
    rng.shuffle(events)
    messages = reconstruct_messages(
        table(request.getfixturevalue(session), events, EVENT_SCHEMA)
    )
    assert sort_rows(messages.collect()) == reference_replay(events)


def test_reconstruction_handles_tied_and_null_sequence_numbers(spark):
    events = [
        (1, 5, 0, "delta", None, "c"),
        (1, 5, 0, "delta", "assistant", "b"),
        (1, 5, 0, "regenerate", None, "a"),
        (1, None, 0, "message", "user", "first"),
    ]
    assert reconstruct_messages(table(spark, events, EVENT_SCHEMA)).collect() == [
        (1, 0, "assistant", "abc")
    ]


def test_template_renders_expected_output(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "a\\b"),
        (1, None, "tool", None),
    ]
    (row,) = render_conversations(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert (
        row.formatted == r"<s>[INST]a\\b[/INST][ANS]é<\/s></s>[ROLE]tool[TEXT][/ROLE]"
    )
    assert row.loss_spans == [(25, 7)]
    parts = render_conversations(
        table(spark, rows[:2], MESSAGE_SCHEMA), turns_per_row=2
    ).orderBy("part")
    assert [row.formatted[:8] for row in parts.collect()] == ["<s>[INST", "<s>[ANS]"]


def test_template_round_trips_arbitrary_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "𝒳",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]\\", "", None]
    rows = [
        (
            n % 40,
            n // 80,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for n in range(400)
    ]
    rows += [
        (None, 0, "assistant", "é[" * 100_000),
        *[(None, 1, "assistant", None)] * 2,
    ]
    rendered_df = render_conversations(table(spark, rows, MESSAGE_SCHEMA))
    text = col("formatted")
    spans = col("loss_spans")
    parsed_rows = rendered_df.select(
        "conv_id", parse_turns(text), extract_loss_texts(text, spans)
    ).collect()
    assert len(parsed_rows) == 41
    for conv_id, turns, loss_texts in parsed_rows:
        expected_turns = sorted(
            (row[1], row[2] or "", row[3] or "") for row in rows if row[0] == conv_id
        )
        assert turns == [(role, content) for _, role, content in expected_turns]
        assert loss_texts == [
            content for _, role, content in expected_turns if role == "assistant"
        ]


def test_empty_event_log_produces_no_conversations(spark):
    assert (
        render_conversations(
            reconstruct_messages(table(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )
