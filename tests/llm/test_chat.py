"""Tests for conversation snapshot deduplication and rendering. All chat turns are synthetic."""

import hashlib
import random

from barvault.llm import chat
from barvault.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpora import to_multiset, table, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_drops_prefix_and_duplicate_conversations(spark, monkeypatch, join_strategy):
    monkeypatch.setattr(chat, "PART_TURNS", 4)
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    logs = [tuple(rng.choices(turn_choices, k=rng.randint(1, 9))) for _ in range(60)]
    logs += [log[: rng.randint(1, 9)] for log in logs] + [max(logs, key=len)] * 60
    rng.shuffle(logs)
    # Give duplicate conversations different turn numbers.
    rows = [
        (id_, id_ % 3 + n * (1 + id_ % 2), *turn)
        for id_, log in enumerate(logs)
        for n, turn in enumerate(log)
    ]
    turns = with_extra_columns(
        table(spark, rng.sample(rows, len(rows)) + rows[:50], TURNS_SCHEMA),
        "part turns copies left",
    )

    actual = {}
    for row in sorted(
        format_conversations(turns, ChatTemplate("[", "]", ";")).collect()
    ):
        actual[row.conv_id, row.copies] = (
            actual.get((row.conv_id, row.copies), "") + row.text
        )
    maximal_logs = {
        log
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }
    assert actual == {
        (logs.index(log), logs.count(log)): "".join(
            f"[{role}]{text};" for role, text in log
        )
        for log in maximal_logs
    }


def test_trained_spans_cover_assistant_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Héllo 😀"),
        ("assistant", "Hi"),
        ("user", "?"),
    ]
    messages.append(("assistant", "x" * 10**6))
    (row,) = format_conversations(
        table(spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA)
    ).collect()
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        f"{messages[n][1]}<|im_end|>\n" for n in (2, 4)
    ]


def test_handles_nulls_and_tied_turn_numbers(spark):
    rows = [
        (1, 0, None, "a"),
        (2, 0, "a", None),
        (3, 0, "a", ""),
        (None, 0, "user", "stray"),
    ]
    rows += [(4, 0, "user", "b"), (4, 0, "assistant", "c"), (4, None, "system", "d")]
    actual = format_conversations(
        table(spark, rows, TURNS_SCHEMA), ChatTemplate("[", "]", ";")
    )
    assert to_multiset(actual.select("conv_id", "n_turns", "text")) == to_multiset(
        [
            (1, 1, "[unknown]a;"),
            (2, 1, "[a];"),
            (3, 1, "[a];"),
            (4, 3, "[system]d;[assistant]c;[user]b;"),
        ]
    )


def test_timestamp_turn_numbers_do_not_split_conversation(spark):
    rows = [(1, 1_700_000_000_000 + 60_000 * n, "user", str(n)) for n in range(3)] + [
        (1, -5000, "system", "s")
    ]
    actual = format_conversations(
        table(spark, rows, TURNS_SCHEMA), ChatTemplate("[", "]", ";")
    )
    assert to_multiset(actual.select("part", "text")) == to_multiset(
        [(0, "[system]s;[user]0;[user]1;[user]2;")]
    )


def test_splits_turns_with_same_number_into_full_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 8)
    texts = sorted(
        map(str, range(50)), key=lambda text: hashlib.md5(text.encode()).hexdigest()
    )
    rows = [
        (conv_id, None, "user", text)
        for conv_id, messages in [(1, texts[:20]), (2, texts * 2)]
        for text in messages
    ]
    rows += [(3, 0, None, None)] * 30
    actual = format_conversations(
        table(spark, rows, TURNS_SCHEMA), ChatTemplate("[", "]", ";")
    )
    expected_parts = [
        (2, part, "".join(f"[user]{text};" for text in texts[8 * part : 8 * part + 8]))
        for part in range(7)
    ]
    assert to_multiset(actual.select("conv_id", "part", "text")) == to_multiset(
        [*expected_parts, (3, 0, "[unknown];")]
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []
