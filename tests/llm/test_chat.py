"""Tests for chat formatting. All chat turns are synthetic."""

import random

from meterwatch.llm import queries
from meterwatch.llm.chat import ChatTemplate, format_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def test_snapshot_deduplication_matches_brute_force_across_parts(table):
    rng = random.Random(5)
    chats = {
        conv_id: tuple(
            (rng.choice("uuua"), rng.choice("xxxy")) for _ in range(rng.randint(1, 8))
        )
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 3 + turn_index * (1 + conv_id % 2), *turn)
        for conv_id, chat in chats.items()
        for turn_index, turn in enumerate(chat)
    ]
    expected = {}
    for conv_id, chat in sorted(chats.items(), reverse=True):
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chats.values()
        ):
            text = "".join(f"<{role}:{content}>" for role, content in chat)
            expected[chat] = conv_id, len(chat), list(chats.values()).count(chat), text

    turns_df = table(rng.sample(rows, len(rows)) + rows[:50], SCHEMA)
    actual = {}
    for row in sorted(
        format_chats(turns_df, ChatTemplate("<", ":", ">"), turns_per_part=3).collect()
    ):
        key = row.conv_id, row.n_turns, row.n_copies
        actual[key] = actual.get(key, "") + row.text
    assert {(*key, text) for key, text in actual.items()} == set(expected.values())


def test_handles_nulls_ties_long_turns_and_column_name_collisions(table):
    long_answer = "😀 word " * 50_000
    rows = [
        (1, None, "assistant", long_answer),
        (1, 0, None, "hi"),
        (1, 1, "assistant", None),
        (2, 4, None, "hi"),
        (None, 0, "user", "lost"),
        *[
            (3, 0, "user", "a"),
            (3, 0, "user", "b"),
            (4, 0, "user", "b"),
            (4, 0, "user", "a"),
        ],
    ]
    turns_df = table([(*row, 1, 2) for row in rows], f"{SCHEMA}, part int, digest int")
    first, tied = sorted(format_chats(turns_df).collect())
    assert (first.conv_id, first.part, first.n_turns) == (1, 0, 3)
    assert first.text.startswith(
        "<|im_start|>unknown\nhi<|im_end|>\n<|im_start|>assistant\n<|im_"
    )
    loss_span_texts = [first.text[span.start : span.end] for span in first.loss_spans]
    assert loss_span_texts == ["<|im_end|>\n", f"{long_answer}<|im_end|>\n"]
    assert (tied.conv_id, tied.n_turns, tied.n_copies, tied.loss_spans) == (3, 2, 2, [])


def test_empty_input_returns_no_rows(table):
    assert format_chats(table([], SCHEMA)).collect() == []


def test_every_sample_turn_is_rendered(spark, data_dir):
    rendered = "".join(
        row.text for row in queries.formatted_chats(spark, data_dir).collect()
    )
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet").collect()
    assert all(f"{turn.role}\n{turn.text}<|im_end|>" in rendered for turn in turns)
