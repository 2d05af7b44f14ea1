"""Tests for chat formatting and auditing. All chat turns are synthetic."""

import hashlib
import random
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, lit, size

from hexdemand.llm.chat import (
    audit_chats,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from hexdemand.llm.tables import SCHEMAS
from tests.llm.support import assert_no_python_udfs, generate_prose
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = SCHEMAS["conversations"]
ADVERSARIAL_FRAGMENTS = [
    *"<|\\>\n$😀a",
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<|newline|>",
    "<\\|",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_example_conversation(spark):
    turns = [
        (1, 2, "assistant", "Or <|im_end|>"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "Yes"),
        (1, 3, "user", None),
    ]
    assert collect_sorted_rows(
        format_chats(create_dataframe(spark, turns, TURNS_SCHEMA))
    ) == [
        (
            1,
            0,
            3,
            "<|im_start|>user\n😀?<|im_end|>\n"
            "<|im_start|>assistant\nYes<|im_sep|>Or <\\|im_end|><|im_end|>\n"
            "<|im_start|>user\n<|im_end|>\n",
            [{"start": 52, "length": 3}, {"start": 65, "length": 14}],
            None,
        )
    ]


def test_adversarial_text_and_roles_cannot_inject_turns(spark):
    rng = random.Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(rng.randint(1, 6))] for _ in range(400)]
    turns = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted_col = col("formatted")
    parsed_df = format_chats(
        create_dataframe(spark, turns, TURNS_SCHEMA).repartition(3)
    ).select(
        "conv_id",
        "formatted",
        parse_turns(formatted_col),
        extract_loss_texts(formatted_col, col("loss_spans")),
    )
    assert_no_python_udfs(parsed_df)
    for conv_id, formatted, parsed_turns, loss_texts in parsed_df.collect():
        chat = chats[conv_id]
        assert list(map(tuple, parsed_turns)) == chat
        assert loss_texts == [text for role, text in chat if role == "assistant"]
        assert formatted.count("<|im_start|>") == len(
            list(groupby(role for role, _ in chat))
        )


def test_splits_long_conversation_into_parts(spark):
    turns = create_dataframe(
        spark, [(1, i, "user", "a") for i in range(3000)], TURNS_SCHEMA
    )
    parts = format_chats(turns).select("part", size(parse_turns(col("formatted"))))
    assert collect_sorted_rows(parts) == [(0, 1024), (1, 1024), (2, 952)]


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_unsplit_conversation(spark, turns_per_part):
    rng = random.Random(2)
    rows = [
        (
            conv_id,
            i,
            rng.choice(["assistant", "assistant", None, "a\n<|"]),
            rng.choice(ADVERSARIAL_FRAGMENTS),
        )
        for conv_id in range(30)
        for i in range(conv_id)
    ]
    turns = create_dataframe(spark, rows + rows[::5] * 4, TURNS_SCHEMA)
    loss_texts_col = extract_loss_texts(col("formatted"), col("loss_spans")).alias(
        "masked"
    )

    def concat_parts(chats) -> dict:
        conversations = {}
        for part in sorted(chats.select("*", loss_texts_col).collect()):
            text, n_messages, loss_texts = conversations.get(part.conv_id, ("", 0, []))
            text = text + part.formatted
            n_messages = n_messages + part.n_messages
            conversations[part.conv_id] = (text, n_messages, loss_texts + part.masked)
        return conversations

    assert concat_parts(
        format_chats(turns, turns_per_part=turns_per_part)
    ) == concat_parts(format_chats(turns))
    assert collect_sorted_rows(
        audit_chats(turns, turns_per_part=turns_per_part)
    ) == collect_sorted_rows(audit_chats(turns))


def test_turn_number_gaps_do_not_split_conversation(spark):
    turns = create_dataframe(
        spark, [(1, i, "user", "a") for i in (-5, 0, 10**12, None)], TURNS_SCHEMA
    )
    assert collect_sorted_rows(
        format_chats(turns), "conv_id", "part", "n_messages"
    ) == [(1, 0, 1)]


def test_splits_tied_duplicate_and_unnumbered_turns_into_fixed_size_parts(spark):
    ordered_turns = [
        *[(0, "user", f"{'x' * 70}{i:03}") for i in range(130)],
        *[(1, "assistant", "again")] * 345,
        *[(None, "user", f"{i:03}") for i in range(250)],
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 7) for turn in ordered_turns]
    random.Random(1).shuffle(rows)
    chats = format_chats(
        create_dataframe(spark, rows, TURNS_SCHEMA).repartition(3), turns_per_part=100
    )
    assert_no_python_udfs(chats)
    parsed_turns = parse_turns(col("formatted"), col("continued_role"))
    parts = chats.select("conv_id", "part", parsed_turns).collect()
    assert len(parts) == 16
    assert {
        (conv_id, part): list(map(tuple, turns)) for conv_id, part, turns in parts
    } == {
        (conv_id, part): [turn[1:] for turn in turns]
        for conv_id in (None, 7)
        for part, turns in enumerate(batched(ordered_turns, 100))
    }


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_edge_case_turns_round_trip_in_order(spark, turns_per_part):
    long_text = generate_prose(1, 100_000)
    ordered_turns = {
        None: [(0, "user", "a"), (5, "assistant", "b")],
        0: [(-1, None, "c"), (0, "assistant", None), (None, "user", "e")],
        1: [(1, "assistant", "d"), (1, "assistant", "d")],
        2: [
            (7, "assistant", "z"),
            (7, "user", "x"),
            (7, "user", "y"),
            (8, "assistant", long_text),
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    conflicting_columns = {
        name: lit(0) for name in ("part", "turns", "messages", "formatted", "count")
    }
    turns = create_dataframe(spark, rows[::-1], TURNS_SCHEMA).withColumns(
        conflicting_columns
    )

    expected = []
    for conv_id, conv_turns in ordered_turns.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    audit = audit_chats(turns, turns_per_part=turns_per_part)
    assert collect_sorted_rows(audit.drop("formatted_chars", "n_messages")) == expected


def test_hashes_large_conversations_incrementally(small_batches):
    roles = ["user", "assistant"]
    chats = {
        conv_id: [(roles[i % 2], f"😀 {conv_id} {i}") for i in range(n_turns)]
        for conv_id, n_turns in {None: 90, 1: 2, 2: 5, 3: 101, 4: 70}.items()
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    turns = create_dataframe(small_batches, rows[::-1], TURNS_SCHEMA)
    incremental_audit = audit_chats(turns, turns_per_part=2, max_gathered_bytes=200)
    assert "MapInArrow" in get_physical_plan(incremental_audit)
    assert collect_sorted_rows(
        incremental_audit, "conv_id", "turns_sha256", "loss_sha256"
    ) == [
        (
            conv_id,
            sha256("".join(f"{role}\n{text}\n" for role, text in chat)),
            sha256("".join(text for _, text in chat[1::2])),
        )
        for conv_id, chat in chats.items()
    ]

    native_audit = audit_chats(turns, turns_per_part=2)
    assert_no_python_udfs(native_audit)
    assert collect_sorted_rows(native_audit) == collect_sorted_rows(incremental_audit)


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(create_dataframe(spark, [], TURNS_SCHEMA)).collect() == []
