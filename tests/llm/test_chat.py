"""Tests that conversations round-trip through token IDs and that the loss mask covers only the training targets.

All conversation turns are synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwake.llm.chat import ChatTemplate, format_conversations, parse_conversations
from logwake.options import OptionError
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURN, TEXT, END = 50257, 50258, 50259


def round_trip_conversations(
    turns_df, tokenizer_path, template=ChatTemplate(), **options
):
    formatted_df = format_conversations(turns_df, tokenizer_path, template, **options)
    return (
        parse_conversations(formatted_df, tokenizer_path, template)
        .orderBy("conv_id", "part")
        .collect()
    )


@pytest.mark.parametrize("learns_turn_end", [False, True])
def test_segments_are_encoded_separately_and_concatenated(
    spark, byte_bpe, learns_turn_end
):
    segments = Tokenizer.from_file(byte_bpe).encode_batch(
        ["user", "Hi ", "assistant", " Hello there"]
    )
    user_ids, question_ids, assistant_ids, answer_ids = (
        segment.ids for segment in segments
    )
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", " Hello there"), (1, 0, "user", "Hi ")], TURNS_SCHEMA
    )
    (row,) = format_conversations(
        turns_df, byte_bpe, ChatTemplate(learns_turn_end=learns_turn_end)
    ).collect()
    prompt_ids = [TURN, *user_ids, TEXT, *question_ids, END, TURN, *assistant_ids, TEXT]
    assert row.ids == [*prompt_ids, *answer_ids, END]
    assert row.loss_mask == [False] * len(prompt_ids) + [True] * len(answer_ids) + [
        learns_turn_end
    ]


def test_texts_round_trip_without_special_token_injection(spark, byte_bpe):
    rng = random.Random(0)
    fragments = [
        "\\",
        "<",
        "turn>",
        "<turn>",
        "</turn>",
        "<text>",
        "<|endoftext|>",
        "<\\/turn>",
        "\n",
        " ",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 50_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    turns = [
        (index, turn, role, text)
        for index, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"] * 2)
    ]
    for row, text in zip(
        round_trip_conversations(spark.createDataFrame(turns, TURNS_SCHEMA), byte_bpe),
        texts,
        strict=True,
    ):
        text = text or ""
        assert row.turns == [(text, text), ("assistant", text)] * 2
        assert row.loss_text == text * 2
        assert [token_id for token_id in row.ids if token_id >= 50256] == [
            TURN,
            TEXT,
            END,
        ] * 4
        assert list(
            map(row.formatted.count, ["<turn>", "<text>", "</turn>", "<|endoftext|>"])
        ) == [4, 4, 4, 0]


def test_splits_long_conversation_into_parts(spark, byte_bpe):
    long_conversation = [
        (1, turn * 7, "assistant", f"{turn:03}") for turn in range(50)
    ] + [(1, None, "assistant", "z")] * 45
    turns_df = spark.createDataFrame(
        [*reversed(long_conversation), (2, 0, "user", "short")], TURNS_SCHEMA
    )
    rows = round_trip_conversations(turns_df, byte_bpe, turns_per_part=10)
    parts = [(row.conv_id, row.part, len(row.turns)) for row in rows]
    assert parts == [*((1, part, 10) for part in range(9)), (1, 9, 5), (2, 0, 1)]
    assert [row.n_parts for row in rows] == [10] * 10 + [1]
    assert "".join(row.loss_text for row in rows) == "".join(
        text for *_, text in long_conversation
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, byte_bpe):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: F.lit(3) for name in ("part", "key", "ids")}
    )
    (row,) = round_trip_conversations(turns_df, byte_bpe)
    assert (row.conv_id, row.part, row.n_parts, row.loss_text) == (None, 0, 1, "")
    assert row.turns == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert round_trip_conversations(turns_df.limit(0), byte_bpe) == []
    nulls_df = spark.createDataFrame(
        [(None, None)], "ids array<int>, loss_mask array<boolean>"
    )
    assert parse_conversations(nulls_df, byte_bpe).collect() == [
        (None, None, [], "", "")
    ]


def test_rejects_ambiguous_templates():
    with pytest.raises(OptionError):
        ChatTemplate(turn_end="<turn>")
