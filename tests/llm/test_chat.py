"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hazeline.llm import chat, queries
from hazeline.llm.chat import (
    Turn,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    parse_conversations,
    render_turns,
)
from tests.llm.support import table_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            "<",
            "\\",
            "|im_end|>",
            "|im_start|>",
            "|endoftext|>",
            "\n",
            "%0A",
            "assistant",
            "é",
        ]
    ),
    max_size=8,
).map("".join)


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest


def test_only_conflicting_content_is_escaped():
    rendering = render_turns(
        [Turn("user", r"a <| b \n"), Turn("assistant", "<|im_end|>")]
    )
    assert (
        rendering.text
        == "<|im_start|>user\na <| b \\n<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert rendering.n_escaped == 1


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.builds(Turn, ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT),
        max_size=4,
    )
)
def test_adversarial_content_cannot_inject_or_drop_turns(turns):
    text, spans, _ = render_turns(turns)
    assert parse_turns(text) == turns and "<|endoftext|>" not in text
    assert text.count(chat.TURN_START) == text.count(chat.TURN_END) == len(turns)
    assert [chat.unescape(text[start:end]) for start, end in spans] == [
        turn.text for turn in turns if turn.role == "assistant"
    ]


@pytest.mark.parametrize(
    "broken",
    ["x", "<|im_start|>a\nb", "<|im_start|>a<|im_end|>\n", "<|im_start|>a\n<|im_end|>"],
)
def test_parser_rejects_malformed_input(broken):
    assert parse_turns(broken) is None


def test_formats_edge_case_rows_and_long_conversations(spark):
    edge_case_rows = [
        (1, -1, "system", "s"),
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    edge_case_rows += [
        (1, 1, "assistant", "b"),
        (1, 1, "user", "a"),
        (1, None, "assistant", "é" * 2_000_000),
    ]
    long_conv_rows = [
        (None, turn, "assistant", f"<|im_end|>{turn}") for turn in range(40)
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame((edge_case_rows + long_conv_rows)[::-1], TURNS_SCHEMA),
        "origin",
        "segment",
        "whole",
    )
    formatted_df = format_conversations(turns_df, turns_per_segment=3).checkpoint()
    expected = {
        rows[0][0]: [(role or "", text or "") for _, _, role, text in rows]
        for rows in (edge_case_rows, long_conv_rows)
    }

    assert max(row.n_turns for row in formatted_df.select("n_turns").collect()) == 3
    actual = {
        row.conv_id: tuple(row)[1:5]
        for row in compute_conversation_digests(formatted_df).collect()
    }
    assert actual == {
        conv_id: compute_digests(turns) for conv_id, turns in expected.items()
    }
    parsed_df = (
        parse_conversations(formatted_df)
        .filter("conv_id IS NULL")
        .orderBy("segment", "position")
    )
    assert [(row.role, row.text) for row in parsed_df.collect()] == expected[None]
    assert (
        compute_conversation_digests(format_conversations(turns_df.limit(0))).collect()
        == []
    )


def test_short_conversation_is_one_segment_regardless_of_turn_numbers(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (-5, 1000, 10**12, None)]
    (actual,) = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()
    assert (actual.whole, actual.segment) == (True, 0)
    assert [turn.text for turn in parse_turns(actual.text)] == [row[3] for row in rows]


@pytest.mark.parametrize("text", ["string(id)", "'again'"])
def test_skewed_conversation_with_tied_or_duplicate_turns_is_spread_across_partitions(
    spark, nothing_is_small, text
):
    turns_df = spark.range(12_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, NULL, id) AS conv_id",
        "0L AS turn",
        "'assistant' AS role",
        f"{text} AS text",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        formatted_df = format_conversations(turns_df).checkpoint()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    partition_sizes_df = formatted_df.groupBy(spark_partition_id()).agg(
        F.sum("n_turns").alias("turns")
    )
    assert max(row.turns for row in partition_sizes_df.collect()) <= 1500
    expected = sorted(
        ("assistant", row.text) for row in turns_df.filter("conv_id IS NULL").collect()
    )
    assert tuple(
        compute_conversation_digests(formatted_df).filter("conv_id IS NULL").first()
    )[1:5] == compute_digests(expected)


def test_digests_format_each_conversation_once(spark, small_data_dir):
    digests_df = compute_conversation_digests(
        queries.formatted_conversations(spark, small_data_dir)
    )
    assert (
        digests_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 4
    )


def test_query_formats_every_conversation(spark, data_dir):
    conversations = defaultdict(list)
    for row in sorted(
        table_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    actual = compute_conversation_digests(
        queries.formatted_conversations(spark, data_dir)
    ).collect()
    assert {row.conv_id: tuple(row)[1:5] for row in actual} == {
        k: compute_digests(v) for k, v in conversations.items()
    }
