"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lotline.llm.chat import (
    ChatTemplate,
    conversation_digests,
    build_prefix_examples,
    trainable_text,
)
from tests.llm.corpus import (
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", "|", ">", reserved=())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_earlier_turns_as_prefix(spark):
    messages = [
        ("system", "s"),
        ("user", "é"),
        ("assistant", "a>"),
        ("assistant", None),
        ("user", "bye"),
    ]
    turns_df = spark.createDataFrame(
        [(1, turn, *row) for turn, row in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    examples_df = build_prefix_examples(
        with_conflicting_columns(turns_df), SHORT_TEMPLATE
    ).withColumn("trained", trainable_text(SHORT_TEMPLATE))
    assert collect_sorted_tuples(
        examples_df,
        "n_turns",
        "is_last",
        "formatted",
        "loss_start",
        "loss_end",
        "trained",
    ) == [
        (3, False, "<system|s><user|é><assistant|a&3;>", 29, 33, "a>"),
        (4, True, "<system|s><user|é><assistant|a&3;><assistant|>", 45, 45, ""),
    ]
    assert "Python" not in get_physical_plan(examples_df)


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "assistant", "lost")], TURNS_SCHEMA
    )
    assert collect_sorted_tuples(
        build_prefix_examples(turns_df, SHORT_TEMPLATE, keep_tail=True),
        "formatted",
        "loss_start",
        "loss_end",
    ) == [("<|c><user|a><user|a><user|b><user|z>", 35, 35)]
    assert build_prefix_examples(turns_df).isEmpty()
    assert conversation_digests(
        build_prefix_examples(turns_df.limit(0), keep_tail=True)
    ).isEmpty()


def test_escaping_removes_control_strings_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.control_strings,
        "&",
        ";",
        "0",
        "1",
        "&0;",
        "&1;",
        "<",
        "/",
        "s>",
        "<|im_",
        "end|>",
        "\n",
    ]
    texts_df = spark.createDataFrame(
        [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)], "text string"
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in collect_sorted_tuples(
        texts_df.select("text", escaped_col, template.unescape(escaped_col))
    ):
        assert unescaped == text and not any(
            control in escaped for control in template.control_strings
        )


def test_rejects_control_string_resembling_escape_sequence():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("&amp;",))


def test_conversations_round_trip_through_prefix_examples(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_dir, "conversations")
    ]
    rows += [
        (-1, turn, ("user", "assistant")[turn % 2], f"{turn}<|im_end|></s>[INST] &1;")
        for turn in range(301)
    ]
    rows += [(-2, 0, "assistant", "long " * 500_000)]
    expected = {}
    for conv_id, turns in groupby(sorted(rows), key=lambda row: row[0]):
        turns = [(role, text) for *_, role, text in turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
            len(loss_text),
            sha256(loss_text),
        )
    digests_df = conversation_digests(
        build_prefix_examples(spark.createDataFrame(rows, TURNS_SCHEMA), keep_tail=True)
    )
    assert (
        collect_by_key(
            digests_df,
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
        )
        == expected
    )
