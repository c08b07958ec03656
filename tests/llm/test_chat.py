"""Tests for chat example expansion. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from cohortspark.llm import chat
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, with_extra_columns


def make_turns_df(spark, rows):
    schema = "conv_id long, turn int, role string, text string"
    return create_local_dataframe(spark, rows, schema).repartition(3)


def parse_examples(examples_df):
    sorted_df = examples_df.sort("conv_id", "n_turns")
    columns = "conv_id", chat.parse_turns(F.col("text")), chat.trainable_text()
    return sorted_df.select(*columns).collect()


def test_creates_one_example_and_loss_mask_per_reply(spark):
    turns = zip(["user", "assistant"] * 3, ["Hi", "Hé😀", "And?", "No", "?"])
    examples_df = chat.expand_replies(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    assert_no_python_udfs(examples_df)
    first, second = examples_df.sort("n_turns").collect()
    assert (
        first.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé😀<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        2,
        4,
    )
    spans = [
        row.text[row.loss_start : row.loss_start + row.loss_length]
        for row in (first, second)
    ]
    assert spans == ["Hé😀", "No"]


def test_special_tokens_round_trip_without_injecting_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
        "$1",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS[1:], "<" + "\\" * 200_000 + "|", "long " * 200_000]
    rows = [(conv_id, 0, text[:99], text) for conv_id, text in enumerate(texts)]
    rows += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    assert parse_examples(chat.expand_replies(make_turns_df(spark, rows))) == [
        (conv_id, [(text[:99], text), ("assistant", text)], text)
        for conv_id, text in enumerate(texts)
    ]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (None, 0, None, "alone"),
    ]
    turns_df = with_extra_columns(
        make_turns_df(spark, rows), "n_turns", "body", "end", "targets", "transcript"
    )
    initial_turns = [("user", "a"), ("user", "b"), ("assistant", "")]
    answered = [(1, initial_turns, ""), (1, [*initial_turns, ("assistant", "")], "")]
    assert parse_examples(chat.expand_replies(turns_df)) == answered
    assert parse_examples(chat.expand_replies(turns_df, keep_unanswered=True)) == [
        (None, [("", "alone")], None),
        *answered,
        (1, [*initial_turns, ("assistant", ""), ("user", "late")], None),
    ]


def test_long_conversation_is_expanded_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(600)]
    examples_df = chat.expand_replies(make_turns_df(spark, rows))
    actual = examples_df.select(
        "n_turns", chat.trainable_text(), F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (i + 1, f"turn {i}") for i in range(1, 600, 2)
    ]
    assert len({row[2] for row in actual}) > 2


def test_empty_input_returns_no_rows(spark):
    assert chat.expand_replies(make_turns_df(spark, [])).collect() == []
