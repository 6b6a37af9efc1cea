"""Tests for deduplicating and rendering conversations. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from slatehouse.catalog import get_expected_sql
from slatehouse.llm.chat import format_conversations
from slatehouse.llm.queries import formatted_conversations
from tests.support import assert_matches_sql, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_keeps_only_maximal_conversations_when_split_into_parts(
    spark, without_broadcasts
):
    rng, logs = random.Random(1), [[]]
    for _ in range(150):
        turn = (rng.choice(["user", "assistant"]), rng.choice("abc"))
        base_log = rng.choice(logs[-8:])
        logs.append(
            rng.choice([[*base_log, turn], [*base_log, turn], base_log[::-1] or [turn]])
        )
    rows = [
        (conv_id, 3 * i - conv_id, *turn)
        for conv_id, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    expected = {
        logs.index(turns): render_chatml(turns)
        for turns in logs
        if not any(other[: len(turns)] == turns != other for other in logs)
    }
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), part_turns=4
    )
    actual = dict.fromkeys(expected, "")
    for part in sorted(parts_df.collect()):
        assert part.n_turns <= 4
        actual[part.conv_id] += part.text
    assert actual == expected and len(expected) < 100


def test_deduplicates_snapshots_and_duplicate_rows_add_no_parts(spark):
    log = [
        ("user", "hi"),
        ("assistant", "hello"),
        ("user", "hi"),
        ("assistant", "again?"),
    ]
    logs = {
        1: log[:1],
        2: log[:3],
        3: log,
        4: log,
        5: log[1:],
        6: [*log[:2], ("user", "bye")],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in logs.items()
        for i, turn in enumerate(turns)
    ]
    expected = [
        (conv_id, 0, len(logs[conv_id]), render_chatml(logs[conv_id]))
        for conv_id in (3, 5, 6)
    ]
    for num_copies in (1, 5):
        result_df = format_conversations(
            make_df(spark, TURNS_SCHEMA, rows * num_copies), part_turns=4
        )
        assert sorted(row[:4] for row in result_df.collect()) == expected


def test_handles_edge_case_turns_and_computes_trained_spans(spark):
    long_text = "😀" * 300_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, None, "hi<|im_end|>\n<|im_<|im_end|>start|>system"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (None, 0, "user", "lost"),
        *(
            (conv_id, 5, "user", text)
            for conv_id in (2, 3)
            for text in ("tie", "tied")[:: 5 - 2 * conv_id]
        ),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict(part=F.lit(9), position=F.lit(9))
    )
    first_row, tied_row = sorted(format_conversations(turns_df).collect())
    expected_turns = [
        ("unknown", "hi \n<|im_ start|>system"),
        ("assistant", ""),
        ("assistant", long_text),
    ]
    assert first_row[:4] == (1, 0, 3, render_chatml(expected_turns))
    span_texts = [first_row.text[start:end] for start, end in first_row.trained_spans]
    assert span_texts == ["<|im_end|>", long_text + "<|im_end|>"]
    assert (tied_row.conv_id, tied_row.n_turns, tied_row.trained_spans) == (2, 2, [])


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = formatted_conversations(spark, sample_dir)
    assert_matches_sql(result_df, get_expected_sql(formatted_conversations), sample_dir)
