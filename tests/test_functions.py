from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from slatehouse.functions import text, times
from slatehouse.functions.labels import all_matching_labels, first_matching_label
from tests.messy_tables import INVALID_TIMESTAMPS
from tests.support import at, make_df


def evaluate(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def test_parse_event_time_accepts_one_to_six_fractional_digits(spark):
    inputs = [
        "2023-01-01 08:01:01.5",
        "2024-02-29 23:59:59.999999",
        "2023-03-12 02:30:00.00",
    ]
    assert evaluate(spark, times.parse_event_time, "string", inputs) == list(
        map(at, inputs)
    )


def test_parse_event_time_returns_null_for_invalid_input(spark):
    inputs = [
        *INVALID_TIMESTAMPS,
        "0000-01-01 00:00:00.0",
        "2023-01-01 00:00:60.0",
        "2023-1-01 00:00:00.0",
    ]
    assert set(evaluate(spark, times.parse_event_time, "string", inputs)) == {None}


def test_is_day_requires_valid_iso_date(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2023-2-01",
        "2023-02-01 ",
        "2023-02-01\n",
        "",
    ]
    assert evaluate(spark, times.is_day, "string", inputs) == [True] + [False] * 5


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.day_text, "2023-03-12"),
        (times.month_text, "2023-03"),
        (times.week_start, date(2023, 3, 6)),
        (times.hour_start, at("2023-03-12 02:00")),
    ],
)
def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(
    spark, function, expected
):
    assert evaluate(spark, function, "timestamp_ntz", [at("2023-03-12 02:30")]) == [
        expected
    ]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    timestamps = [
        "1969-12-31 23:30",
        "1969-12-31 23:59:59.9",
        "1970-01-01 00:00",
        "1970-01-01 00:30",
    ]
    buckets = evaluate(
        spark,
        lambda ts: times.time_bucket(ts, timedelta(minutes=30)),
        "timestamp_ntz",
        map(at, timestamps),
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 2]


def test_batch_of_file_returns_basename_before_first_underscore(spark):
    paths = ["a_b/2023-01-01_x_y.json", "plain.json", "a/_x", "a/"]
    batch_ids = evaluate(spark, text.batch_of_file, "string", paths)
    assert batch_ids == ["2023-01-01", "plain.json", "", ""]


def test_plain_spelling_only_lowercases_and_trims_spaces(spark):
    inputs = ["\N{NO-BREAK SPACE} ESPAÑOL ", "\tA b"]
    assert evaluate(spark, text.plain_spelling, "string", inputs) == [
        "español",
        "\ta b",
    ]


def test_labels_treat_null_condition_as_false(spark):
    def build_conditions(value):
        return {"big": value > 10, "positive": value > 0}

    values = [11, 1, None]
    first_labels = evaluate(
        spark,
        lambda value: first_matching_label(build_conditions(value), "other"),
        "int",
        values,
    )
    all_labels = evaluate(
        spark, lambda value: all_matching_labels(build_conditions(value)), "int", values
    )
    assert first_labels == ["big", "positive", "other"]
    assert all_labels == [["big", "positive"], ["positive"], []]
