"""Tests for report behaviour the SQL comparison misses: row order and non-default parameters."""

from pathlib import Path

import pytest

from slatehouse import Warehouse
from slatehouse.catalog import discover_queries
from slatehouse.functions.times import END_OF_TIME, subtract_period
from slatehouse.plans.loading import upkeep
from slatehouse.plans.reports import activity, queries
from tests.support import at, to_multiset, event, make_df, collect_as_dict


def nulls_last_key(value):
    return (value is None, value)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.active_users_by_product, lambda row: -row[1]),
        (
            queries.events_per_user_product,
            lambda row: (nulls_last_key(row[1]), -row.event_count),
        ),
        (
            queries.events_by_user_verb_object,
            lambda row: (nulls_last_key(row[0]), -row.event_count),
        ),
        (
            queries.selected_events_by_product_month,
            lambda row: (
                -int(row.year_month.replace("-", "")),
                nulls_last_key(row.product_name),
            ),
        ),
    ],
)
def test_report_rows_are_sorted_in_documented_order(spark, messy_dir, query, order):
    sort_keys = [order(row) for row in query(spark, messy_dir).collect()]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_one_month_lookback_from_march_31_clamps_to_end_of_february(spark, warehouse):
    times = [
        "0001-01-01",
        "2023-02-27 23:59:59.999999",
        "2023-02-28",
        "2023-04-01",
        "9999-12-31",
    ]
    warehouse.fact.overwrite(
        make_df(spark, "fact_events", [event(time, time) for time in times])
    )

    def read_ids(*bounds):
        return sorted(
            key for (key,) in to_multiset(warehouse.fact.read_between(*bounds), "id")
        )

    start = subtract_period(at("2023-03-31"), months=1)
    assert read_ids(start) == times[2:]
    assert read_ids(start, at("2023-04-01")) == times[2:3]
    assert read_ids(None, start) == times[:2]


@pytest.fixture(scope="module")
def without_old_files(spark, tmp_path_factory):
    """Return the path of a warehouse with mismatched batch dates and a corrupt old partition."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("pruned")))
    mismatched_event = event(
        "a", "2023-01-30", user_id="u", product="art", batch_date="2001-01-01"
    )
    events = [mismatched_event] * 6 + [event("b", "2001-01-01")]
    warehouse.fact.overwrite(make_df(spark, "fact_events", events))
    products_df = make_df(
        spark, "dim_product", [{"product_sk": 1, "product_name": "art"}]
    )
    upkeep.bootstrap(warehouse, {"dim_product": products_df})
    for name in ("raw_events", "batch_manifest"):
        warehouse.table(name).overwrite(make_df(spark, name, []))
    (old_file,) = Path(warehouse.fact.path).rglob("event_day=2001-01-01/*.parquet")
    # Corrupt the file on purpose so that any scan of this partition fails.
    old_file.write_text("not Parquet")
    return warehouse.location


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("active_users_by_product", [("art", 1)]),
        ("events_per_user_product", [("u", "art", 6)]),
        ("events_by_user_verb_object", [("u", None, None, None, 6)]),
        ("top_users_by_product", [("art", 1, "u", 6)]),
        ("week_over_week_activity", [("art", 6, 0, 0, 1, 0)]),
        ("active_users_after_load", []),
        ("predict_disengaged_users", []),
    ],
)
def test_report_prunes_old_partitions_and_counts_rows_with_mismatched_batch_date(
    spark, without_old_files, name, expected
):
    assert discover_queries()[name](spark, without_old_files).collect() == expected


def test_forecast_prunes_old_partitions_and_counts_rows_with_mismatched_batch_date(
    spark, without_old_files
):
    forecast = discover_queries()["forecast_batch_volume"](spark, without_old_files)
    assert (
        collect_as_dict(forecast, "event_date", "actual_rows")[at("2023-01-30").date()]
        == 6
    )


@pytest.mark.parametrize(
    ("closed", "expected"), [(True, {"Old": 1, "New": 1}), (False, {"New": 1})]
)
def test_event_on_version_boundary_matches_both_versions_only_when_closed(
    spark, closed, expected
):
    versions = [
        ("Old", at("2023-01-01"), at("2023-01-05")),
        ("New", at("2023-01-05"), END_OF_TIME),
    ]
    users = [
        dict(user_id="u", last_name=name, effective_date=start, expiration_date=end)
        for name, start, end in versions
    ]
    report = activity.events_by_user_and_action(
        make_df(spark, "fact_events", [event("a", "2023-01-05", user_id="u")]),
        make_df(spark, "dim_verb", []),
        make_df(spark, "dim_object", []),
        make_df(spark, "dim_user_type2", users),
        closed=closed,
    )
    assert collect_as_dict(report, "last_name", "event_count") == expected


def test_active_user_threshold_is_exclusive_and_appears_in_column_name(spark):
    events = [event("e", "2023-01-05", user_id=user, product="art") for user in "aaabb"]
    products_df = make_df(
        spark, "dim_product", [{"product_sk": 1, "product_name": "art"}]
    )
    report = activity.active_users(
        make_df(spark, "fact_events", events), products_df, threshold=2
    )
    assert collect_as_dict(report, "product_name", "users_with_more_than_2_events") == {
        "art": 1
    }
