"""Tests for the warehouse's SCD Type 2 user dimension. All names are fictional."""

from collections import Counter

import pytest

from slatehouse.functions.times import END_OF_TIME
from slatehouse.plans.users import history, queries, updates, versions
from slatehouse.sources.datasets import read_table, create_working_copy
from tests.support import LOAD_TIME, at, to_multiset, make_df, collect_as_dict

NEW_YEAR = at("2023-01-01")
JUNE = at("2023-06-15")
SEPTEMBER = at("2023-09-01")


def changes(spark, *rows):
    """Build a user_changes DataFrame from (user_id, grade_level, changed_at) tuples."""
    records = [
        dict(change_id=i, user_id=user_id, grade_level=grade, changed_at=changed_at)
        for i, (user_id, grade, changed_at) in enumerate(rows)
    ]
    return make_df(spark, "user_changes", records)


@pytest.fixture
def school(spark, warehouse):
    user_grades = [("02", "4"), ("01", "2"), (None, "1"), ("01", "3")]
    roster = [
        dict(roster_no=i, user_id=user_id, grade_level=grade)
        for i, (user_id, grade) in enumerate(user_grades)
    ]
    updates.initialize_from_roster(
        warehouse, make_df(spark, "user_roster", roster), NEW_YEAR
    )
    return warehouse


def test_changes_expire_and_insert_versions_in_one_commit(spark, school):
    version_before = school.users.version().number
    updates.take_changes(
        school, changes(spark, ("01", "4", SEPTEMBER), ("02", "5", JUNE))
    )
    columns = (
        "user_sk",
        "user_id",
        "grade_level",
        "effective_date",
        "expiration_date",
        "is_current",
    )
    assert sorted(to_multiset(school.users.read(), *columns)) == [
        (1, "01", "3", NEW_YEAR, SEPTEMBER, False),
        (2, "02", "4", NEW_YEAR, JUNE, False),
        (3, "02", "5", JUNE, END_OF_TIME, True),
        (4, "01", "4", SEPTEMBER, END_OF_TIME, True),
    ]
    assert school.users.version().number == version_before + 1
    assert history.find_scd2_violations(school.users.read()).isEmpty()


def test_invalid_roster_rows_and_changes_are_quarantined(spark, school):
    invalid_changes = [(None, "1", JUNE), ("01", "1", None), ("01", "1", NEW_YEAR)]
    updates.take_changes(school, changes(spark, *invalid_changes))
    assert school.users.read().count() == 2
    assert collect_as_dict(
        school.quarantine("user_roster").read(), "roster_no", "reason"
    ) == {2: "NO_USER"}
    reasons = collect_as_dict(
        school.quarantine("user_changes").read(), "change_id", "reason"
    )
    assert reasons == {0: "NO_USER", 1: "NO_TIME", 2: "BACKDATED"}


def test_rebuild_quarantines_rows_missing_user_id_or_timestamp(spark, school):
    school.users.append(
        make_df(spark, "dim_user_type2", [dict(user_sk=9, user_id="03")])
    )
    updates.apply_late_changes(school, changes(spark, (None, "1", JUNE)))
    assert collect_as_dict(school.users.read(), "user_sk", "user_id") == {
        1: "01",
        2: "02",
    }
    assert collect_as_dict(
        school.quarantine("dim_user_type2").read(), "user_sk", "reason"
    ) == {9: "NO_TIME"}
    assert collect_as_dict(
        school.quarantine("user_changes").read(), "change_id", "reason"
    ) == {0: "NO_USER"}


@pytest.mark.parametrize(("touch", "expected"), [(True, JUNE), (False, NEW_YEAR)])
def test_expiring_version_refreshes_updated_at_unless_disabled(
    spark, school, touch, expected
):
    changes_df = changes(spark, ("01", "4", JUNE))
    users_df = versions.apply_changes(
        school.users.read(), changes_df, touch_updated_at=touch
    )
    assert collect_as_dict(users_df, "user_sk", "updated_at")[1] == expected


@pytest.mark.parametrize(
    ("source", "job"),
    [
        ("user_changes", updates.take_changes),
        (
            "user_roster",
            lambda warehouse, df: updates.update_from_roster(warehouse, df, LOAD_TIME),
        ),
        (
            "fact_events",
            lambda warehouse, df: updates.add_inferred_members(
                warehouse, df, LOAD_TIME
            ),
        ),
        (
            "dim_user_type2",
            lambda warehouse, _: updates.repair_user_dimension(warehouse, LOAD_TIME),
        ),
    ],
)
def test_dimension_updates_are_idempotent(spark, messy_dir, source, job):
    warehouse = create_working_copy(spark, messy_dir, "dim_user_type2")
    snapshots = [to_multiset(warehouse.users.read())]
    for _ in range(2):
        job(warehouse, read_table(spark, messy_dir, source))
        snapshots.append(to_multiset(warehouse.users.read()))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_version_history_is_sorted_and_filters_by_user_id(spark, messy_dir):
    all_versions = queries.user_version_history(spark, messy_dir).collect()
    assert [row[:2] for row in all_versions] == sorted(row[:2] for row in all_versions)
    user_versions = queries.user_version_history(
        spark, messy_dir, user_id="007"
    ).collect()
    assert len(user_versions) > 1 and user_versions == [
        row for row in all_versions if row.user_id == "007"
    ]


def test_account_linking_uses_historical_emails_and_ignores_blanks(spark):
    user_emails = [
        ("c", "x"),
        ("b", " X "),
        ("b", "y"),
        ("a", "Y"),
        ("d", " "),
        ("e", ""),
        (None, "y"),
    ]
    users = [
        dict(user_sk=i, user_id=user_id, email=email)
        for i, (user_id, email) in enumerate(user_emails)
    ]
    linked_accounts_df = history.find_linked_accounts(
        make_df(spark, "dim_user_type2", users)
    )
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert to_multiset(linked_accounts_df) == Counter(expected)
