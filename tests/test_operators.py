"""Test the operators against plain Python reference results, with hot keys, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatehouse.functions.times import END_OF_TIME
from slatehouse.operators import keyed, ordering, shape
from slatehouse.operators.graph import connected_components, page_rank
from slatehouse.operators.intervals import join_valid_versions, build_timeline
from slatehouse.operators.merge import merge
from slatehouse.operators.overlap import count_cooccurrences, with_item_counts
from slatehouse.operators.sessions import build_activity_spans, merge_spans
from tests.support import at, to_multiset, make_df, collect_as_dict

VERSIONS_SCHEMA = (
    "sk bigint, key string, effective_date timestamp_ntz, expiration_date timestamp_ntz"
)
KEYS = ["hot"] * 6 + ["a", "b", ""]
GAP = timedelta(minutes=30)


def at_minute(minute):
    return at("2023-03-12 00:00") + timedelta(minutes=minute)


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    schema = "id int, a struct<`b.c`: struct<d: int>, tags: array<string>>"
    flat_df = shape.flatten(
        make_df(spark, schema, [(1, {"b.c": {"d": 2}, "tags": []}), (2, None)])
    )
    assert flat_df.columns == ["id", "a_b.c_d", "a_tags"]
    assert flat_df.collect() == [(1, 2, []), (2, None, None)]


def test_flatten_rejects_name_collision_and_rename_rejects_missing_column(spark):
    df = make_df(spark, "a_b int, a struct<b: int>", [])
    with pytest.raises(ValueError, match="a_b"):
        shape.flatten(df)
    with pytest.raises(ValueError, match="absent"):
        shape.rename(df, {"absent": "x"})


def test_conform_to_schema_matches_columns_by_name_or_position(spark):
    schema = StructType.fromDDL("n bigint, at timestamp_ntz")
    named_df = make_df(
        spark, "at string, extra int, n string", [("2023-01-01 00:00:00", 0, "7")]
    )
    positional_df = make_df(spark, "x int, y string", [(7, "2023-01-01 00:00:00")])
    assert shape.conform_to_schema(named_df, schema).collect() == [
        (7, at("2023-01-01"))
    ]
    assert shape.conform_to_schema(
        positional_df, schema, by_position=True
    ).collect() == [(7, at("2023-01-01"))]


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped_df = shape.update_where(
        df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")}
    )
    assert to_multiset(swapped_df) == Counter([(2, 1), (5, 6), (None, 7)])


def test_latest_per_key_returns_whole_rows_including_nulls(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), (None, 1, "z")]
    latest_df = keyed.latest_per_key(
        make_df(spark, "key string, no int, v string", rows), ["key"], "no"
    )
    assert to_multiset(latest_df) == Counter([("a", 2, None), (None, 1, "z")])


@pytest.mark.parametrize(("update", "insert"), list(product([True, False], repeat=2)))
def test_merge_overwrites_with_nulls_and_preserves_duplicates(spark, update, insert):
    target = make_df(
        spark, "key string, v int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    source = make_df(spark, "v int, key string", [(None, "a"), (5, "c")])
    expected = [("b", 3, "KEPT"), (None, 4, "KEPT")]
    expected += (
        [("a", None, "UPDATED")] * 2 if update else [("a", 1, "KEPT"), ("a", 2, "KEPT")]
    )
    expected += [("c", 5, "INSERTED")] if insert else []
    assert to_multiset(
        merge(target, source, ["key"], update=update, insert=insert)
    ) == Counter(expected)


def test_row_numbers_are_contiguous_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 3000)
    df = make_df(spark, "v int", [(v,) for v in values])
    numbered_df = ordering.with_row_number(df, ["v"], "no", start=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_as_dict(numbered_df, "no", "v") == dict(
        enumerate(sorted(values), start=2**40)
    )


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(2)
    values_by_key = defaultdict(list)
    for value in range(300):
        values_by_key[rng.choice(KEYS)].append(value)
    return values_by_key


def test_row_numbers_per_key_start_at_one(spark, sequences):
    df = make_df(
        spark, "key string, v int", [(k, v) for k in sequences for v in sequences[k]]
    )
    expected = {
        v: i for values in sequences.values() for i, v in enumerate(values, start=1)
    }
    assert (
        collect_as_dict(
            ordering.with_row_number_per_key(df, ["key"], ["v"], "no"), "v", "no"
        )
        == expected
    )


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_with_neighbours_finds_adjacent_rows_across_block_boundaries(
    spark, sequences, block_rows
):
    df = make_df(
        spark, "key string, v int", [(k, v) for k in sequences for v in sequences[k]]
    )
    result_df = ordering.with_neighbours(df, ["key"], ["v"], ["v"], block_rows)
    expected = Counter()
    for values in sequences.values():
        expected.update(
            zip([None, *values[:-1]], values, [*values[1:], None], strict=True)
        )
    assert to_multiset(result_df, "previous.v", "v", "next.v") == expected


@pytest.fixture(scope="module")
def clicks():
    rng = random.Random(3)
    return [
        (
            rng.choice(KEYS),
            at_minute(5 * rng.randrange(900)),
            rng.choice(["x", "y", None]),
        )
        for _ in range(600)
    ]


@pytest.mark.parametrize("slot_minutes", [1, 60, 100_000])
def test_consecutive_event_pairs_are_independent_of_time_bucket_size(
    spark, clicks, slot_minutes
):
    events_df = make_df(spark, "key string, time_stamp timestamp_ntz, v string", clicks)
    bucket_size = timedelta(minutes=slot_minutes)
    pairs_df = ordering.pair_consecutive_events(
        events_df, ["key"], ["v"], GAP, bucket_size
    )
    sorted_clicks = sorted({click for click in clicks if click[2] is not None})
    expected = [
        (a[0], a[1:], b[1:])
        for a, b in pairwise(sorted_clicks)
        if a[0] == b[0] and b[1] - a[1] <= GAP
    ]
    assert to_multiset(pairs_df) == Counter(expected)


def test_sessions_split_only_when_inactivity_exceeds_gap(spark, clicks):
    events_df = make_df(spark, "key string, time_stamp timestamp_ntz, v string", clicks)
    expected = []
    for key, time in sorted(click[:2] for click in clicks):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= GAP:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert to_multiset(
        merge_spans(build_activity_spans(events_df, ["key"], GAP), ["key"], GAP)
    ) == Counter(expected)


@pytest.fixture(scope="module")
def history():
    """Return short and open-ended versions, about 1,000 for one key, and events on their bounds."""
    rng, versions = random.Random(4), []
    for sk in range(1800):
        start = rng.randrange(2000)
        end = at_minute(start + rng.choice([-1, 0, 1, 5, 40, 700]))
        end = rng.choice([end] * 30 + [END_OF_TIME, None])
        versions.append((sk, rng.choice([*KEYS, None]), at_minute(start), end))
    versions += [
        (-1, "short", at_minute(0), at_minute(5)),
        (-2, "short", at_minute(5), END_OF_TIME),
    ]
    event_keys = [*KEYS, None, "x"]
    events = [
        (rng.choice(event_keys), at_minute(rng.randrange(-9, 3000))) for _ in range(300)
    ]
    events += [("short", at_minute(minute)) for minute in (-1, 0, 5, 6)]
    return versions, [(event_id, *event) for event_id, event in enumerate(events)]


def valid_versions(versions, key, time, closed=True):
    return [
        (start, sk)
        for sk, version_key, start, end in versions
        if key is not None and version_key == key and end and start <= time <= end
        if closed or time < end
    ]


@pytest.mark.parametrize(
    ("closed", "short_history"), list(product([True, False], [2, 10_000]))
)
def test_point_in_time_join_matches_every_valid_version(
    spark, history, closed, short_history
):
    versions, events = history
    joined_df = join_valid_versions(
        make_df(spark, "no int, key string, time_stamp timestamp_ntz", events),
        make_df(spark, VERSIONS_SCHEMA, versions),
        "key",
        closed=closed,
        short_history=short_history,
    )
    expected = [
        (event_id, sk)
        for event_id, key, time in events
        for _, sk in valid_versions(versions, key, time, closed) or [(None, None)]
    ]
    assert to_multiset(joined_df, "no", "sk") == Counter(expected)


@pytest.mark.parametrize("short_history", [0, 64, 10_000])
def test_timeline_join_returns_latest_valid_version_and_match_count(
    spark, history, short_history
):
    versions, events = history
    timeline_df = build_timeline(
        make_df(spark, VERSIONS_SCHEMA, versions),
        "key",
        "sk",
        short_history=short_history,
    )
    events_df = make_df(spark, "no int, key string, time_stamp timestamp_ntz", events)
    expected = [
        (
            (event_id, max(matches)[1], len(matches))
            if (matches := valid_versions(versions, key, time))
            else (event_id, None, None)
        )
        for event_id, key, time in events
    ]
    joined_df = join_valid_versions(events_df, timeline_df, "key")
    assert to_multiset(joined_df, "no", "sk", "matches") == Counter(expected)


def test_cooccurrence_counts_match_set_intersections(spark):
    rng = random.Random(5)
    items = ["a", "b", "c", "", "unheld"]
    rows = [(rng.randrange(60), rng.choice(items[:-1])) for _ in range(150)]
    item_users = {
        item: {user for user, user_item in rows if user_item == item} for item in items
    }
    expected = [
        (
            a,
            b,
            len(item_users[a] & item_users[b]),
            len(item_users[a]),
            len(item_users[b]),
        )
        for a, b in product(items[:-1], repeat=2)
    ]
    user_items_df = make_df(spark, "who int, item string", rows)
    assert to_multiset(
        with_item_counts(count_cooccurrences(user_items_df, ["who"], "item"))
    ) == Counter(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(6).sample(range(10_000), 400)
    chain, star, cycle, (isolated,) = (
        nodes[:300],
        nodes[300:390],
        nodes[390:399],
        nodes[399:],
    )
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star),
        *pairwise(cycle * 2),
        (isolated, isolated),
    ]
    components_df = connected_components(
        make_df(spark, "source int, target int", edges)
    )
    expected = {
        n: min(group)
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    }
    assert collect_as_dict(components_df, "node", "component") == expected


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_redistributes_score_of_dangling_nodes(spark, iterations):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 2),
        ("c", "end", 2),
    ]
    nodes = ["a", "b", "c", "end", "island"]
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / 5)
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    ranks_df = page_rank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "source string, target string, weight int", edges),
        iterations,
    )
    assert collect_as_dict(ranks_df, "node", "score") == pytest.approx(
        scores, rel=1e-12
    )
