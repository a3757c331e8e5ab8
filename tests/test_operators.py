"""Compare generic operators with plain Python, using low skew thresholds to force hot keys."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, format_string, when

from tellerhouse.model import LONG, OPEN_END, TEXT, TIMESTAMP, schema
from tellerhouse.operators import graph, ordered
from tellerhouse.operators.asof import Lookup, as_of_join
from tellerhouse.operators.bloom import build_bloom_filter, apply_bloom_filter
from tellerhouse.operators.intervals import (
    composed,
    build_coverage_timeline,
    get_distinct_periods,
)
from tellerhouse.operators.skew import (
    join_summary,
    semi_join,
    hot_key_condition,
    anti_join,
)
from tellerhouse.storage import create_small_dataframe
from tests.support.banks import assert_same_rows

KEYED_SCHEMA = schema(key=TEXT, value=LONG)
VERSIONED_SCHEMA = schema(
    key=TEXT, value=LONG, effective_from=TIMESTAMP, effective_to=TIMESTAMP
)
TIMESTAMPS = [datetime(2024, 3, 10, 2) + timedelta(seconds=n / 2) for n in range(24)]

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
keys = st.sampled_from(["hot", "hot", "hot", "a", "b", "c", "", None])
keyed_rows = st.lists(
    st.tuples(keys, st.none() | st.integers(0, 5)), min_size=15, max_size=40
)
bounds = st.sampled_from([*TIMESTAMPS, OPEN_END, None])
versions = st.lists(
    st.tuples(keys, st.integers(0, 2), bounds, bounds), min_size=20, max_size=40
)


def group_values_by_key(rows):
    """Return each key with its values in ascending order, nulls last."""
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: (row[1] is None, row[1])):
        groups[key].append(value)
    return groups.items()


@few_examples
@given(rows=keyed_rows)
@example(rows=[("hot", 1)] * 20 + [("hot", 0), ("hot", 2)])
@example(rows=[("hot", n) for n in range(5)])
def test_lag_columns_span_partition_boundaries(strained, rows):
    df = create_small_dataframe(strained, rows, KEYED_SCHEMA)
    lagged_df = ordered.with_lag_columns(df, ["key"], ["value"], ["value"], depth=3)
    expected = [
        (
            key,
            value,
            *[values[n - offset] if n >= offset else None for offset in (1, 2, 3)],
        )
        for key, values in group_values_by_key(rows)
        for n, value in enumerate(values)
    ]
    assert_same_rows(lagged_df, expected)


@few_examples
@given(rows=keyed_rows)
def test_row_numbers_are_consecutive_across_partitions(strained, rows):
    numbered_df = ordered.with_row_number(
        create_small_dataframe(strained, rows, KEYED_SCHEMA), ["key"], ["value"], "n"
    )
    expected = [
        (key, v, n)
        for key, values in group_values_by_key(rows)
        for n, v in enumerate(values, start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_running_totals_respect_descending_order(strained):
    values = list(range(30, 0, -1))
    df = create_small_dataframe(
        strained, [("hot", value) for value in values], KEYED_SCHEMA
    )
    totals_df = ordered.with_running_aggregates(
        df, ["key"], [desc("value")], {"value": F.sum}
    )
    assert_same_rows(totals_df.drop("key"), zip(values, [None, *accumulate(values)]))


@few_examples
@given(history=versions)
def test_as_of_join_finds_every_valid_version(strained, history):
    events = [
        (key, timestamp)
        for key in ("hot", "a", "unknown", None)
        for timestamp in TIMESTAMPS
    ]
    matches_by_event = {
        (key, timestamp): [
            value
            for version_key, value, start, end in history
            if key is not None
            and key == version_key
            and start
            and end
            and start <= timestamp <= end
        ]
        for key, timestamp in events
    }
    history_df = create_small_dataframe(strained, history, VERSIONED_SCHEMA)

    def join_events(lookup_df, how):
        events_df = create_small_dataframe(
            strained, events, schema(key=TEXT, at=TIMESTAMP)
        )
        return as_of_join(events_df, "at", Lookup.of(lookup_df, "key"), how=how)

    expected_all = [
        (*event, value)
        for event, values in matches_by_event.items()
        for value in values or [None]
    ]
    assert_same_rows(join_events(history_df, "left"), expected_all)
    expected_distinct = [
        (*event, value)
        for event, values in matches_by_event.items()
        for value in set(values)
    ]
    assert_same_rows(
        join_events(get_distinct_periods(history_df, "key", "value"), "inner"),
        expected_distinct,
    )
    history_keys = {key for key, *_ in history} - {None}
    expected_counts = [
        (*event, len(values))
        for event, values in matches_by_event.items()
        if event[0] in history_keys
    ]
    assert_same_rows(
        join_events(build_coverage_timeline(history_df, "key"), "inner"),
        expected_counts,
    )


def test_slot_grid_is_fine_grained_for_long_history_and_coarse_for_overlaps(spark):
    starts = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(1000)]
    contiguous = [
        ("k", 0, start, start + timedelta(days=1, seconds=-1)) for start in starts
    ]
    overlapping = [("k", 0, start, OPEN_END) for start in starts]
    assert (
        Lookup.of(
            create_small_dataframe(spark, contiguous, VERSIONED_SCHEMA), "key"
        ).grid.slots
        > 900
    )
    assert (
        Lookup.of(
            create_small_dataframe(spark, overlapping, VERSIONED_SCHEMA), "key"
        ).grid.slots
        <= 2
    )
    assert (
        Lookup.of(
            create_small_dataframe(spark, contiguous[:100], VERSIONED_SCHEMA), "key"
        ).grid
        is None
    )


def test_slot_grid_covers_every_key_with_long_history(strained):
    days = [datetime(2020, 1, day) for day in range(1, 5)]
    rows = [(str(n), 0, day, day) for n in range(1500) for day in days]
    history_df = create_small_dataframe(strained, rows, VERSIONED_SCHEMA)
    slot = Lookup.of(history_df, "key").grid.slot("key", "effective_from")
    assert history_df.select("key", slot).distinct().count() == len(rows)


@few_examples
@given(outer=versions, inner=versions)
def test_composed_lookup_matches_sequential_joins(strained, outer, inner):
    join_keys = ["hot", "a", "unknown"]
    link_rows = [
        (key, join_keys[value], start, end) for key, value, start, end in outer
    ]
    link_schema = schema(
        start=TEXT, key=TEXT, effective_from=TIMESTAMP, effective_to=TIMESTAMP
    )
    first_lookup = Lookup.of(
        create_small_dataframe(strained, link_rows, link_schema), "start"
    )
    second_lookup = Lookup.of(
        create_small_dataframe(strained, inner, VERSIONED_SCHEMA), "key"
    )
    events = [
        (key, timestamp) for key in (*join_keys, None) for timestamp in TIMESTAMPS
    ]
    events = create_small_dataframe(strained, events, schema(start=TEXT, at=TIMESTAMP))
    joined_df = as_of_join(
        events, "at", composed(first_lookup, second_lookup).spread_over(events)
    )
    assert_same_rows(joined_df, as_of_join(events, "at", first_lookup, second_lookup))


def test_only_keys_exceeding_partition_size_are_hot(spark):
    key = when(col("id") % 3 > 0, col("id") % 1000)
    df = spark.range(300_000).select(key.alias("key"))
    hot_keys_df = df.filter(hot_key_condition(df, "key")).distinct()
    assert_same_rows(hot_keys_df, [(None,)])
    assert hot_key_condition(df.dropna(), "key") is None


def test_null_keys_match_in_join_summary_but_not_in_semi_or_anti_join(strained):
    left_df = create_small_dataframe(
        strained, [("a", 1), ("b", 2), (None, 3)], KEYED_SCHEMA
    )
    right_df = create_small_dataframe(
        strained, [("a", 0), ("a", 0), (None, 0)], KEYED_SCHEMA
    )
    counts_df = right_df.groupBy("key").count()
    assert_same_rows(
        join_summary(left_df, counts_df, "key"), [("a", 1, 2), (None, 3, 1)]
    )
    assert_same_rows(semi_join(left_df, right_df, "key"), [("a", 1)])
    assert_same_rows(anti_join(left_df, right_df, "key"), [("b", 2), (None, 3)])


def test_connected_components_of_long_path_and_large_star(spark):
    edges = [
        *pairwise(range(300)),
        *[(1000, leaf) for leaf in range(1001, 1500)],
        (2000, 2001),
    ]
    components_df = graph.connected_components(
        create_small_dataframe(spark, edges, schema(a=LONG, b=LONG))
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_same_rows(
        summary_df.drop("component"),
        [(0, 299, 300), (1000, 1499, 500), (2000, 2001, 2)],
    )


def test_finds_nearest_seed_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_TABLE", 2)
    membership_rows = [
        (node, group) for group in range(10) for node in (group, group + 1)
    ] + [(50, 50)]
    memberships_df = create_small_dataframe(
        spark, membership_rows, schema(node=LONG, group=LONG)
    )
    seeds_df = create_small_dataframe(
        spark, [(0,), (10,), (10,), (99,)], schema(node=LONG)
    )
    expected = [(n, min(n, 10 - n), 0 if n <= 5 else 10) for n in range(11)] + [
        (99, 0, 99)
    ]
    assert_same_rows(graph.find_nearest_seeds(memberships_df, seeds_df), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(220_000).select("id", format_string("%010d", "id").alias("value"))
    matched_df = apply_bloom_filter(
        df, "value", build_bloom_filter(df.filter("id < 20000"), "value")
    )
    true_positives, false_positives = matched_df.agg(
        count_if(col("id") < 20_000), count("*") - 20_000
    ).first()
    assert true_positives == 20_000
    assert false_positives < 0.003 * 200_000
