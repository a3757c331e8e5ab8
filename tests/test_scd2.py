"""Tests for merging incremental changes into an SCD Type 2 history table."""

from __future__ import annotations

from datetime import datetime, timedelta

from tellerhouse.model import CARDS, OPEN_END
from tellerhouse.operators import scd2
from tellerhouse.operators.scd2 import DeletionPolicy
from tellerhouse.quality.histories import audit, repair_history
from tests.support.banks import assert_same_rows, collect_rows, table

SECOND = timedelta(seconds=1)
DAY_1, DAY_2, DAY_3, DAY_4 = (datetime(2024, 1, day) for day in range(1, 5))


def run_scd2_merge(
    spark, history, staged, live=None, deleted_at=DAY_2, estimated=False, revive=False
):
    deletion_policy = None
    if live is not None:
        deletion_policy = DeletionPolicy(
            table(spark, CARDS.live_keys_table, list(zip(live))), deleted_at, estimated
        )
    history = table(spark, CARDS.history_table, history)
    staged = table(spark, CARDS.staging_table, staged)
    return collect_rows(scd2.merge(history, staged, CARDS, deletion_policy, revive))


def test_merge_handles_all_change_types_and_is_idempotent(spark):
    history = [
        ("same", None, DAY_1, OPEN_END, False),
        ("changed", None, DAY_1, OPEN_END, False),
        ("gone", "A", DAY_1, OPEN_END, False),
        ("still gone", "A", DAY_1, OPEN_END, True),
        ("back unchanged", "A", DAY_1, OPEN_END, True),
        ("back changed", "A", DAY_1, OPEN_END, True),
        ("only closed", "A", DAY_1, DAY_1, False),
    ]
    staged = [
        ("new", None, DAY_2),
        ("same", None, DAY_2),
        ("changed", "A", DAY_2),
        ("back unchanged", "A", DAY_2),
        ("back changed", "a", DAY_2),
        ("only closed", "A", DAY_2),
    ]
    expected = [
        ("new", None, DAY_2, OPEN_END, False),
        ("same", None, DAY_1, OPEN_END, False),
        ("changed", None, DAY_1, DAY_2 - SECOND, False),
        ("changed", "A", DAY_2, OPEN_END, False),
        ("gone", "A", DAY_1, DAY_2 - SECOND, False),
        ("gone", "A", DAY_2, OPEN_END, True),
        ("still gone", "A", DAY_1, OPEN_END, True),
        ("back unchanged", "A", DAY_1, OPEN_END, True),
        ("back changed", "A", DAY_1, DAY_2 - SECOND, True),
        ("back changed", "a", DAY_2, OPEN_END, False),
        ("only closed", "A", DAY_1, DAY_1, False),
        ("only closed", "A", DAY_2, OPEN_END, False),
    ]
    assert_same_rows(
        run_scd2_merge(spark, history, staged, live=["never staged"]), expected
    )
    assert_same_rows(
        run_scd2_merge(spark, expected, staged, live=["never staged"]), expected
    )


def test_merge_skips_changes_that_would_corrupt_history(spark):
    history = [
        *[("twice open", "A", DAY_1, OPEN_END, False)] * 2,
        ("changed too early", "A", DAY_2, OPEN_END, False),
        ("deleted too early", "A", DAY_3, OPEN_END, False),
        (None, "A", DAY_1, OPEN_END, False),
    ]
    staged = [("twice open", "B", DAY_2), ("changed too early", "B", DAY_2)]
    assert_same_rows(run_scd2_merge(spark, history, staged, live=[]), history)


def test_estimated_deletion_time_is_clamped_to_after_version_start(spark):
    history = [("C", "A", DAY_3, OPEN_END, False)]
    expected = [
        ("C", "A", DAY_3, DAY_3, False),
        ("C", "A", DAY_3 + SECOND, OPEN_END, True),
    ]
    assert_same_rows(
        run_scd2_merge(spark, history, [], live=[], estimated=True), expected
    )


def test_revive_reopens_deleted_key_with_unchanged_attributes(spark):
    history = [("C", "A", DAY_1, OPEN_END, True)]
    expected = [
        ("C", "A", DAY_1, DAY_2 - SECOND, True),
        ("C", "A", DAY_2, OPEN_END, False),
    ]
    assert_same_rows(
        run_scd2_merge(spark, history, [("C", "A", DAY_2)], revive=True), expected
    )


def test_merge_change_log_matches_sequential_merges(spark, strained):
    history = [
        ("old", "A", DAY_2, OPEN_END, False),
        ("deleted", "A", None, OPEN_END, True),
    ]
    accounts = {"old": "XABB", "deleted": "AABA", "new": [None, None, "A", None]}
    days = [DAY_1, DAY_2, DAY_3, DAY_4]
    change_log = [
        (card, *change)
        for card, values in accounts.items()
        for change in zip(values, days)
    ]
    expected = history
    for day in days:
        expected = run_scd2_merge(
            spark, expected, [change for change in change_log if change[2] == day]
        )
    history_df = table(strained, CARDS.history_table, history)
    merged_df = scd2.merge_change_log(
        history_df, table(strained, CARDS.staging_table, change_log), CARDS
    )
    assert_same_rows(merged_df, expected)


def test_repair_history_passes_audit_and_is_idempotent(spark, messy_tables):
    corrupt_df = table(spark, CARDS.history_table, messy_tables[CARDS.history_table])
    repaired_df = table(
        spark,
        CARDS.history_table,
        collect_rows(repair_history(corrupt_df, CARDS, DAY_1)),
    )
    assert not audit(corrupt_df, CARDS).isEmpty()
    assert collect_rows(audit(repaired_df, CARDS)) == []
    assert_same_rows(repair_history(repaired_df, CARDS, DAY_2), repaired_df)
