"""Tests that aggregations scale their partition count with input size without changing results."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from tellerhouse.analytics.turnover import rollup_by_city
from tellerhouse.model import TERMINALS, TRANSACTIONS
from tellerhouse.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    partitioned_group_by,
)
from tellerhouse.streaming.activity import CardSessions, RejectWindows
from tellerhouse.streaming.tables import Log
from tests.support.banks import assert_same_rows, table
from tests.support.plans import physical_plan
from tests.support.rows import ALWAYS_VALID, at, make_transaction


@pytest.fixture
def cramped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK_SETTING, "10")
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    return session


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans, original_append = [], Log.append

    def spy_append(target_table, df, batch_id):
        plans.append(physical_plan(df))
        return original_append(target_table, df, batch_id)

    monkeypatch.setattr(Log, "append", spy_append)
    return plans


def shuffle_partition_counts(key: str, *plans: str) -> list[int]:
    shuffle_pattern = rf"hashpartitioning\({key}#.*?(\d+)\), [A-Z]"
    return [int(count) for plan in plans for count in re.findall(shuffle_pattern, plan)]


def test_partitioned_group_by_partially_aggregates_hot_key(cramped):
    skewed_df = cramped.range(0, 80, 1, 8).selectExpr("'hot' AS key")
    assert_same_rows(
        partitioned_group_by(skewed_df, ["key"]).count().select("count"), [(10,)] * 8
    )


def test_reject_windows_scale_partitions_with_input_size(
    cramped, written_plans, tmp_path
):
    rows = [
        make_transaction("t", at("10:00"), result="REJECT", terminal=str(n % 20))
        for n in range(60)
    ]
    job = RejectWindows(cramped, str(tmp_path))
    job.process(table(cramped, TRANSACTIONS, rows), 0)
    assert shuffle_partition_counts("terminal", *written_plans) == [6, 6]
    window_starts = [at("09:20"), at("09:40"), at("10:00")]
    expected = [
        (str(n), start, 3, 3, Decimal(3)) for n in range(20) for start in window_starts
    ]
    assert_same_rows(job.result(), expected)


def test_card_sessions_scale_partitions_with_input_size(
    cramped, written_plans, tmp_path
):
    def make_batch(*times: str):
        rows = [
            make_transaction("t", at(time), str(n)) for n in range(30) for time in times
        ]
        return table(cramped, TRANSACTIONS, rows)

    job = CardSessions(cramped, str(tmp_path))
    job.process(make_batch("10:00", "10:40"), 0)
    assert shuffle_partition_counts("card_num", *written_plans) == [6, 12]
    job.process(make_batch("10:20"), 1)
    assert max(shuffle_partition_counts("card_num", written_plans[-1])) == 18
    expected = [(str(n), at("10:00"), at("10:40"), 3, 0, Decimal(3)) for n in range(30)]
    assert_same_rows(job.result(), expected)


def test_rollup_counts_distinct_cards_with_bounded_partition_size(cramped):
    terminals = [
        ("X", "ATM", "A", None, *ALWAYS_VALID),
        ("Y", None, "A", None, *ALWAYS_VALID),
    ]
    rows = [make_transaction("t", at("10:00"))] * 36 + [
        make_transaction("t", at("10:00", 16)),
        make_transaction("t", at("10:00"), terminal="Y", result="REJECT"),
        make_transaction("t", at("10:00"), "C2", terminal=None),
        make_transaction("t", at("10:00"), None, terminal=None, amount=None),
    ]
    terminals_df = table(cramped, TERMINALS.history_table, terminals)
    rollup_df = rollup_by_city(table(cramped, TRANSACTIONS, rows), terminals_df)
    assert shuffle_partition_counts("card_num", physical_plan(rollup_df)) == [4, 4]
    first_day, second_day = (at("10:00", day).date() for day in (15, 16))
    expected = [
        (0, None, None, None, 40, 1, 2, 38),
        (1, "A", None, None, 38, 1, 1, 37),
        (1, None, None, None, 2, 0, 1, 1),
        (2, "A", "ATM", None, 37, 0, 1, 37),
        (2, "A", None, None, 1, 1, 1, 0),
        (2, None, None, None, 2, 0, 1, 1),
        (3, "A", "ATM", first_day, 36, 0, 1, 36),
        (3, "A", "ATM", second_day, 1, 0, 1, 1),
        (3, "A", None, first_day, 1, 1, 1, 0),
        (3, None, None, first_day, 2, 0, 1, 1),
    ]
    assert_same_rows(rollup_df, expected)
