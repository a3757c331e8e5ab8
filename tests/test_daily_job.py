"""Compare multi-step jobs with the same steps run sequentially in SQL."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tellerhouse import model
from tellerhouse.functions.temporal import start_of_day
from tellerhouse.model import (
    BLACKLIST,
    REPORT,
    INITIAL_WATERMARK,
    TERMINALS,
    TRANSACTIONS,
)
from tellerhouse.plans import (
    fraud,
    fraud_sql,
    loading,
    loading_sql,
    staging_sql,
    steps,
    streams,
)
from tests.support.banks import assert_same_rows, check_scenarios, collect_rows
from tests.support.sql_warehouse import SqlWarehouse


def get_history_watermarks(warehouse: SqlWarehouse) -> dict[str, datetime]:
    return {
        t: warehouse.value(f"SELECT max(effective_from) FROM {t}")
        for t in model.HISTORY_TABLES
    }


def inventory(
    warehouse: SqlWarehouse, watermarks: dict[str, datetime | None]
) -> list[tuple]:
    return [
        (
            table,
            warehouse.value(f"SELECT count(*) FROM {table}"),
            watermark or INITIAL_WATERMARK,
        )
        for table, watermark in watermarks.items()
    ]


def test_warehouse_init(scenarios):
    def check(scenario):
        reference = SqlWarehouse(scenario)
        last_day = reference.value(
            f"SELECT max(trans_date)::DATE::TIMESTAMP FROM {TRANSACTIONS}"
        )
        watermarks = get_history_watermarks(reference) | {
            TRANSACTIONS: last_day,
            BLACKLIST: None,
        }
        staging_rows = [
            (name, 0, None)
            for name in model.WAREHOUSE_SCHEMAS
            if name.startswith("stg_")
        ]
        other_rows = [(REPORT, 0, INITIAL_WATERMARK), (model.WATERMARKS, 7, None)]
        expected = inventory(reference, watermarks) + staging_rows + other_rows
        assert len(expected) == 18
        assert_same_rows(scenario.run(loading.warehouse_init), expected)

    check_scenarios(scenarios, check)


def test_batch_and_streaming_terminal_history_match_sql(scenarios):
    def check(scenario):
        reference = SqlWarehouse(scenario)
        reference.load_all(TERMINALS.history_table)
        expected = reference.rows(
            loading_sql.format_period_end(f"FROM {TERMINALS.history_table}")
        )
        assert_same_rows(scenario.run(loading.terminals_history_load), expected)
        assert_same_rows(scenario.run(streams.stream_terminals_history), expected)

    check_scenarios(scenarios, check)


def test_streaming_report_matches_report_after_full_load(scenarios):
    def check(scenario):
        expected = SqlWarehouse(scenario).report_after_all_feeds()
        assert_same_rows(scenario.run(streams.stream_fraud_report), expected)

    check_scenarios(scenarios, check)


def test_blacklist_load(scenarios):
    def check(scenario):
        expected = SqlWarehouse(scenario).load_all(BLACKLIST)
        assert_same_rows(scenario.run(loading.blacklist_load), expected)
        new_entries = collect_rows(scenario.run(steps.unseen_entries))
        assert_same_rows(scenario.sql(f"FROM {BLACKLIST}") + new_entries, expected)

    check_scenarios(scenarios, check)


def test_daily_run(scenarios):
    def check(scenario):
        _, report = SqlWarehouse(scenario).run(1)
        assert_same_rows(scenario.run(loading.daily_run), report)

    check_scenarios(scenarios, check)


def test_backlog_catch_up(sample, empty):
    def check(scenario):
        assert_same_rows(
            scenario.run(loading.backlog_catch_up), SqlWarehouse(scenario).catch_up()
        )

    check_scenarios([sample, empty], check)


def test_restarted_and_replayed_run_matches_uninterrupted_run(sample):
    reference = SqlWarehouse(sample)
    day, report = reference.run(1)
    blacklist_date = reference.value(
        f"SELECT min(file_dt) FROM ({staging_sql.DELIVERIES}) WHERE feed = 'passport_blacklist'"
    )
    watermarks = get_history_watermarks(reference) | {
        TRANSACTIONS: start_of_day(day),
        BLACKLIST: start_of_day(blacklist_date),
    }
    expected = [
        *inventory(reference, watermarks),
        (REPORT, len(report), start_of_day(day)),
    ]
    assert_same_rows(sample.run(loading.daily_run_restart), expected)


def test_restatement_matches_diff_of_full_reports(scenarios):
    def check(scenario):
        reference = SqlWarehouse(scenario)
        last_day = reference.value(f"SELECT max(trans_date)::DATE FROM {TRANSACTIONS}")
        before = Counter(reference.rows(fraud_sql.FULL_REPORT))
        reference.load_all(TRANSACTIONS)
        reference.load_all(BLACKLIST)
        after = Counter(
            row for row in reference.rows(fraud_sql.FULL_REPORT) if row[-1] <= last_day
        )
        expected = [
            (*row, before[row], after[row])
            for row in (before - after) + (after - before)
        ]
        assert expected or scenario.name == "empty"
        assert_same_rows(scenario.run(fraud.fraud_report_restatement), expected)

    check_scenarios(scenarios, check)
