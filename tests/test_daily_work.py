"""Check that daily processing scales with the day's rows rather than total warehouse size."""

from __future__ import annotations

import re
from datetime import date

from tellerhouse import model
from tellerhouse.fraud import enrich
from tellerhouse.fraud.report import report_rows
from tellerhouse.model import ACCOUNTS, CARDS, CLIENTS, REPORT, TRANSACTIONS
from tellerhouse.operators.asof import SlotGrid
from tellerhouse.operators.scd2 import plan_changes
from tellerhouse.plans.bank import RUN_TIME, Bank
from tellerhouse.warehouse import loads
from tellerhouse.warehouse.daily import load_pending
from tellerhouse.warehouse.rollback import summarize_table_diffs
from tests.support.banks import assert_same_rows, write_tables
from tests.support.plans import physical_plan
from tests.support.rows import ALWAYS_VALID, at, make_transaction

DAY = date(2024, 1, 15)
EXPIRED_ACCOUNT_HIT = (at("10:00"), "P0", "L F M", None, 2, DAY)


def make_small_bank(spark, folder, **overrides: list[tuple]) -> Bank:
    """Build a bank of ten synthetic clients with one payment a day. The first account is expired."""
    ids = range(10)
    tables = {
        CARDS.history_table: [(f"C{n}", f"A{n}", *ALWAYS_VALID) for n in ids],
        ACCOUNTS.history_table: [
            (f"A{n}", date(2024 + n, 1, 1), str(n), *ALWAYS_VALID) for n in ids
        ],
        CLIENTS.history_table: [
            (str(n), *"LFM", None, f"P{n}", None, None, *ALWAYS_VALID) for n in ids
        ],
        TRANSACTIONS: [
            make_transaction("t", at("10:00", d), f"C{n}")
            for n in ids
            for d in (14, 15)
        ],
    }
    return Bank(spark, write_tables(folder, tables | overrides))


def test_report_joins_only_histories_of_fraud_candidates(
    strained, tmp_path, monkeypatch
):
    row_counts = []
    original_composed = enrich.composed

    def composed_spy(*lookups, how):
        row_counts.extend(lookup.versions.count() for lookup in lookups)
        return original_composed(*lookups, how=how)

    monkeypatch.setattr(enrich, "composed", composed_spy)
    bank = make_small_bank(strained, tmp_path)
    daily_df = bank.transactions.filter("day(trans_date) = 15")
    assert_same_rows(
        report_rows(daily_df, bank.histories, bank.blacklist), [EXPIRED_ACCOUNT_HIT]
    )
    assert row_counts == [1, 1, 1]


def test_report_checks_only_fraud_candidates_for_long_histories(
    strained, tmp_path, monkeypatch
):
    calls_by_key, build_grid = {}, SlotGrid.of

    def build_grid_spy(versions, key):
        grid = build_grid(versions, key)
        calls_by_key.setdefault(key, (versions.count(), grid is not None))
        return grid

    monkeypatch.setattr(SlotGrid, "of", build_grid_spy)
    cards = [(f"C{n}", f"A{n}", *ALWAYS_VALID) for n in (0, 0, *range(10))] + [
        (None, "A0", *ALWAYS_VALID)
    ]
    bank = make_small_bank(strained, tmp_path, **{CARDS.history_table: cards})
    daily_df = bank.transactions.filter("day(trans_date) = 15")
    assert_same_rows(
        report_rows(daily_df, bank.histories, bank.blacklist), [EXPIRED_ACCOUNT_HIT] * 3
    )
    assert calls_by_key["card_num"] == (3, True)
    assert calls_by_key["account_num"] == calls_by_key["client"] == (1, False)


def test_daily_report_rules_do_not_scan_initial_fact_files(
    spark, tmp_path, monkeypatch
):
    scanned_files = []

    def report_rows_spy(transactions, *args):
        scanned_files.extend(transactions.inputFiles())
        return report_rows(transactions, *args)

    monkeypatch.setattr(loads, "report_rows", report_rows_spy)
    bank = make_small_bank(spark, tmp_path)
    with bank.new_warehouse().run(RUN_TIME) as run:
        loads.write_report(run, DAY)
    assert_same_rows(run.read(REPORT).drop("run_no"), [EXPIRED_ACCOUNT_HIT])
    assert scanned_files and not set(scanned_files) & set(
        bank.transactions.inputFiles()
    )


def test_table_diff_counts_initial_facts_without_reading_columns(spark, tmp_path):
    duplicate_id_line = (
        "transactions_15012024.txt",
        2,
        "t;2024-01-15 10:00:00;1,00;C1;PAYMENT;SUCCESS;X",
    )
    bank = make_small_bank(
        spark, tmp_path / "bank", **{model.LINES: [duplicate_id_line]}
    )
    warehouse = bank.new_warehouse()
    initial_snapshot = warehouse.current()
    load_pending(warehouse, bank.inbox, RUN_TIME, [model.TRANSACTIONS_FEED])
    rollback_diff_df = summarize_table_diffs(
        warehouse.current(), initial_snapshot, [TRANSACTIONS]
    )
    assert physical_plan(rollback_diff_df).count("ReadSchema: struct<trans_id") == 1
    assert_same_rows(rollback_diff_df, [(TRANSACTIONS, 21, 1, 0, 20)])
    unrelated_snapshot = (
        Bank(spark, write_tables(tmp_path / "empty", {})).new_warehouse().current()
    )
    full_diff_df = summarize_table_diffs(
        unrelated_snapshot, warehouse.current(), [TRANSACTIONS]
    )
    assert_same_rows(full_diff_df, [(TRANSACTIONS, 0, 0, 21, 21)])


def test_scd2_merge_sorts_by_hash_before_key(spark, tmp_path):
    history_df = make_small_bank(spark, tmp_path).history(CARDS)
    staged_df = history_df.selectExpr(
        "card_num", "'A0' AS account_num", "effective_to AS update_dt"
    )
    changes_df = plan_changes(history_df, staged_df, CARDS)
    first_sort_keys = re.findall(
        r"Arguments: \[(\w+)#\d+L? ASC", physical_plan(changes_df)
    )
    assert first_sort_keys and "card_num" not in first_sort_keys
    assert_same_rows(changes_df.select("card_num"), [(f"C{n}",) for n in range(1, 10)])
