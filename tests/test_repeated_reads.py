"""Tests that multi-run jobs avoid redundant table scans."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tellerhouse import model
from tellerhouse.model import CARDS, LINES, OPEN_END, REPORT, TERMINALS, TRANSACTIONS
from tellerhouse.operators.scd2 import close_versions
from tellerhouse.plans import loading
from tellerhouse.plans.bank import RUN_TIME, Bank
from tellerhouse.storage import glob_paths, get_shared_folder, create_small_dataframe
from tellerhouse.warehouse import rollback
from tellerhouse.warehouse.daily import DailyJob, load_pending
from tests.support.banks import assert_same_rows, write_tables
from tests.support.rows import ALWAYS_VALID, at, make_transaction

# All transactions in this module are synthetic test data.
INITIAL_TRANSACTIONS = [
    make_transaction("old", at("10:00", 10)),
    make_transaction("eve", at("23:50", 14)),
    *[make_transaction("ahead", at("23:50", 15), "C2")] * 2,
    make_transaction(None, None, None),
]
TWO_CITY_TERMINALS = [
    (name, "POS", f"{name} city", None, *ALWAYS_VALID) for name in "XY"
]


def make_feed_line(
    path: str, line_no: int, timestamp: str, card_num: str = "C1"
) -> tuple:
    return (path, line_no, f"t;{timestamp};1,00;{card_num};PAYMENT;SUCCESS;Y")


def count_table_scans(df: DataFrame, table_name: str) -> int:
    """Count the Parquet scans of a bank table in the DataFrame's physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = [leaves.apply(n) for n in range(leaves.size())]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    root_paths = [
        node.relation().location().rootPaths().mkString(",") for node in scans
    ]
    return sum(path.endswith(f"/{table_name}.parquet") for path in root_paths)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def test_rollback_reports_scan_initial_transactions_once(spark, tmp_path, written):
    tables = {
        TRANSACTIONS: INITIAL_TRANSACTIONS,
        TERMINALS.history_table: TWO_CITY_TERMINALS,
        LINES: [
            make_feed_line("transactions_15012024.txt", 2, "2024-01-15 00:10:00"),
            make_feed_line("transactions_16012024.txt", 2, "2024-01-16 00:10:00", "C2"),
        ],
    }
    result_df = loading.delivery_rollback(
        spark, write_tables(tmp_path, tables), date(2024, 1, 15)
    )
    expected = [(TRANSACTIONS, 7, 1, 0, 6), (REPORT, 2, 1, 0, 1)]
    assert_same_rows(result_df.filter("rows_removed + rows_added > 0"), expected)
    assert sum(count_table_scans(df, TRANSACTIONS) for df in written) == 1


def test_report_with_earlier_start_reads_all_matching_initial_transactions(
    spark, tmp_path
):
    bank = Bank(spark, write_tables(tmp_path, {TRANSACTIONS: INITIAL_TRANSACTIONS}))
    with bank.new_warehouse().for_several_reports() as warehouse:
        for start in (
            at("23:50", 15),
            at("10:00", 10),
            at("23:00", 14),
            at("23:00", 20),
        ):
            df = warehouse.current().transactions_since(start)
            result_df = df.filter(f"trans_date >= '{start}'").select(
                *model.TRANSACTION_COLUMNS
            )
            assert_same_rows(
                result_df,
                [row for row in INITIAL_TRANSACTIONS if row[1] and row[1] >= start],
            )
        temp_files = [Path(urlsplit(uri).path) for uri in df.inputFiles()]
    assert temp_files and not any(path.exists() for path in temp_files)


def test_table_diff_skips_transactions_shared_by_both_states(
    spark, tmp_path, monkeypatch
):
    def load_lines(*lines: tuple) -> None:
        source = Bank(spark, write_tables(tmp_path / lines[0][0], {LINES: lines}))
        load_pending(warehouse, source.inbox, RUN_TIME, [model.TRANSACTIONS_FEED])

    def spy_copies(old_df, new_df):
        compared_counts.append((old_df.count(), new_df.count()))
        return original_copies(old_df, new_df)

    compared_counts = []
    original_copies = rollback._copies
    noon = "2024-01-15 12:00:00"
    monkeypatch.setattr(rollback, "_copies", spy_copies)
    warehouse = Bank(
        spark, write_tables(tmp_path, {TRANSACTIONS: INITIAL_TRANSACTIONS})
    ).new_warehouse()
    bad_file = "transactions_15012024.txt"
    good_file = "transactions_16012024.txt"
    load_lines(
        make_feed_line(bad_file, 2, noon),
        make_feed_line(bad_file, 3, noon),
        make_feed_line(bad_file, 4, ""),
        make_feed_line(good_file, 2, noon),
    )
    state_before = warehouse.current()
    rollback.withdraw(warehouse, date(2024, 1, 15), RUN_TIME)
    load_lines(
        make_feed_line(f"corrected_{bad_file}", 2, noon),
        make_feed_line(f"corrected_{bad_file}", 3, noon, ""),
    )
    result_df = rollback.summarize_table_diffs(
        state_before, warehouse.current(), [TRANSACTIONS]
    )
    assert_same_rows(result_df, [(TRANSACTIONS, 9, 2, 1, 8)])
    assert compared_counts == [(3, 2)]


def test_restart_and_replay_scan_initial_transactions_once(spark, tmp_path, written):
    tables = {
        TRANSACTIONS: INITIAL_TRANSACTIONS,
        TERMINALS.history_table: TWO_CITY_TERMINALS,
        LINES: [make_feed_line("transactions_15012024.txt", 2, "2024-01-15 00:10:00")],
    }
    result_df = loading.daily_run_restart(spark, write_tables(tmp_path, tables))
    expected = [(TRANSACTIONS, 6, at("00:00")), (REPORT, 1, at("00:00"))]
    assert_same_rows(
        result_df.filter(result_df["table_name"].isin(TRANSACTIONS, REPORT)), expected
    )
    assert sum(count_table_scans(df, TRANSACTIONS) for df in written) == 1


def test_close_versions_scans_once_unless_it_increases_shuffle(
    spark, strained, tmp_path
):
    unchanged = [
        ("C1", "closed", at("01:00"), at("02:00"), False),
        ("C1", "no end", at("01:00"), None, False),
        ("C2", "unchanged", *ALWAYS_VALID),
        (None, "no key", *ALWAYS_VALID),
    ]
    history = unchanged + [("C1", None, at("03:00"), OPEN_END, False)] * 2
    expected = unchanged + [("C1", None, at("03:00"), at("09:59:59"), False)] * 2
    folder = write_tables(tmp_path, {CARDS.history_table: history})
    changes_schema = model.schema(card_num=model.TEXT, changed_at=model.TIMESTAMP)
    for session, expected_scans in ((spark, 1), (strained, 2)):
        history_df = Bank(session, folder).history(CARDS)
        changes_df = create_small_dataframe(
            session, [("C1", at("10:00"))], changes_schema
        )
        closed_df = close_versions(history_df, changes_df, CARDS.key)
        assert_same_rows(closed_df, expected)
        assert_same_rows(
            close_versions(history_df, changes_df.limit(0), CARDS.key), history
        )
        assert count_table_scans(closed_df, CARDS.history_table) == expected_scans


def test_catch_up_lists_inbox_once_per_run(spark, tmp_path, written, monkeypatch):
    def spy_is_empty(df: DataFrame) -> bool:
        checked_dfs.append(df)
        return original_is_empty(df)

    checked_dfs = []
    original_is_empty = type(spark.range(0)).isEmpty
    monkeypatch.setattr(type(spark.range(0)), "isEmpty", spy_is_empty)
    paths = [
        "a/transactions_15012024.txt",
        "b/transactions_15012024.txt",
        "transactions_01022024",
    ]
    lines = [
        make_feed_line(path, 2, "", "")
        for path in (*paths, paths[0], "transactions_undated.txt")
    ]
    bank = Bank(spark, write_tables(tmp_path, {LINES: lines}))
    job = DailyJob(bank, bank.inbox, bank.new_warehouse())
    temp_paths_before = glob_paths(
        spark, get_shared_folder(spark), "tellerhouse/pending-*"
    )
    assert job.catch_up(RUN_TIME) == [1, 2]
    # Each of the two runs lists and reads its files; a final listing finds no pending files.
    assert sum(count_table_scans(df, LINES) for df in written + checked_dfs) == 5
    assert (
        glob_paths(spark, get_shared_folder(spark), "tellerhouse/pending-*")
        == temp_paths_before
    )
    ledger_df = (
        job.warehouse.current().ledger().select("file_path", "run_no", "stored_rows")
    )
    assert_same_rows(ledger_df, zip(paths, (1, 1, 2), (2, 1, 1)))
