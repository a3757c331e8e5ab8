"""Tests for correcting loaded data: late-arriving workbooks, rollbacks and client erasure."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tellerhouse import model
from tellerhouse.cli import main
from tellerhouse.model import (
    BLACKLIST,
    CLIENTS,
    LINES,
    OPEN_END,
    REPORT,
    TERMINALS,
    WORKBOOKS,
)
from tellerhouse.plans import loading, staging_sql
from tellerhouse.plans.bank import RUN_TIME, Bank
from tellerhouse.sources.inbox import FolderInbox
from tellerhouse.warehouse.daily import DailyJob, load_pending
from tellerhouse.warehouse.erasure import erase_clients
from tellerhouse.warehouse.rollback import summarize_table_diffs, withdraw
from tellerhouse.warehouse.store import Warehouse
from tests.support.banks import Scenario, assert_same_rows, table, write_tables
from tests.support.inboxes import write_files
from tests.support.sql_warehouse import SqlWarehouse

FEED_TARGET_TABLES = [*model.FACT_TABLES, TERMINALS.history_table]


def expected_tables_after_catch_up(scenario: Scenario) -> dict[str, Counter]:
    reference = SqlWarehouse(scenario)
    report = Counter(row[1:] for row in reference.catch_up())
    return {
        name: Counter(reference.rows(f"FROM {name}")) for name in FEED_TARGET_TABLES
    } | {REPORT: report}


def test_late_arriving_workbooks_correct_terminal_history(
    spark, messy, messy_tables, tmp_path
):
    warehouse = Bank(spark, messy.folder).new_warehouse()
    arrival_batches = [
        ("_2902",),
        ("a/terminals_0203", "a/terminals_0103"),
        ("_0103",),
        ("_0203",),
    ]
    for batch_no, patterns in enumerate(arrival_batches):
        files = {
            path: data
            for path, _, data in messy_tables[WORKBOOKS]
            if any(p in path for p in patterns)
        }
        inbox = FolderInbox(spark, write_files(tmp_path / str(batch_no), files))
        load_pending(warehouse, inbox, RUN_TIME, [model.TERMINALS_FEED])
    history_table = TERMINALS.history_table
    assert_same_rows(
        warehouse.read(history_table), SqlWarehouse(messy).load_all(history_table)
    )
    quarantined_df = warehouse.quarantined().filter(
        f"step = '{TERMINALS.staging_table}'"
    )
    expected = [row[:2] for row in messy.sql(staging_sql.STAGED_TERMINALS) if row[-1]]
    assert_same_rows(quarantined_df.select("file_path", "row_no"), expected)


def test_rollback_matches_fresh_load_without_the_delivery(
    spark, messy, messy_tables, tmp_path
):
    def build_expected_tables_excluding(*patterns: str) -> dict[str, Counter]:
        filtered_tables = {
            source: [
                row
                for row in messy_tables[source]
                if not any(p in row[0] for p in patterns)
            ]
            for source in (LINES, WORKBOOKS)
        }
        folder = write_tables(tmp_path / patterns[-1], messy_tables | filtered_tables)
        return expected_tables_after_catch_up(Scenario("reduced", spark, folder))

    def assert_warehouse_matches(expected: dict[str, Counter]) -> None:
        snapshot = job.warehouse.current()
        for name, rows in expected.items():
            assert_same_rows(snapshot.read(name).drop("run_no"), rows.elements())

    bank = Bank(spark, messy.folder)
    job = DailyJob(bank, bank.inbox, bank.new_warehouse())
    job.catch_up(RUN_TIME)
    initial_snapshot = job.warehouse.current()
    for _ in range(2):
        withdraw(job.warehouse, date(2024, 3, 1), RUN_TIME)
    assert job.catch_up(RUN_TIME) == [] and job.warehouse.current().last_run == 4
    before = expected_tables_after_catch_up(messy)
    after = build_expected_tables_excluding("_01032024")
    assert_warehouse_matches(after)
    assert_same_rows(
        summarize_table_diffs(initial_snapshot, job.warehouse.current(), list(after)),
        [
            (
                name,
                *map(
                    Counter.total,
                    (before[name], before[name] - rows, rows - before[name], rows),
                ),
            )
            for name, rows in after.items()
        ],
    )

    # Rolling back a feed's first delivery pairs its later ones with different deliveries
    # from the other feeds.
    location_args = [job.warehouse.root, f"--base={bank.folder}"]
    main(["withdraw", *location_args, "2024-02-29", "--feed=transactions"])
    assert_warehouse_matches(
        build_expected_tables_excluding("_01032024", "transactions_29022024")
    )
    assert job.warehouse.current().mark(model.TRANSACTIONS).max_update_dt == datetime(
        2024, 3, 2
    )
    withdraw(job.warehouse, date(2024, 3, 2), RUN_TIME)
    assert_warehouse_matches(
        build_expected_tables_excluding(
            "_01032024", "transactions_29022024", "_02032024"
        )
    )
    with pytest.raises(ValueError, match="not a daily run"):
        job.replay()


def test_rollback_is_noop_when_no_delivery_matches_date(empty):
    expected = [(name, 0, 0, 0, 0) for name in (*FEED_TARGET_TABLES, REPORT)]
    assert_same_rows(empty.run(loading.delivery_rollback), expected)


def test_erasure_removes_client_pii_from_all_table_versions(spark, tmp_path):
    def make_deleted_client(
        name: str, passport: str | None, deletion_year: int
    ) -> tuple:
        # These clients are synthetic test data.
        attributes = (
            (name, None, None, None, passport, None, None) if passport else (None,) * 7
        )
        return (name, *attributes, datetime(deletion_year, 1, 1), OPEN_END, True)

    retained_clients = [
        make_deleted_client("listed", "P1", 2020),
        make_deleted_client("recent", "P2", 2024),
    ]
    history = [make_deleted_client("gone", "P2", 2023), *retained_clients]
    tables = {CLIENTS.history_table: history, BLACKLIST: [("P1", None)]}
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create({name: table(spark, name, rows) for name, rows in tables.items()})
    for _ in range(2):
        main(["erase", warehouse.root, "--deleted-by=2023-01-01"])
    expected = [make_deleted_client("gone", None, 2023), *retained_clients]
    assert_same_rows(warehouse.read(CLIENTS.history_table), expected)
    stored_last_names = pq.read_table(tmp_path / CLIENTS.history_table)[
        "last_name"
    ].to_pylist()
    assert Counter(stored_last_names) == {None: 3, "listed": 3, "recent": 3}
    assert warehouse.current().mark(CLIENTS.history_table).max_update_dt == datetime(
        2024, 1, 1
    )
    with pytest.raises(ValueError, match="base"):
        erase_clients(Bank(spark, "").new_warehouse(), RUN_TIME, RUN_TIME)
