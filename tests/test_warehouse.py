"""Tests for warehouse state after successful, failed and repeated loads."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, left, lit, raise_error

from tellerhouse import model
from tellerhouse.model import (
    BLACKLIST,
    CARDS,
    WATERMARKS,
    OPEN_END,
    REPORT,
    TERMINALS,
    TRANSACTIONS,
)
from tellerhouse.sources.inbox import FolderInbox
from tellerhouse.sources.tables import ParquetTables
from tellerhouse.warehouse import loads
from tellerhouse.warehouse.daily import DailyJob, load_pending
from tellerhouse.warehouse.store import Warehouse
from tests.support.banks import assert_same_rows, collect_rows, table, write_tables
from tests.support.inboxes import write_files
from tests.support.rows import ALWAYS_VALID, at, make_transaction
from tests.support.workbooks import make_workbook

RUN_TIME = at("06:00:00", day=20)


@pytest.fixture
def warehouse_on(spark, tmp_path):
    def make_warehouse(tables: dict[str, list[tuple]]) -> Warehouse:
        base = ParquetTables(spark, write_tables(tmp_path / "base", tables))
        return Warehouse(spark, str(tmp_path / "warehouse"), base)

    return make_warehouse


def mark(warehouse: Warehouse, table_name: str) -> datetime:
    return warehouse.current().mark(table_name).max_update_dt


def make_two_city_tables(days: list[int]) -> dict[str, list[tuple]]:
    """Build test tables where one card switches between two cities four times on each given day."""
    return {
        TERMINALS.history_table: [
            (name, "ATM", name, None, *ALWAYS_VALID) for name in "XY"
        ],
        TRANSACTIONS: [
            make_transaction(str(n), at(f"10:0{n}:00", day), terminal="XY"[n % 2])
            for day in days
            for n in (3, 0, 4, 1, 2)
        ],
    }


def test_create_is_idempotent_and_requires_replace_to_reset_loaded_data(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    cards = [("C1", "A1", *ALWAYS_VALID)]
    with pytest.raises(ValueError, match="create it first"):
        warehouse.begin(RUN_TIME)
    for _ in range(2):
        warehouse.create(
            {CARDS.history_table: table(spark, CARDS.history_table, cards)}
        )
    assert {path.name for path in tmp_path.iterdir()} == set(model.WAREHOUSE_SCHEMAS)
    assert_same_rows(warehouse.read(CARDS.history_table), cards)
    assert warehouse.read(WATERMARKS).count() == 7
    with warehouse.run(RUN_TIME) as run:
        loads.repair_dimension(run, CARDS)
    with pytest.raises(ValueError, match="loaded data"):
        warehouse.create()
    warehouse.create(replace=True)
    assert warehouse.read(CARDS.history_table).isEmpty()
    assert_same_rows(
        warehouse.read(WATERMARKS).select("max_update_dt"),
        [(model.INITIAL_WATERMARK,)] * 7,
    )


def test_uncommitted_report_is_not_visible_to_readers(spark, tmp_path):
    initial_tables = {
        name: table(spark, name, rows)
        for name, rows in make_two_city_tables([15]).items()
    }
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create(initial_tables)
    initial_inventory = collect_rows(
        warehouse.current().inventory(model.WAREHOUSE_SCHEMAS)
    )
    run = warehouse.begin(RUN_TIME)
    loads.write_report(run)
    assert run.read(REPORT).count() == 4 and warehouse.read(REPORT).isEmpty()
    warehouse.create(initial_tables)
    assert_same_rows(
        warehouse.current().inventory(model.WAREHOUSE_SCHEMAS), initial_inventory
    )


def test_load_stages_and_quarantines_rows_before_advancing_watermark(
    spark, warehouse_on
):
    history = [("twice", "A1", *ALWAYS_VALID)] * 2
    changed_at = at("10:00:00")
    source = [(card, "A2", changed_at, None) for card in (" new ", "twice", "")]
    source = table(spark, CARDS.source_table, [*source, ("untimed", "A1", None, None)])
    warehouse = warehouse_on({CARDS.history_table: history})

    run = warehouse.begin(RUN_TIME)
    loads.load_dimension(run, source, CARDS)
    assert_same_rows(
        run.read("stg_cards"), [("new", "A2", changed_at), ("twice", "A2", changed_at)]
    )
    assert_same_rows(run.read("stg_cards_del"), zip(["new", "twice", "", "untimed"]))
    assert mark(warehouse, CARDS.history_table) == ALWAYS_VALID[0]
    assert_same_rows(warehouse.read(CARDS.history_table), history)

    run.finish()
    assert_same_rows(
        warehouse.quarantined().select("run", "step", "reject_reason"),
        [(1, "stg_cards", "no_key"), (1, "dim_cards_hist", "several_open")],
    )
    assert mark(warehouse, CARDS.history_table) == changed_at
    assert warehouse.read(CARDS.history_table).count() == 3


def test_deletion_stamped_with_run_time_does_not_advance_watermark(spark, warehouse_on):
    warehouse = warehouse_on({CARDS.history_table: [("C1", "A1", *ALWAYS_VALID)]})
    with warehouse.run(RUN_TIME.replace(microsecond=5)) as run:
        loads.load_dimension(run, table(spark, CARDS.source_table, []), CARDS)
    assert ("C1", "A1", RUN_TIME, OPEN_END, True) in collect_rows(
        warehouse.read(CARDS.history_table)
    )
    assert mark(warehouse, CARDS.history_table) == ALWAYS_VALID[0]


def test_failed_read_is_not_treated_as_empty_source(spark, warehouse_on):
    warehouse = warehouse_on({})
    source_df = table(
        spark, CARDS.source_table, [("C1", "A1", RUN_TIME, None)]
    ).repartition(2)
    failing_df = source_df.withColumn(
        "card_num", raise_error(concat(lit("lost at "), "card_num"))
    )
    with pytest.raises(Exception, match="lost at C1"), warehouse.run(RUN_TIME) as run:
        loads.load_dimension(run, failing_df, CARDS)
    assert warehouse.current().last_run == 0
    with pytest.raises(ValueError, match="not been staged"):
        warehouse.read(CARDS.live_keys_table)


def test_resync_is_idempotent_and_preserves_watermark(
    spark, warehouse_on, messy_tables
):
    warehouse = warehouse_on(messy_tables)
    initial_watermark = mark(warehouse, CARDS.history_table)
    histories = []
    for day in (3, 4):
        with warehouse.run(datetime(2024, 3, day)) as run:
            loads.resync_dimension(run, warehouse.base.read(CARDS.source_table), CARDS)
        histories.append(collect_rows(warehouse.read(CARDS.history_table)))
    assert_same_rows(*histories)
    assert mark(warehouse, CARDS.history_table) == initial_watermark


def test_replay_overwrites_only_rows_from_replayed_files(spark, warehouse_on, tmp_path):
    warehouse = warehouse_on(
        {TRANSACTIONS: [make_transaction("stored", at("09:00:00"))]}
    )
    job = DailyJob(
        warehouse.base, FolderInbox(spark, str(tmp_path / "inbox")), warehouse
    )

    def write_feed_file(day: int, content: bytes) -> None:
        write_files(tmp_path / "inbox", {f"transactions_{day}012024.txt": content})

    # The malformed line is synthetic test data.
    write_feed_file(15, b"h\nfirst;2024-01-15 10:00:00;;;;;\nbroken line\n")
    load_pending(warehouse, job.inbox, RUN_TIME)
    write_feed_file(16, b"h\nlate;2024-01-15 11:00:00;;;;;\n;2024-01-16 10:00:00;;;;;")
    job.run(RUN_TIME)
    assert mark(warehouse, TRANSACTIONS) == at("00:00:00", day=16)
    assert warehouse.read(WATERMARKS).count() == 7
    empty_inbox = FolderInbox(spark, write_files(tmp_path / "tidied", {}))
    with pytest.raises(ValueError, match="left the inbox"):
        DailyJob(warehouse.base, empty_inbox, warehouse).replay()

    write_feed_file(16, b"h\nundated;;;;;;\n")
    job.replay()
    ids_df = warehouse.read(TRANSACTIONS).select("trans_id")
    assert_same_rows(ids_df, zip(["stored", "first", "undated"]))
    assert mark(warehouse, TRANSACTIONS) == at("00:00:00", day=15)
    assert_same_rows(
        warehouse.quarantined().drop("run", "step"),
        [("field_count", "transactions_15012024.txt", 3, "broken line")],
    )


def test_files_load_exactly_once_despite_inbox_cleanup(spark, warehouse_on, tmp_path):
    def make_inbox(senders: str) -> FolderInbox:
        files = {}
        for name in senders:
            files[f"{name}/transactions_15012024.txt"] = (
                f"header\n{name};;;;;;".encode()
            )
            files[f"{name}/passport_blacklist_15012024.xlsx"] = make_workbook(
                [(None, name)]
            )
        return FolderInbox(spark, write_files(tmp_path / senders, files))

    def load_feeds(run, inbox: FolderInbox) -> None:
        for feed in model.FEEDS:
            loads.load_files(run, inbox, feed, run.pending(inbox, feed))

    terminals = [("X", "ATM", "City", None, *ALWAYS_VALID)]
    warehouse = warehouse_on({TERMINALS.history_table: terminals})
    load_pending(warehouse, make_inbox("A"), RUN_TIME)
    load_feeds(warehouse.begin(RUN_TIME), make_inbox("BC"))
    for senders in ("B", "BC", "ABC"):
        load_pending(warehouse, make_inbox(senders), RUN_TIME)
    load_feeds(replay_run := warehouse.reopen(), make_inbox("ABC"))
    replay_run.finish()

    state = warehouse.current()
    assert_same_rows(state.read(TRANSACTIONS).select("trans_id"), zip("ABC"))
    assert_same_rows(state.read(BLACKLIST).select("passport_num"), zip("ABC"))
    assert_same_rows(state.read(TERMINALS.history_table), terminals)
    ledger_df = state.ledger().select(
        left("file_path", lit(1)), "run_no", "stored_rows"
    )
    assert_same_rows(ledger_df, [("A", 1, 1), ("B", 2, 1), ("C", 3, 1)] * 2)


def test_blacklist_keeps_passport_dates_from_earliest_file(
    spark, warehouse_on, tmp_path
):
    files = {
        "passport_blacklist_15012024.xlsx": make_workbook(
            [("2024-01-15", "P"), ("2024-01-15", "P")]
        ),
        "passport_blacklist_16012024.xlsx": make_workbook(
            [("2024-01-01", "P"), (None, "P")]
        ),
    }
    warehouse = warehouse_on({})
    inbox = FolderInbox(spark, write_files(tmp_path / "inbox", files))
    for _ in range(2):
        load_pending(warehouse, inbox, RUN_TIME, [model.BLACKLIST_FEED])
    assert mark(warehouse, BLACKLIST) == at("00:00:00", day=16)
    expected = [("P", date(2024, 1, 15)), ("P", date(2024, 1, 15)), ("P", None)]
    assert_same_rows(warehouse.read(BLACKLIST), expected)


def test_report_partitions_are_sorted_and_overwritten_even_without_hits(warehouse_on):
    warehouse = warehouse_on(make_two_city_tables([14, 15, 16]))
    with warehouse.run(RUN_TIME) as run:
        loads.write_report(run)
    files = sorted(
        Path(warehouse.path(REPORT)).glob("run=1/report_dt=2024-01-15/*.parquet")
    )
    event_times = [
        time for file in files for time in pq.read_table(file)["event_dt"].to_pylist()
    ]
    assert event_times == [at(f"10:0{n}:00") for n in range(1, 5)]
    assert mark(warehouse, REPORT) == at("00:00:00", day=16)

    with warehouse_on(make_two_city_tables([14, 16])).run(RUN_TIME) as run:
        loads.write_report(run, date(2024, 1, 14), date(2024, 1, 15))
    counts_df = warehouse.read(REPORT).groupBy(F.day("report_dt"), "run_no").count()
    assert_same_rows(counts_df, [(14, 2, 4), (16, 1, 4)])
