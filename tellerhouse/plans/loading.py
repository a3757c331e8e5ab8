"""Warehouse load jobs: single-table loads and the daily job that loads all tables."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerhouse import model
from tellerhouse.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    REPORT,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
)
from tellerhouse.operators.validation import filter_accepted
from tellerhouse.plans.bank import RUN_TIME, Bank, format_period_end
from tellerhouse.sources.delimited import parse_transactions
from tellerhouse.storage import materialize, new_temp_path
from tellerhouse.warehouse import erasure, facts, loads, rollback
from tellerhouse.warehouse.daily import DailyJob, load_pending
from tellerhouse.warehouse.store import Warehouse


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately and test recovery on restart."""


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create a warehouse seeded with the history and fact tables; list tables and watermarks."""
    bank = Bank(spark, folder)
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    warehouse.create(
        {name: bank.read(name) for name in model.HISTORY_TABLES + model.FACT_TABLES}
    )
    return warehouse.current().inventory(model.WAREHOUSE_SCHEMAS)


def daily_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the database changes and each feed's oldest delivery; return that day's fraud report."""
    job = _build_daily_job(Bank(spark, folder))
    job.run(run_time)
    return job.warehouse.read(REPORT).drop("run_no")


def backlog_catch_up(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Repeat the daily job until no delivery is pending; return the reports with run numbers."""
    job = _build_daily_job(Bank(spark, folder))
    job.catch_up(run_time)
    return job.warehouse.read(REPORT)


def daily_run_restart(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test recovery by failing, restarting and replaying the daily job; list tables and watermarks.

    The first attempt fails after four of the six loads write their rows, before any watermark update.
    """

    def inject_failure(table: str) -> None:
        raise SimulatedFailure(table)

    job = _build_daily_job(Bank(spark, folder))
    with suppress(SimulatedFailure):
        replace(job, parallel_loads=4, on_stored=inject_failure).run(run_time)
    with job.warehouse.for_several_reports() as warehouse:
        restarted_job = replace(job, warehouse=warehouse)
        restarted_job.run(run_time)
        restarted_job.replay()
    return job.warehouse.current().inventory(model.WATERMARKED_TABLES)


def delivery_rollback(
    spark: SparkSession,
    folder: str,
    file_dt: date = date(2024, 3, 1),
    feeds: Collection[model.Feed] = model.FEEDS,
) -> DataFrame:
    """Load the backlog, roll back one day's deliveries, and count the rows the rollback changed."""
    job = _build_daily_job(Bank(spark, folder))
    with job.warehouse.for_several_reports() as warehouse:
        replace(job, warehouse=warehouse).catch_up(RUN_TIME)
        before_rollback = job.warehouse.current()
        rollback.withdraw(warehouse, file_dt, RUN_TIME, feeds)
    tables = [*model.FACT_TABLES, TERMINALS.history_table, REPORT]
    return rollback.summarize_table_diffs(
        before_rollback, job.warehouse.current(), tables
    )


def client_data_erasure(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = RUN_TIME.replace(year=RUN_TIME.year - 1),
) -> DataFrame:
    """Erase the personal data of clients deleted by ``cutoff`` and return the full history."""
    bank = Bank(spark, folder)
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    warehouse.create(
        {name: bank.read(name) for name in (CLIENTS.history_table, model.BLACKLIST)}
    )
    return format_period_end(erasure.erase_clients(warehouse, cutoff, RUN_TIME))


def accounts_history_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge new, changed and deleted accounts into the SCD2 table and return the full history."""
    bank = Bank(spark, folder)
    return _load_dimension(bank, bank.new_warehouse(), ACCOUNTS, run_time)


def cards_history_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge new, changed and deleted cards into the SCD2 table and return the full history."""
    bank = Bank(spark, folder)
    return _load_dimension(bank, bank.new_warehouse(), CARDS, run_time)


def clients_history_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge new, changed and deleted clients into the SCD2 table and return the full history."""
    bank = Bank(spark, folder)
    return _load_dimension(bank, bank.new_warehouse(), CLIENTS, run_time)


def clients_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load an empty warehouse with one version per client, effective from its last update."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    warehouse.create()
    return _load_dimension(Bank(spark, folder), warehouse, CLIENTS, RUN_TIME)


def cards_history_resync(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile card history with the full source table to catch changes behind the watermark."""
    bank = Bank(spark, folder)
    with bank.new_warehouse().run(run_time) as run:
        loads.resync_dimension(run, bank.source(CARDS), CARDS)
    return format_period_end(run.read(CARDS.history_table))


def accounts_history_repair(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rewrite the account history without overlaps, gaps or redundant versions."""
    with Bank(spark, folder).new_warehouse().run(run_time) as run:
        loads.repair_dimension(run, ACCOUNTS)
    return format_period_end(run.read(ACCOUNTS.history_table))


def terminals_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending terminal snapshots, oldest first, and return the full history."""
    bank = Bank(spark, folder)
    warehouse = bank.new_warehouse()
    load_pending(warehouse, bank.inbox, RUN_TIME, [model.TERMINALS_FEED])
    return format_period_end(warehouse.read(TERMINALS.history_table))


def blacklist_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new passports from all pending deliveries and return the full blacklist."""
    bank = Bank(spark, folder)
    warehouse = bank.new_warehouse()
    load_pending(warehouse, bank.inbox, RUN_TIME, [model.BLACKLIST_FEED])
    return warehouse.read(model.BLACKLIST)


def transactions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts partitioned by day, append all pending deliveries, and return the full table.

    The latest delivery is replayed to show that the load is idempotent.
    """
    bank = Bank(spark, folder)
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    warehouse.create({TRANSACTIONS: bank.transactions})
    inbox, feed = bank.inbox, model.TRANSACTIONS_FEED
    is_latest = col("file_dt").isin(inbox.delivery_dates(feed)[-1:])
    for batch_filter in (~is_latest, is_latest):
        with warehouse.run(RUN_TIME) as run:
            loaded = loads.load_files(
                run, inbox, feed, run.pending(inbox, feed).filter(batch_filter)
            )
    if loaded:
        replay_run = warehouse.reopen()
        loads.load_files(replay_run, inbox, feed, replay_run.pending(inbox, feed))
        replay_run.finish()
    transactions_df = warehouse.current().partitioned(TRANSACTIONS)
    return transactions_df.select(*model.TRANSACTION_COLUMNS, "file_dt")


def transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending transactions by id, so corrections replace old rows; write the fact table."""
    bank = Bank(spark, folder)
    staged_df = materialize(
        parse_transactions(bank.inbox.read(model.TRANSACTIONS_FEED)), "staged"
    )
    merged_df = facts.upsert(bank.transactions, filter_accepted(staged_df))
    return facts.write_by_day(merged_df, new_temp_path(spark, TRANSACTIONS))


def transactions_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the fact table by transaction id and write it with copy and variant counts."""
    deduplicated_df = facts.deduplicate(Bank(spark, folder).transactions)
    return facts.write_by_day(deduplicated_df, new_temp_path(spark, TRANSACTIONS))


def _build_daily_job(bank: Bank) -> DailyJob:
    return DailyJob(sources=bank, inbox=bank.inbox, warehouse=bank.new_warehouse())


def _load_dimension(
    bank: Bank, warehouse: Warehouse, dimension: Dimension, run_time: datetime
) -> DataFrame:
    with warehouse.run(run_time) as run:
        loads.load_dimension(run, bank.source(dimension), dimension)
    return format_period_end(run.read(dimension.history_table))
