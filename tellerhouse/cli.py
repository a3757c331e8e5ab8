"""Command-line interface for managing a warehouse."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tellerhouse import model
from tellerhouse.session import build_session
from tellerhouse.sources.inbox import FolderInbox
from tellerhouse.sources.jdbc import Database
from tellerhouse.sources.tables import ParquetTables, Tables
from tellerhouse.warehouse import erasure, loads, rollback
from tellerhouse.warehouse.daily import DailyJob
from tellerhouse.warehouse.store import Warehouse

log = logging.getLogger("tellerhouse")

_FEEDS = {feed.name: feed for feed in model.FEEDS}
_DIMENSIONS = {dimension.name: dimension for dimension in model.DIMENSIONS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print the watermarks."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    base_source = ParquetTables(spark, args.base) if args.base else None
    warehouse = Warehouse(spark, args.warehouse, base_source)
    args.command(warehouse, args)
    warehouse.read(model.WATERMARKS).orderBy("table_name").show(truncate=False)


def init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the tables and initialize the watermarks."""
    tables = model.HISTORY_TABLES + model.FACT_TABLES if args.copy_from else ()
    source = ParquetTables(warehouse.spark, args.copy_from)
    warehouse.create({table: source.read(table) for table in tables}, args.replace)


def run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the daily job once, or resume an interrupted run."""
    _build_daily_job(warehouse, args).run(args.run_time)


def catch_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repeat the daily run until no delivery is pending."""
    _build_daily_job(warehouse, args).catch_up(args.run_time)


def replay(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replay the last daily run, for example with corrected files."""
    _build_daily_job(warehouse, args).replay()


def withdraw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back the files loaded for one date and rebuild downstream data."""
    feeds = [_FEEDS[name] for name in args.feed or _FEEDS]
    rollback.withdraw(warehouse, args.date, args.run_time, feeds)


def erase(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Erase personal data from all stored history for clients deleted by the cutoff time."""
    erasure.erase_clients(warehouse, args.deleted_by, args.run_time)


def report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the fraud report for a date range (all dates by default)."""
    with warehouse.run(args.run_time) as current_run:
        loads.write_report(current_run, args.first_day, args.last_day)


def resync(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Reconcile a dimension history with a full snapshot of its source table."""
    dimension = _DIMENSIONS[args.dimension]
    source_df = _open_source_database(warehouse.spark, args).read(
        dimension.source_table
    )
    with warehouse.run(args.run_time) as current_run:
        loads.resync_dimension(current_run, source_df, dimension)


def repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild a dimension history without overlaps, gaps or redundant versions."""
    with warehouse.run(args.run_time) as current_run:
        loads.repair_dimension(current_run, _DIMENSIONS[args.dimension])


def status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the last run's quarantined row counts by step and reject reason."""
    quarantined_df = warehouse.quarantined()
    last_run_df = quarantined_df.filter(
        quarantined_df["run"] == warehouse.current().last_run
    )
    last_run_df.groupBy("step", "reject_reason").count().orderBy("step").show(
        100, truncate=False
    )


def _open_source_database(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.source_folder:
        return ParquetTables(spark, args.source_folder)
    with open(args.source_database, "rb") as config_file:
        return Database(spark, **tomllib.load(config_file))


def _build_daily_job(warehouse: Warehouse, args: argparse.Namespace) -> DailyJob:
    return DailyJob(
        _open_source_database(warehouse.spark, args),
        FolderInbox(warehouse.spark, args.inbox),
        warehouse,
        on_stored=lambda table: log.info("stored %s", table),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tellerhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    now = datetime.now().replace(microsecond=0)
    parsers = {}
    for command in (
        init,
        run,
        catch_up,
        replay,
        withdraw,
        erase,
        report,
        resync,
        repair,
        status,
    ):
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = parsers[command] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.add_argument(
            "--base", help="a folder of earlier histories and facts, read in place"
        )
    for command in (run, catch_up, withdraw, erase, report, resync, repair):
        parsers[command].add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=now,
            help="by default the present",
        )
    for command in (run, catch_up, replay, resync):
        source_group = parsers[command].add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source-database", help="a TOML file with the JDBC settings"
        )
        source_group.add_argument(
            "--source-folder", help="a folder with the source tables as Parquet"
        )
    for command in (run, catch_up, replay):
        parsers[command].add_argument(
            "--inbox", required=True, help="the folder of feed files"
        )
    parsers[init].add_argument(
        "--copy-from", help="a folder of histories and facts to take over"
    )
    parsers[init].add_argument(
        "--replace", action="store_true", help="even if data is loaded"
    )
    parsers[withdraw].add_argument(
        "date", type=date.fromisoformat, help="as in the file names"
    )
    parsers[withdraw].add_argument(
        "--feed", action="append", choices=_FEEDS, help="by default all"
    )
    parsers[erase].add_argument(
        "--deleted-by", required=True, type=datetime.fromisoformat
    )
    parsers[report].add_argument("--first-day", type=date.fromisoformat)
    parsers[report].add_argument("--last-day", type=date.fromisoformat)
    parsers[resync].add_argument(
        "dimension", choices=[d.name for d in model.DATABASE_DIMENSIONS]
    )
    parsers[repair].add_argument("dimension", choices=list(_DIMENSIONS))
    return parser
