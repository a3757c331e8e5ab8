"""Daily batch job: run six loads concurrently, write the fraud report, then commit watermarks.

There is no separate recovery step: after a failure, call the same function again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tellerhouse.fraud.rules import DEFAULT_THRESHOLDS, Thresholds
from tellerhouse.functions.temporal import calendar_day, start_of_day
from tellerhouse.model import (
    DATABASE_DIMENSIONS,
    FEEDS,
    WATERMARKED_TABLES,
    REPORT,
    TRANSACTIONS,
    Dimension,
    Feed,
)
from tellerhouse.operators.marks import get_latest_day
from tellerhouse.sources.inbox import Inbox
from tellerhouse.sources.tables import Tables
from tellerhouse.storage import discarding_intermediates, materialize
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.loads import (
    load_dimension,
    load_files,
    get_report_day,
    write_report,
)
from tellerhouse.warehouse.store import Run, Snapshot, Warehouse


def load_pending(
    warehouse: Warehouse,
    inbox: Inbox,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Load all pending files for the given feeds in one run, without writing a report."""
    with warehouse.run(run_time) as run:
        load_tasks = [
            partial(load_files, run, inbox, feed, run.pending(inbox, feed))
            for feed in feeds
        ]
        run_concurrently(run.spark, load_tasks)


def get_oldest_pending_files(inbox: Inbox, snapshot: Snapshot) -> dict[Feed, DataFrame]:
    """Return each feed's pending files for its oldest pending date, even one loaded before.

    The file list is materialized so that the inbox is listed only once, however often it is used.
    """
    feed_dfs = [
        snapshot.pending(inbox, feed).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    ]
    pending_df = materialize(reduce(DataFrame.union, feed_dfs), "pending")
    oldest_dates = dict(pending_df.groupBy("feed").agg(F.min("file_dt")).collect())

    def get_oldest_files(feed: Feed) -> DataFrame:
        files_df = pending_df.filter(col("feed") == feed.name).select(
            "file_dt", "file_path"
        )
        return files_df.filter(
            col("file_dt") == calendar_day(oldest_dates.get(feed.name))
        )

    return {feed: get_oldest_files(feed) for feed in FEEDS}


@dataclass(frozen=True)
class DailyJob:
    """Loads the source database and inbox files into the warehouse and writes the fraud report.

    ``on_stored`` is called with a table's name after its rows are written and before its watermark
    is committed.
    """

    sources: Tables
    inbox: Inbox
    warehouse: Warehouse
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    parallel_loads: int = 6
    on_stored: Callable[[str], None] | None = None

    def run(self, run_time: datetime) -> int:
        """Load database changes and each feed's oldest pending files; return the run number."""
        run = self.warehouse.begin(run_time)
        with discarding_intermediates(run.spark):
            self._execute(
                run, DATABASE_DIMENSIONS, get_oldest_pending_files(self.inbox, run)
            )
        return run.number

    def catch_up(self, run_time: datetime) -> list[int]:
        """Run until no files are pending and return the run numbers.

        The source database exposes only its current state, so it is merged once per ``run_time``.
        Calling this again with the same time resumes an interrupted catch-up or is a no-op.
        """
        run_numbers = []
        with self.warehouse.for_several_reports() as warehouse:
            while True:
                run = warehouse.begin(run_time)
                loaded_tables = {
                    watermark.table_name
                    for watermark in run.log
                    if watermark.run_time == run.time
                }
                dimensions = [
                    d
                    for d in DATABASE_DIMENSIONS
                    if d.history_table not in loaded_tables
                ]
                with discarding_intermediates(run.spark):
                    files_by_feed = get_oldest_pending_files(self.inbox, run)
                    if (
                        not dimensions
                        and reduce(DataFrame.union, files_by_feed.values()).isEmpty()
                    ):
                        return run_numbers
                    self._execute(run, dimensions, files_by_feed)
                run_numbers.append(run.number)

    def replay(self) -> int:
        """Replay the last run from the state that preceded it, using the same input files."""
        snapshot = self.warehouse.current()
        last_run_tables = {
            watermark.table_name
            for watermark in snapshot.log
            if watermark.run_no == snapshot.last_run
        }
        is_initial_or_retraction = snapshot.last_run in (
            snapshot.opening_run,
            *snapshot.withdrawing_runs(),
        )
        if is_initial_or_retraction or not {TRANSACTIONS, REPORT} <= last_run_tables:
            raise ValueError("The last run was not a daily run")

        def get_last_run_files(feed: Feed) -> DataFrame:
            files_df = snapshot.files(feed).filter(col("run_no") == snapshot.last_run)
            if not files_df.join(
                self.inbox.feed_files(feed), "file_path", "left_anti"
            ).isEmpty():
                raise ValueError(
                    "Files of the last run have left the inbox; rows would be lost"
                )
            return materialize(files_df, "files")

        dimensions = [
            d for d in DATABASE_DIMENSIONS if d.history_table in last_run_tables
        ]
        with discarding_intermediates(snapshot.spark):
            feed_dfs = run_concurrently(
                snapshot.spark, [partial(get_last_run_files, feed) for feed in FEEDS]
            )
            self._execute(
                self.warehouse.reopen(), dimensions, dict(zip(FEEDS, feed_dfs))
            )
        return snapshot.last_run

    def _execute(
        self,
        run: Run,
        dimensions: Sequence[Dimension],
        files_by_feed: Mapping[Feed, DataFrame],
    ) -> None:
        def load_feed(feed: Feed) -> None:
            if load_files(run, self.inbox, feed, files_by_feed[feed]):
                self._announce(feed.target_table)
            elif feed.target_table == TRANSACTIONS:
                latest_day = get_latest_day(run.read(TRANSACTIONS))
                run.loaded(TRANSACTIONS, latest_day and start_of_day(latest_day))

        def load_dimension_changes(dimension: Dimension) -> None:
            load_dimension(run, self.sources.read(dimension.source_table), dimension)
            self._announce(dimension.history_table)

        load_tasks = [partial(load_feed, feed) for feed in files_by_feed]
        load_tasks += [
            partial(load_dimension_changes, dimension) for dimension in dimensions
        ]
        with discarding_intermediates(run.spark):
            run_concurrently(run.spark, load_tasks, self.parallel_loads)
            report_day = get_report_day(run)
            report_task = partial(
                write_report, run, first_day=report_day, thresholds=self.thresholds
            )
            run_concurrently(run.spark, [report_task, run.store_quarantine])
            self._announce(REPORT)
            run.finish(WATERMARKED_TABLES)

    def _announce(self, table: str) -> None:
        if self.on_stored:
            self.on_stored(table)
