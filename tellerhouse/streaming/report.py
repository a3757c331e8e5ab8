"""Streaming version of the daily job's file loads and fraud report."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from tellerhouse import model, storage
from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.report import report_rows
from tellerhouse.fraud.rules import DEFAULT_THRESHOLDS, Thresholds
from tellerhouse.functions.columns import any_of, all_not_null
from tellerhouse.functions.temporal import DAY, calendar_day, cast_to_date
from tellerhouse.model import (
    BLACKLIST_COLUMNS,
    DAY_COLUMN,
    TEXT,
    TRANSACTION_COLUMNS,
    schema,
)
from tellerhouse.operators.validation import filter_accepted, filter_rejected
from tellerhouse.sources.inbox import filter_by_feed
from tellerhouse.sources.workbooks import parse_blacklist
from tellerhouse.streaming.histories import TerminalHistory
from tellerhouse.streaming.ingest import LineParsingJob
from tellerhouse.streaming.tables import DayPartitioner
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.facts import unseen_in_turn

_REPORT_DAY_PARTITIONER = DayPartitioner("report_dt")
_BLACKLIST_ENTRY_COLUMNS = {
    "file_path": TEXT,
    "row_no": model.INT,
    "file_dt": model.DATE,
    **BLACKLIST_COLUMNS,
}


def all_feeds(lines: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Union the line and workbook streams so that they share a checkpoint."""
    return lines.unionByName(
        workbooks.select("file_path", "file_bytes"), allowMissingColumns=True
    )


class LiveReport(LineParsingJob):
    """Consumes the ``all_feeds`` stream and incrementally updates the daily fraud reports.

    The job starts from stored transactions, dimension histories and a blacklist. Each micro-batch
    updates the transactions, blacklist and terminal history concurrently, then rebuilds only the
    affected report partitions: its transaction dates, later dates whose lookback window covers
    them, and all dates from the earliest changed blacklist entry or terminal snapshot onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transactions: DataFrame,
        histories: DimensionHistories,
        blacklist: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self.stored_transactions = transactions
        self.stored_blacklist = blacklist
        self.histories = histories
        self.thresholds = thresholds
        self.terminals = TerminalHistory(
            spark, f"{folder}/terminals", histories.terminals
        )
        self.transactions = self.log(
            "transactions", schema(**TRANSACTION_COLUMNS), "trans_date"
        )
        self.blacklist = self.revisable(
            "blacklist", schema(**BLACKLIST_COLUMNS), "entry_dt"
        )
        self.listings = self.log(
            "listings", schema(**_BLACKLIST_ENTRY_COLUMNS), "file_dt"
        )
        quarantine_schema = schema(**_BLACKLIST_ENTRY_COLUMNS, reject_reason=TEXT)
        self.listing_quarantine = self.log(
            "listing_quarantine", quarantine_schema, "file_dt"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.filter(all_not_null("raw_line"))
        workbooks = batch_df.filter(all_not_null("file_bytes"))
        transaction_days, blacklist_days, snapshot_days = run_concurrently(
            self.spark,
            [
                partial(self._take_transactions, lines.drop("file_bytes"), batch_id),
                partial(self._take_listings, workbooks, batch_id),
                partial(self.terminals.take, workbooks, batch_id),
            ],
        )
        rebuild_from = (
            min(filter(None, blacklist_days + snapshot_days), default=None)
            if batch_id
            else date.min
        )
        if any(transaction_days) or rebuild_from:
            self._rebuild(batch_id, list(filter(None, transaction_days)), rebuild_from)

    def result(self) -> DataFrame:
        return storage.read_folders(
            self.spark, self._report_days(), schema(**model.REPORT_COLUMNS)
        )

    def _take_transactions(self, lines: DataFrame, batch_id: int) -> list[date | None]:
        return self.transactions.append(self.parse(lines, batch_id), batch_id)[1]

    def _take_listings(self, workbooks: DataFrame, batch_id: int) -> list[date | None]:
        """Ingest blacklist workbooks and return the entry dates that changed.

        Previously added entries are recomputed because a late-arriving older file takes precedence
        over a newer one.
        """
        parsed_df = parse_blacklist(filter_by_feed(workbooks, model.BLACKLIST_FEED))
        parsed_df = storage.materialize(parsed_df, "listings")
        self.listing_quarantine.append(filter_rejected(parsed_df), batch_id)
        appended_df, file_dates = self.listings.append(
            filter_accepted(parsed_df), batch_id
        )
        if not file_dates:
            return []
        previous_df = self.listings.read(batch_id)
        old_df, new_df = (
            unseen_in_turn(entries_df, self.stored_blacklist)
            for entries_df in (previous_df, previous_df.union(appended_df))
        )
        return self.blacklist.revise(batch_id, old_df, new_df)

    def _rebuild(
        self, batch_id: int, transaction_days: list[date], rebuild_from: date | None
    ) -> None:
        lookback_days = ceil(self.thresholds.lookback / DAY)
        day_literals = list(map(calendar_day, transaction_days))

        def build_affected_filter(day_col: Column, days_ahead: int = 0) -> Column:
            conditions = [
                date_add(day_col, offset).isin(day_literals)
                for offset in range(-lookback_days, days_ahead + 1)
            ]
            return any_of(
                [
                    *conditions,
                    date_add(day_col, days_ahead) >= calendar_day(rebuild_from),
                ]
            )

        def select_required_transactions(df: DataFrame) -> DataFrame:
            day_col = (
                col(DAY_COLUMN)
                if DAY_COLUMN in df.columns
                else cast_to_date("trans_date")
            )
            return df.filter(build_affected_filter(day_col, lookback_days)).select(
                *TRANSACTION_COLUMNS
            )

        def is_affected(day: date, days_ahead: int = 0) -> bool:
            in_rebuild_range = (
                rebuild_from is not None and (rebuild_from - day).days <= days_ahead
            )
            return in_rebuild_range or any(
                -lookback_days <= (other - day).days <= days_ahead
                for other in transaction_days
            )

        ingested_days = filter(None, self.transactions.parts(batch_id + 1))
        partitions = [day for day in ingested_days if is_affected(day, lookback_days)]
        report_df = report_rows(
            select_required_transactions(self.stored_transactions).union(
                self.transactions.read(batch_id + 1, partitions)
            ),
            replace(self.histories, terminals=self.terminals.as_before(batch_id + 1)),
            self.stored_blacklist.unionByName(self.blacklist.read()),
            self.thresholds,
        )
        report_df = report_df.withColumn(_REPORT_DAY_PARTITIONER.name, col("report_dt"))
        stale_partitions = filter(
            is_affected, map(_REPORT_DAY_PARTITIONER.part, self._report_days())
        )
        affected_df = report_df.filter(build_affected_filter(col("report_dt")))
        storage.replace_partitions(
            affected_df,
            f"{self.folder}/report",
            _REPORT_DAY_PARTITIONER.name,
            stale_partitions,
        )

    def _report_days(self) -> list[str]:
        return storage.glob_paths(
            self.spark, f"{self.folder}/report", f"{_REPORT_DAY_PARTITIONER.name}=*"
        )
