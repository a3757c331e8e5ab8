"""Streaming ingestion of transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.model import (
    DATE,
    DAY_COLUMN,
    LONG,
    TEXT,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_FEED,
    schema,
)
from tellerhouse.operators.skew import join_summary
from tellerhouse.operators.validation import filter_accepted, filter_rejected
from tellerhouse.sources.delimited import parse_transactions
from tellerhouse.sources.inbox import add_line_numbers, filter_by_feed
from tellerhouse.storage import materialize
from tellerhouse.streaming.job import StreamingJob

_LINEAGE_COLUMNS = {"file_path": TEXT, "line_no": LONG, "file_dt": DATE}


class LineParsingJob(StreamingJob):
    """Parses lines from ``FolderInbox.stream_lines`` or a table and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        quarantine_schema = schema(
            **_LINEAGE_COLUMNS, raw_line=TEXT, reject_reason=TEXT
        )
        self.quarantine = self.log("quarantine", quarantine_schema, "file_dt")

    def parse(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Parse a micro-batch, quarantine rejected lines and return the accepted transactions."""
        lines_df = (
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df)
        )
        parsed_df = parse_transactions(filter_by_feed(lines_df, TRANSACTIONS_FEED))
        parsed_df = materialize(parsed_df, "parsed")
        self.quarantine.append(filter_rejected(parsed_df), batch_id)
        return filter_accepted(parsed_df)


class TransactionIngest(LineParsingJob):
    """Ingests each file's transactions exactly once, partitioned by file date.

    The checkpoint marks a file as processed only after its rows are written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.landed = self.log(
            "landed", schema(**_LINEAGE_COLUMNS, **TRANSACTION_COLUMNS), "file_dt"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed.append(self.parse(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.landed.read()


class NewTransactions(LineParsingJob):
    """Deduplicates transactions within the stream and against those already stored.

    Identical rows share a transaction date, so checking that date's partition is enough to detect
    a duplicate, however late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self.stored = stored_df
        self.passed = self.log("passed", schema(**TRANSACTION_COLUMNS), "trans_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = list(TRANSACTION_COLUMNS)
        incoming_df = self.parse(batch_df, batch_id).select(columns)
        days = [
            day
            for (day,) in incoming_df.select(cast_to_date("trans_date"))
            .distinct()
            .collect()
        ]
        day_col = (
            col(DAY_COLUMN)
            if DAY_COLUMN in self.stored.columns
            else cast_to_date("trans_date")
        )
        stored_df = self.stored.filter(day_col.isin(days) | day_col.isNull()).select(
            columns
        )
        seen_df = stored_df.union(self.passed.read(batch_id, days))
        self.passed.append(
            join_summary(
                incoming_df.distinct(), seen_df.distinct(), columns, "left_anti"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.passed.read()
