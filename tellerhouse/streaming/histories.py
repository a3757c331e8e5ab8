"""Streaming jobs that maintain SCD2 histories from out-of-order changes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tellerhouse import storage
from tellerhouse.functions.temporal import start_of_day
from tellerhouse.model import (
    DATE,
    INT,
    TERMINALS,
    TERMINALS_FEED,
    TEXT,
    TIMESTAMP,
    Dimension,
    schema,
)
from tellerhouse.operators.marks import get_history_watermark
from tellerhouse.operators.scd2 import merge_change_log, get_open_versions
from tellerhouse.operators.skew import join_summary
from tellerhouse.operators.snapshots import (
    apply_snapshot_changes,
    plan_snapshot_changes,
)
from tellerhouse.operators.validation import (
    filter_accepted,
    filter_rejected,
    validate_keyed,
)
from tellerhouse.sources.changes import clean_changes
from tellerhouse.sources.inbox import filter_by_feed
from tellerhouse.sources.workbooks import (
    decode_terminals,
    is_unreadable,
    stamp_file_date,
    validate_terminals,
)
from tellerhouse.storage import materialize
from tellerhouse.streaming.job import StreamingJob
from tellerhouse.streaming.tables import ByKey
from tellerhouse.threads import run_concurrently

_VERSIONS_PER_BUCKET = 100_000


class ChangeHistory(StreamingJob):
    """Merges a change stream into an SCD2 history, keeping every intermediate version.

    Changes at or before the watermark of ``initial_history`` are ignored. Conflicting rows for the
    same key and second are all quarantined, even if one of them has already been merged.

    The history and change log are hash-partitioned by key into ``num_buckets`` buckets, and each
    micro-batch reads and rewrites only the buckets containing its keys. By default, the bucket
    count scales with the size of the initial history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimension: Dimension,
        initial_history: DataFrame,
        num_buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.dimension = dimension
        self.opening = initial_history
        self.mark = get_history_watermark(initial_history)
        partitioner = ByKey(
            dimension.key,
            num_buckets or initial_history.count() // _VERSIONS_PER_BUCKET + 1,
        )
        change_columns = {**dimension.columns, "update_dt": TIMESTAMP}
        self.changes = self.log("changes", schema(**change_columns), partitioner)
        self.first_open = self.log("first_open", initial_history.schema, partitioner)
        self.history = self.revisable("history", initial_history.schema, partitioner)
        quarantine_schema = schema(**change_columns, reject_reason=TEXT)
        self.quarantine = self.revisable(
            "quarantine", quarantine_schema, by="update_dt"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key = self.dimension.key
        attributes = self.dimension.attributes
        if batch_id == 0:
            self.first_open.append(get_open_versions(self.opening), batch_id)
        cleaned = clean_changes(batch, self.dimension, self.mark)
        new_changes, buckets = self.changes.append(cleaned, batch_id)
        affected_keys = new_changes.select(key).distinct()
        base_versions = join_summary(
            self.first_open.read(1, buckets), affected_keys, key, "left_semi"
        )
        base_versions = materialize(base_versions, "open_versions")

        def validate_and_merge(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
            validated = validate_keyed(
                changes.distinct(), key, attributes, within=["update_dt"]
            )
            validated = materialize(validated, "judged")
            return merge_change_log(
                base_versions, filter_accepted(validated), self.dimension
            ), filter_rejected(validated)

        stored = self.changes.read(batch_id, buckets)
        prior_changes = join_summary(stored, affected_keys, key, "left_semi")
        old_versions, old_rejects = (
            validate_and_merge(prior_changes)
            if stored.inputFiles()
            else (base_versions, None)
        )
        new_versions, new_rejects = validate_and_merge(prior_changes.union(new_changes))
        if batch_id == 0:
            new_versions = new_versions.unionByName(self.opening)
        run_concurrently(
            self.spark,
            [
                partial(self.history.revise, batch_id, old_versions, new_versions),
                partial(self.quarantine.revise, batch_id, old_rejects, new_rejects),
            ],
        )

    def result(self) -> DataFrame:
        return self.history.read()


class TerminalHistory(StreamingJob):
    """Applies terminal workbooks to an SCD2 history in file date order, not arrival order.

    Each workbook is decoded once and its rows are stored. The history is saved after every
    delivery, and each micro-batch rebuilds it from the earliest affected delivery. A terminal that
    was deleted because its branch's workbook was late is therefore restored with no history gap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_history: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.opening = initial_history
        columns = {
            "file_path": TEXT,
            "row_no": INT,
            "file_dt": DATE,
            **TERMINALS.columns,
        }
        self.rows = self.log("rows", schema(**columns), "file_dt")
        self._judged_row = schema(**columns, reject_reason=TEXT)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.take(batch, batch_id)

    def take(self, batch: DataFrame, batch_id: int) -> list[date]:
        """Process a micro-batch and return the affected delivery dates."""
        workbooks = filter_by_feed(batch, TERMINALS_FEED)
        # Add a marker row per file so a delivery is recorded even if its workbooks have no rows.
        file_markers = workbooks.select("file_path", "file_dt")
        new_rows = decode_terminals(workbooks).unionByName(
            file_markers, allowMissingColumns=True
        )
        _, affected_dates = self.rows.append(new_rows, batch_id)
        delivery_dates = sorted(self.rows.parts(batch_id + 1))
        for previous_dt, file_dt in zip([None, *delivery_dates], delivery_dates):
            if affected_dates and file_dt >= min(affected_dates):
                self._apply(self._history_after(previous_dt), file_dt, batch_id)
        return affected_dates

    def result(self) -> DataFrame:
        return self._history_after(max(self.rows.parts(), default=None))

    def as_before(self, next_batch_id: int) -> DataFrame:
        """Return the same history as ``result``, for callers that know the next batch ID."""
        return self._history_after(max(self.rows.parts(next_batch_id), default=None))

    def quarantined(self) -> DataFrame:
        """Return the rejected rows and unreadable files from all deliveries."""
        folders = storage.glob_paths(self.spark, self.folder, "quarantine/day=*")
        return storage.read_folders(self.spark, folders, self._judged_row)

    def _history_after(self, file_dt: date | None) -> DataFrame:
        if file_dt is None:
            return self.opening
        folder = f"{self.folder}/history/day={file_dt}"
        return storage.read_folders(self.spark, [folder], self.opening.schema)

    def _apply(self, history: DataFrame, file_dt: date, batch_id: int) -> None:
        rows = self.rows.read(batch_id + 1, [file_dt]).filter(isnotnull("row_no"))
        validated = validate_terminals(rows)

        def write_history() -> None:
            is_complete = {
                start_of_day(file_dt): rows.filter(is_unreadable()).isEmpty()
            }
            snapshot = stamp_file_date(validated)
            changes = plan_snapshot_changes(history, snapshot, TERMINALS, is_complete)
            merged = apply_snapshot_changes(
                history, materialize(changes, "changes"), TERMINALS
            )
            merged.write.parquet(
                f"{self.folder}/history/day={file_dt}", mode="overwrite"
            )

        def write_rejects() -> None:
            filter_rejected(validated).write.parquet(
                f"{self.folder}/quarantine/day={file_dt}", "overwrite"
            )

        run_concurrently(self.spark, [write_history, write_rejects])
