"""Maintain the terminal history in snapshot date order, regardless of file arrival order.

A snapshot that is missing a branch's workbook deletes that branch's terminals. When the workbook
arrives late, the history is therefore rolled back to a run before that date was first loaded, and
all subsequent snapshots are replayed from their landed rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerhouse.functions.temporal import start_of_day
from tellerhouse.model import TERMINALS, TERMINALS_FEED
from tellerhouse.operators.snapshots import (
    apply_snapshot_changes,
    plan_snapshot_changes,
)
from tellerhouse.quality.histories import repair_history
from tellerhouse.sources.inbox import collect_file_dates
from tellerhouse.storage import materialize
from tellerhouse.warehouse.store import Watermark, Snapshot


@dataclass(frozen=True)
class RewoundHistory:
    """An earlier ``history`` version, the rolled-back loads (``undone``), and their snapshots."""

    history: DataFrame
    undone: list[Watermark]
    rows: DataFrame
    dates: list[date]

    @classmethod
    def to_before(cls, cutoff: date, state: Snapshot) -> RewoundHistory:
        """Return the latest history with no snapshot on or after ``cutoff`` and no earlier gaps."""
        loads, undone = state.loads(TERMINALS.history_table), []
        for index, load in reversed(list(enumerate(loads))):
            if load.last_day and load.last_day >= cutoff:
                undone = loads[index:]
                cutoff = min(
                    cutoff,
                    *[
                        later.first_day or later.withdrawn_dt or cutoff
                        for later in undone
                    ],
                )
        start_run = undone[0].run_no if undone else state.last_run + 1
        dates = []
        if undone:
            files = state.files(TERMINALS_FEED).filter(~col("withdrawn"))
            dates = collect_file_dates(files.filter(col("run_no") >= start_run))
        history = state.before(start_run).read(TERMINALS.history_table)
        return cls(history, undone, state.landed(TERMINALS_FEED, start_run), dates)

    @property
    def merging_runs(self) -> list[int]:
        """Run numbers of the rolled-back loads that applied snapshots rather than repairs."""
        return [
            load.run_no for load in self.undone if load.first_day or load.withdrawn_dt
        ]

    def plan(
        self, validated: DataFrame, dates: Collection[date], corrupt_dates: list[date]
    ) -> DataFrame:
        """Compute the changes for the given snapshots. Those with a corrupt file emit no deletes."""
        is_complete = {start_of_day(day): day not in corrupt_dates for day in dates}
        changes = plan_snapshot_changes(self.history, validated, TERMINALS, is_complete)
        return materialize(changes, "changes")

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply the planned changes to the history, and repair it if a repair was rolled back."""
        merged = apply_snapshot_changes(self.history, changes, TERMINALS)
        repairs = [load for load in self.undone if load.run_no not in self.merging_runs]
        return (
            repair_history(merged, TERMINALS, repairs[0].run_time)
            if repairs
            else merged
        )
