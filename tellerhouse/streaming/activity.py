"""Streaming jobs that monitor terminal and card activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from tellerhouse.fraud.rules import is_rejected
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.money import total
from tellerhouse.functions.temporal import (
    moment,
    shift_timestamp,
    slot_start,
    time_slot,
)
from tellerhouse.model import LONG, MONEY_TOTAL, TEXT, TIMESTAMP, schema
from tellerhouse.operators.asof import Period
from tellerhouse.operators.intervals import with_island_id
from tellerhouse.operators.skew import (
    KeyProfile,
    join_summary,
    partitioned_group_by,
    get_task_count,
)
from tellerhouse.storage import materialize
from tellerhouse.streaming.alerts import WindowedRecomputeJob
from tellerhouse.streaming.job import StreamingJob


class RejectWindows(WindowedRecomputeJob):
    """Finds sliding windows in which a terminal rejected at least ``min_rejects`` transactions.

    A window starts every ``slide`` and lasts ``slide * panes``. State holds only pre-aggregated
    totals per terminal and pane, so a high-volume terminal costs no more than any other.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slide: timedelta = timedelta(minutes=20),
        panes: int = 3,
        min_rejects: int = 3,
    ) -> None:
        metrics = {"transactions": LONG, "rejects": LONG, "rejected_amt": MONEY_TOTAL}
        pane_schema = schema(terminal=TEXT, trans_date=TIMESTAMP, **metrics)
        window_schema = schema(terminal=TEXT, window_start=TIMESTAMP, **metrics)
        super().__init__(
            spark, folder, "terminal", slide * panes, pane_schema, window_schema
        )
        self.slide = slide
        self.panes = panes
        self.min_rejects = min_rejects

    def select_events(self, transactions: DataFrame) -> DataFrame:
        pane = time_slot("trans_date", self.slide)
        with_pane = transactions.filter(all_not_null("terminal")).withColumn(
            "pane", pane
        )
        return (
            partitioned_group_by(with_pane, ["terminal", "pane"])
            .agg(
                *_count_aggregates(), total("amt", is_rejected()).alias("rejected_amt")
            )
            .withColumn("trans_date", slot_start("pane", self.slide))
        )

    def evaluate(self, events: DataFrame) -> DataFrame:
        window_starts = [
            shift_timestamp("trans_date", -self.slide * i) for i in range(self.panes)
        ]
        num_partitions = get_task_count(self.spark, events.count() * self.panes)
        # Repartition before exploding so each pane is shuffled once, not once per window.
        return (
            events.repartition(num_partitions, "terminal")
            .withColumn("window_start", explode(array(*window_starts)))
            .groupBy("terminal", "window_start")
            .agg(*_sum_aggregates("transactions", "rejects", "rejected_amt"))
            .filter(col("rejects") >= self.min_rejects)
            .hint("rebalance")
        )


class CardSessions(StreamingJob):
    """Sessionizes transactions by card. A session ends after more than ``gap`` of inactivity.

    The sessions table also serves as the job's state. When new transactions extend or connect
    stored sessions, those sessions are retracted and replaced by the merged session.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=20)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        session_schema = schema(
            card_num=TEXT,
            session_start=TIMESTAMP,
            session_end=TIMESTAMP,
            transactions=LONG,
            rejects=LONG,
            total_amt=MONEY_TOTAL,
        )
        self.sessions = self.revisable("sessions", session_schema, by="session_end")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        slot = time_slot("trans_date", self.gap)
        keys = ["card_num", "slot"]
        events = batch.filter(all_not_null("card_num", "trans_date")).withColumn(
            "slot", slot
        )
        profile = KeyProfile.of(events, keys)
        partial_sessions = (
            partitioned_group_by(events, keys, profile=profile)
            .agg(
                *_session_bounds("trans_date", "trans_date"),
                *_count_aggregates(),
                total("amt").alias("total_amt"),
            )
            .select(self.sessions.columns.names)
        )
        if batch_id == 0:
            self.sessions.revise(
                batch_id, None, self._merged(partial_sessions, profile.total)
            )
            return
        partial_sessions = materialize(partial_sessions, "fragments")
        cutoff = Period.of(partial_sessions, "session_start").first - self.gap
        days = [
            day
            for day in self.sessions.revisions.parts(batch_id)
            if day >= cutoff.date()
        ]
        stored = self.sessions.as_before(batch_id, days)
        recent = stored.filter(col("session_end") >= moment(cutoff))
        affected = join_summary(
            recent, partial_sessions.select("card_num").distinct(), "card_num"
        )
        merged = self._merged(
            affected.union(partial_sessions), recent.count() + profile.total
        )
        self.sessions.revise(batch_id, affected, merged)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _merged(self, partial_sessions: DataFrame, max_rows: int) -> DataFrame:
        bounds = ("session_start", "session_end")
        # Each task buffers every row twice: once for the sort and once for the aggregation.
        num_partitions = get_task_count(self.spark, 2 * max_rows)
        return (
            with_island_id(
                partial_sessions, "card_num", *bounds, self.gap, num_partitions
            )
            .groupBy("card_num", "island")
            .agg(
                *_session_bounds(*bounds),
                *_sum_aggregates("transactions", "rejects", "total_amt"),
            )
        )


def _count_aggregates() -> list[Column]:
    return [count("*").alias("transactions"), count_if(is_rejected()).alias("rejects")]


def _sum_aggregates(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _session_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]
