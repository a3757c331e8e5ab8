"""Fraud alerts and activity monitors on a stream of transactions."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.types import StructType

from tellerhouse.fraud import rules
from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.report import find_document_hits
from tellerhouse.fraud.rules import DEFAULT_THRESHOLDS, Thresholds
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import time_slot
from tellerhouse.model import (
    MONEY,
    REPORT_COLUMNS,
    TEXT,
    TIMESTAMP,
    TRANSACTION_COLUMNS,
    schema,
)
from tellerhouse.operators.skew import join_summary
from tellerhouse.storage import materialize
from tellerhouse.streaming.job import StreamingJob

_CARD_USAGE_COLUMNS = {
    "trans_id": TEXT,
    "card_num": TEXT,
    "trans_date": TIMESTAMP,
    "terminal": TEXT,
}


class DocumentAlerts(StreamingJob):
    """Emits passport and account alerts, evaluating each transaction independently."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        histories: DimensionHistories,
        blacklist: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self.histories = histories
        self.blacklist = blacklist
        self.alerts = self.log(
            "alerts", schema(trans_id=TEXT, **REPORT_COLUMNS), "report_dt"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.append(
            find_document_hits(batch, self.histories, self.blacklist), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class WindowedRecomputeJob(StreamingJob):
    """Maintains a result whose rows each depend only on one key's events in ``window_duration``.

    Each micro-batch loads the stored events near its own in time, evaluates them with and without
    the new events, and writes the difference. Rows at the boundary of the loaded range may be
    incorrect, but they are identical in both evaluations and cancel out.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        window_duration: timedelta,
        event_schema: StructType,
        result_schema: StructType,
    ) -> None:
        super().__init__(spark, folder)
        self.key = key
        self.reach = window_duration
        self.events = self.log("events", event_schema, "trans_date")
        timestamp_col = next(
            field.name for field in result_schema if field.dataType == TIMESTAMP
        )
        self.output = self.revisable("output", result_schema, by=timestamp_col)

    @abstractmethod
    def select_events(self, transactions: DataFrame) -> DataFrame:
        """Return the events to store as state, given transactions with a non-null timestamp."""

    @abstractmethod
    def evaluate(self, events: DataFrame) -> DataFrame:
        """Compute the result for a set of events."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        selected = self.select_events(batch.filter(all_not_null("trans_date")))
        new_events, days = self.events.append(selected, batch_id)
        stored = self.events.read(batch_id, days, self.reach)
        if not stored.inputFiles():
            self.output.revise(batch_id, None, self.evaluate(new_events))
            return
        slot = time_slot("trans_date", self.reach)
        affected_slots = new_events.select(
            self.key, explode(sequence(slot - 1, slot + 1)).alias("slot")
        )
        nearby_events = join_summary(
            stored.withColumn("slot", slot),
            affected_slots.distinct(),
            affected_slots.columns,
        )
        nearby_events = materialize(nearby_events.drop("slot"), "neighbours")
        self.output.revise(
            batch_id,
            self.evaluate(nearby_events),
            self.evaluate(nearby_events.union(new_events)),
        )

    def result(self) -> DataFrame:
        return self.output.read()


class CityChangeAlerts(WindowedRecomputeJob):
    """Emits city-change alerts, retracting one if a late transaction falls between its pair."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terminals: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        alert_schema = schema(
            **_CARD_USAGE_COLUMNS,
            terminal_city=TEXT,
            prev_trans_date=TIMESTAMP,
            prev_city=TEXT,
        )
        super().__init__(
            spark,
            folder,
            "card_num",
            thresholds.city_window,
            schema(**_CARD_USAGE_COLUMNS),
            alert_schema,
        )
        self.terminals = terminals
        self.thresholds = thresholds

    def select_events(self, transactions: DataFrame) -> DataFrame:
        return transactions

    def evaluate(self, events: DataFrame) -> DataFrame:
        return rules.city_change(events, self.terminals, self.thresholds)


class AmountProbingAlerts(WindowedRecomputeJob):
    """Emits alerts for decreasing amounts. A late withdrawal can complete or break a sequence."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        event_schema = schema(**TRANSACTION_COLUMNS)
        alert_schema = schema(
            **_CARD_USAGE_COLUMNS,
            amt=MONEY,
            first_trans_date=TIMESTAMP,
            first_amt=MONEY,
        )
        super().__init__(
            spark,
            folder,
            "card_num",
            thresholds.probing_window,
            event_schema,
            alert_schema,
        )
        self.thresholds = thresholds

    def select_events(self, transactions: DataFrame) -> DataFrame:
        return transactions.filter(col("oper_type") == rules.WITHDRAW)

    def evaluate(self, events: DataFrame) -> DataFrame:
        return rules.amount_probing(events, self.thresholds)
