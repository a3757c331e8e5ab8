"""High-water marks for tracking incremental load progress."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from tellerhouse.functions.columns import ColumnLike
from tellerhouse.model import INITIAL_WATERMARK


class MaxTimeObserver:
    """Records a timestamp column's maximum while ``rows`` is written, avoiding an extra scan."""

    def __init__(self, rows: DataFrame, column: ColumnLike) -> None:
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.max(column).cast("string").alias("newest")
        )

    def value(self) -> datetime | None:
        timestamp_str = self._observation.get["newest"]
        return datetime.fromisoformat(timestamp_str) if timestamp_str else None


class DistinctDatesObserver:
    """Records a date column's distinct values while ``rows`` is written.

    Dates have low cardinality, so they are safe to collect.
    """

    def __init__(self, rows: DataFrame, column: ColumnLike) -> None:
        self._observation = Observation()
        dates = collect_set(column).cast("array<string>")
        self.rows = rows.observe(self._observation, dates.alias("dates"))

    def value(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._observation.get["dates"]))


def get_max_value(rows: DataFrame, column: str, default: Any = None) -> Any:
    """Return a column's maximum, or ``default`` if it has no non-null values."""
    value = rows.agg(F.max(column)).first()[0]
    return default if value is None else value


def get_history_watermark(history: DataFrame) -> datetime:
    """Return the latest ``effective_from`` in a history, including tombstones."""
    return get_max_value(history, "effective_from", INITIAL_WATERMARK)


def get_latest_day(transactions: DataFrame) -> date | None:
    """Return the date of the latest transaction, or None if no transaction has a timestamp."""
    max_timestamp = get_max_value(transactions, "trans_date")
    return max_timestamp and max_timestamp.date()
