"""Helpers for building test rows and evaluating column expressions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DataType

from tellerhouse.model import OPEN_END, TEXT, schema
from tellerhouse.storage import create_small_dataframe
from tests.support.banks import collect_rows

ALWAYS_VALID = (datetime(2020, 1, 1), OPEN_END, False)


def at(time_of_day: str, day: int = 15) -> datetime:
    """Return the timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02} {time_of_day}")


def make_transaction(
    trans_id: str | None,
    timestamp: datetime | None,
    card: str | None = "C1",
    kind: str = "PAYMENT",
    amount: int | None = 1,
    result: str = "SUCCESS",
    terminal: str | None = "X",
) -> tuple:
    amt = None if amount is None else Decimal(amount)
    return (trans_id, timestamp, card, kind, amt, result, terminal)


def evaluate(
    spark: SparkSession, expression: Column, values: list, kind: DataType = TEXT
) -> list:
    """Evaluate an expression over a ``value`` column holding the given values."""
    df = create_small_dataframe(spark, zip(values), schema(value=kind))
    return [result for (result,) in collect_rows(df.select(expression))]
