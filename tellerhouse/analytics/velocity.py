"""Per-transaction card velocity features over trailing 1-hour and 24-hour windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lag, lit, when

from tellerhouse.fraud.rules import is_rejected
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import (
    DAY,
    HOUR,
    SECOND,
    to_ordinal_micros,
    duration_micros,
    time_slot,
)
from tellerhouse.model import MONEY_TOTAL
from tellerhouse.operators.ordered import window_by
from tellerhouse.operators.skew import join_summary, hot_key_condition

VELOCITY_COLUMNS = ("count_1h", "rejects_1h", "count_24h", "amt_24h", "idle_seconds")

_MEASURES = ("_rows", "_rejects", "_amount")


def with_velocity(transactions: DataFrame) -> DataFrame:
    """Add ``VELOCITY_COLUMNS``, dropping transactions with a null card number or timestamp.

    Window bounds are inclusive, so a card's rows with the same timestamp get the same values.
    ``idle_seconds`` is the time since the card's latest strictly earlier transaction.
    """
    valid_transactions = transactions.filter(all_not_null("card_num", "trans_date"))
    events = valid_transactions.withColumns(
        {
            "_tick": to_ordinal_micros("trans_date"),
            "_rows": lit(1),
            "_rejects": when(is_rejected(), 1).otherwise(0),
            "_amount": col("amt"),
        }
    )
    output_cols = [*transactions.columns, *VELOCITY_COLUMNS]
    is_hot_key = hot_key_condition(valid_transactions, "card_num")
    if is_hot_key is None:
        return _compute_trailing_sums(events, "card_num").select(output_cols)
    hot_events = events.filter(is_hot_key)
    hot_velocity = join_summary(
        hot_events, _compute_hot_card_velocity(hot_events), ["card_num", "_tick"]
    )
    return (
        _compute_trailing_sums(events.filter(~is_hot_key), "card_num")
        .select(output_cols)
        .union(hot_velocity.select(output_cols))
    )


def _compute_trailing_sums(events: DataFrame, *partition_keys: str) -> DataFrame:
    """Compute trailing sums as differences of running totals.

    Spark recomputes a sliding window frame for every row, which is quadratic for high-volume cards.
    """
    time_window = window_by(*partition_keys).orderBy("_tick")

    def cumulative_window(offset: int):
        return time_window.rangeBetween(Window.unboundedPreceding, offset)

    def trailing_sum(measure: str, period: timedelta) -> Column:
        current_total, prior_total = (
            F.sum(measure).over(cumulative_window(end))
            for end in (0, -duration_micros(period) - 1)
        )
        return coalesce(current_total, lit(0)) - coalesce(prior_total, lit(0))

    idle_micros = col("_tick") - F.max("_tick").over(cumulative_window(-1))
    return events.withColumns(
        {
            "count_1h": trailing_sum("_rows", HOUR),
            "rejects_1h": trailing_sum("_rejects", HOUR),
            "count_24h": trailing_sum("_rows", DAY),
            "amt_24h": trailing_sum("_amount", DAY).cast(MONEY_TOTAL),
            "idle_seconds": floor(idle_micros / duration_micros(SECOND)),
        }
    )


def _compute_hot_card_velocity(events: DataFrame) -> DataFrame:
    """Compute velocity per distinct timestamp for hot cards, partitioning by day to limit skew.

    Each partition holds the timestamps of its day and the previous day, plus the latest one before
    its day. This bounds it to about two days of distinct timestamps regardless of card volume.
    """
    timestamp_totals = events.groupBy(
        "card_num", time_slot("trans_date", DAY).alias("_day"), "_tick"
    ).agg(*[F.sum(measure).alias(measure) for measure in _MEASURES])
    previous_timestamp = lag(F.max("_tick")).over(
        Window.partitionBy("card_num").orderBy("_day")
    )
    boundary_rows = (
        timestamp_totals.groupBy("card_num", "_day")
        .agg(previous_timestamp.alias("_tick"))
        .filter(all_not_null("_tick"))
        .withColumnRenamed("_day", "_seen_from")
    )
    replicated = timestamp_totals.withColumn(
        "_seen_from", explode(array("_day", col("_day") + 1))
    )
    return (
        _compute_trailing_sums(
            replicated.unionByName(boundary_rows, allowMissingColumns=True),
            "card_num",
            "_seen_from",
        )
        .filter(col("_day") == col("_seen_from"))
        .select("card_num", "_tick", *VELOCITY_COLUMNS)
    )
