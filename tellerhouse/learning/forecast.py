"""Forecast daily cash withdrawals per city."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    percentile,
    sequence,
    zeroifnull,
)

from tellerhouse.fraud.enrich import with_terminal
from tellerhouse.fraud.rules import WITHDRAW, is_successful
from tellerhouse.functions.columns import ColumnLike, all_not_null
from tellerhouse.functions.money import total
from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.operators.intervals import get_distinct_periods
from tellerhouse.storage import materialize

# Weighted medians need integer weights. They decay from this value and never drop below 1.
_MAX_RECENCY_WEIGHT = 1_000_000


def aggregate_daily_withdrawals(
    transactions: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Count successful ``withdrawals`` and sum their amounts as ``cash``, per city and ``day``."""
    is_valid_withdrawal = (
        (col("oper_type") == WITHDRAW) & is_successful() & (col("amt") > 0)
    )
    city_periods = get_distinct_periods(terminals, "terminal_id", "terminal_city")
    return (
        with_terminal(
            transactions.filter(is_valid_withdrawal), city_periods, "terminal_city"
        )
        .filter(all_not_null("terminal_city"))
        .groupBy("terminal_city", cast_to_date("trans_date").alias("day"))
        .agg(count("*").alias("withdrawals"), total("amt").alias("cash"))
    )


def forecast_cash(
    daily_df: DataFrame, first_day: date, days: int = 7, half_life_days: float = 28
) -> DataFrame:
    """Return forecast and actual cash per city and day, starting at ``first_day``.

    Takes the output of ``aggregate_daily_withdrawals`` and fits on all days before ``first_day``.
    Weekly seasonality is the median withdrawal count per weekday, computed bank-wide because those
    counts are stable. Only the level is city-specific: the median ratio of the city's cash to the
    bank-wide daily withdrawal count, up to the city's last active day. Medians keep a single
    outlier from distorting a week. Their weights decay exponentially with age, according to
    ``half_life_days``, as does the level of a city that is inactive while others are still active.
    """
    daily_df = materialize(daily_df, "cash")
    history = daily_df.filter(col("day") < first_day)
    volumes = history.groupBy("day").agg(F.sum("withdrawals").alias("volume"))
    date_bounds = history.agg(F.min("day"), F.max("day")).first()
    min_day, max_day = (lit(day or first_day) for day in date_bounds)

    def decay_factor(start: ColumnLike, end: ColumnLike) -> Column:
        return F.pow(0.5, datediff(end, start) / half_life_days)

    def weighted_median(value: ColumnLike, as_of: ColumnLike) -> Column:
        return percentile(
            value, 0.5, floor(_MAX_RECENCY_WEIGHT * decay_factor("day", as_of)) + 1
        )

    def fill_date_range(cities: DataFrame, start: Column, end: Column) -> DataFrame:
        date_spine = cities.withColumn("day", explode(sequence(start, end)))
        joined = date_spine.join(daily_df, ["terminal_city", "day"], "left")
        return joined.withColumns(
            {"weekday": F.weekday("day"), "cash": zeroifnull("cash")}
        )

    weekday = F.weekday("day").alias("weekday")
    seasonality = volumes.groupBy(weekday).agg(
        weighted_median("volume", max_day).alias("usual")
    )
    cities = history.groupBy("terminal_city").agg(F.max("day").alias("last_day"))
    levels = (
        fill_date_range(cities, min_day, col("last_day"))
        .join(volumes, "day")
        .groupBy("terminal_city", "last_day")
        .agg(
            weighted_median(
                col("cash").cast("double") / col("volume"), "last_day"
            ).alias("level"),
            weighted_median("volume", "last_day").alias("any_weekday"),
        )
    )
    forecast = (
        col("level")
        * decay_factor("last_day", max_day)
        * coalesce("usual", "any_weekday")
    )
    return (
        fill_date_range(levels, lit(first_day), lit(first_day + timedelta(days - 1)))
        .join(seasonality, "weekday", "left")
        .select(
            "terminal_city",
            col("day").alias("forecast_day"),
            col("cash").alias("actual_amt"),
            forecast.alias("forecast_amt"),
        )
    )
