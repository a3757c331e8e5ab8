"""Unsupervised anomaly scoring of transactions against each card's typical behavior."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    ln,
    when,
    zeroifnull,
)

from tellerhouse.fraud.rules import DEPOSIT, WITHDRAW, is_rejected
from tellerhouse.functions.columns import first_matching_label, all_not_null
from tellerhouse.learning.features import log_amount, build_terminal_lookup
from tellerhouse.operators.asof import as_of_join
from tellerhouse.operators.skew import join_summary

# Per-card statistics are smoothed with a bank-wide prior, weighted as this many transactions.
_PRIOR_ROWS = 5
_HOURS_PER_DAY_PART = 6
_MIN_VARIANCE = 0.01
# Number of categories for each behavioral feature.
_BEHAVIOR_CARDINALITIES = {"hour": 24 // _HOURS_PER_DAY_PART, "operation": 4}


def compute_anomaly_scores(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Score each transaction with a card and timestamp against the card's other transactions.

    ``score`` is the sum of four surprisal terms, in nats: ``amount``, ``city``, ``hour`` and
    ``operation``. ``main_reason`` names the largest. For cards with little history, the bank-wide
    prior dominates every term except ``city``, which is not smoothed.
    """
    oper_type = F.col("oper_type")
    operation = (
        when(is_rejected(), 0)
        .when(oper_type == WITHDRAW, 1)
        .when(oper_type == DEPOSIT, 2)
    )
    events_df = transactions.filter(all_not_null("card_num", "trans_date")).withColumns(
        {
            "level": log_amount(),
            "hour": floor(hour("trans_date") / _HOURS_PER_DAY_PART).cast("int"),
            "operation": operation.otherwise(3),
        }
    )
    global_stats = (
        events_df.agg(*_alias_columns(_sufficient_statistics())).first().asDict()
    )
    with_city_df = as_of_join(
        events_df, "trans_date", build_terminal_lookup(terminals).spread_over(events_df)
    )
    card_stats_df = events_df.groupBy("card_num").agg(
        *_alias_columns(_sufficient_statistics())
    )
    city_counts_df = with_city_df.groupBy("card_num", "terminal_city").agg(
        count("*").alias("rows_here")
    )
    card_city_stats_df = join_summary(city_counts_df, card_stats_df, "card_num")

    city_frequency = F.col("rows_here") / F.col("rows")
    surprisal_exprs = {
        "amount": _amount_surprisal(global_stats),
        "city": when(all_not_null("terminal_city"), ln(1 / city_frequency)).otherwise(
            0.0
        ),
        **{
            feature: _behavior_surprisal(feature, global_stats)
            for feature in _BEHAVIOR_CARDINALITIES
        },
    }
    surprisal_cols = {reason: F.col(f"{reason}_surprise") for reason in surprisal_exprs}
    max_surprisal = greatest(*surprisal_cols.values())
    return (
        join_summary(with_city_df, card_city_stats_df, ["card_num", "terminal_city"])
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            *[
                expr.alias(f"{reason}_surprise")
                for reason, expr in surprisal_exprs.items()
            ],
        )
        .withColumn("score", sum(surprisal_cols.values()))
        .withColumn(
            "main_reason",
            first_matching_label(
                {r: col == max_surprisal for r, col in surprisal_cols.items()}
            ),
        )
    )


def _sufficient_statistics() -> dict[str, Column]:
    """Return a fixed set of aggregate expressions that summarize any group of transactions."""
    log_amt = F.col("level")
    return {
        "rows": count("*"),
        "levels": count(log_amt),
        "level_sum": zeroifnull(F.sum(log_amt)),
        "level_squares": zeroifnull(F.sum(log_amt * log_amt)),
        **{
            f"{feature}_{category}": count_if(F.col(feature) == category)
            for feature, cardinality in _BEHAVIOR_CARDINALITIES.items()
            for category in range(cardinality)
        },
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _amount_surprisal(global_stats: dict) -> Column:
    log_amt = F.col("level")
    prior_weight = _PRIOR_ROWS / max(global_stats["levels"], 1)
    sample_size = F.col("levels") - 1 + _PRIOR_ROWS
    mean = (
        F.col("level_sum") - log_amt + prior_weight * global_stats["level_sum"]
    ) / sample_size
    mean_square = (
        F.col("level_squares")
        - log_amt * log_amt
        + prior_weight * global_stats["level_squares"]
    ) / sample_size
    variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    return zeroifnull((log_amt - mean) ** 2 / variance / 2)


def _behavior_surprisal(feature: str, global_stats: dict) -> Column:
    count_columns = [
        f"{feature}_{category}" for category in range(_BEHAVIOR_CARDINALITIES[feature])
    ]
    smoothed_counts = [
        F.col(name) + _PRIOR_ROWS * global_stats[name] / max(global_stats["rows"], 1)
        for name in count_columns
    ]
    leave_one_out_count = get(array(*smoothed_counts), feature) - 1
    return ln((F.col("rows") - 1 + _PRIOR_ROWS) / leave_one_out_count)
