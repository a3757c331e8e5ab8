"""Turnover by account and location, using dimension values as of the transaction time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    when,
    zeroifnull,
)

from tellerhouse.fraud.enrich import with_terminal
from tellerhouse.fraud.rules import (
    DEPOSIT,
    PAYMENT,
    WITHDRAW,
    is_successful,
    is_rejected,
)
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.money import total
from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.operators.asof import Lookup, as_of_join
from tellerhouse.operators.intervals import get_distinct_periods
from tellerhouse.operators.ordered import window_by
from tellerhouse.operators.scd2 import is_distinct_from
from tellerhouse.operators.skew import KeyProfile, partitioned_group_by, get_task_count

_OPERATION_TYPE_BY_TOTAL = {
    "deposits": DEPOSIT,
    "withdrawals": WITHDRAW,
    "payments": PAYMENT,
}


def compute_account_turnover(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Sum successful deposits, withdrawals and payments per account and day, with a running net."""
    oper_type = col("oper_type")
    successful = transactions.filter(
        is_successful()
        & all_not_null("amt")
        & oper_type.isin(*_OPERATION_TYPE_BY_TOTAL.values())
    )
    account_lookup = Lookup.of(
        get_distinct_periods(cards, "card_num", "account_num"), "card_num"
    )
    net_amount = col("deposits") - col("withdrawals") - col("payments")
    running_window = Window.partitionBy("account_num").orderBy("trans_day")
    return (
        as_of_join(
            successful,
            "trans_date",
            account_lookup.spread_over(successful),
            how="inner",
        )
        .groupBy("account_num", cast_to_date("trans_date").alias("trans_day"))
        .agg(
            count("*").alias("transactions"),
            *[
                total("amt", oper_type == code).alias(name)
                for name, code in _OPERATION_TYPE_BY_TOTAL.items()
            ],
        )
        .withColumn("running_net", F.sum(net_amount).over(running_window))
    )


def rollup_by_city(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Aggregate volume and turnover by city, terminal type and day, with subtotals.

    ``depth`` is the number of grouping columns used for a row. It distinguishes subtotals from
    groups with a null city or terminal type.

    Distinct cards are counted by sorting each card's rows and counting only its first in each
    group. This makes the count additive, so no task has to hold a group's cards in memory.
    """
    rollup_cols = ["terminal_city", "terminal_type", "trans_day"]
    card_day_keys = ["card_num", "trans_day"]
    valid_transactions = transactions.filter(all_not_null("trans_date")).withColumn(
        "trans_day", cast_to_date("trans_date")
    )
    profile = KeyProfile.of(valid_transactions, ["terminal"], card_day_keys)
    enriched = with_terminal(
        valid_transactions, terminals, *rollup_cols[:2], profile=profile
    )
    card_totals = partitioned_group_by(
        enriched, card_day_keys, *rollup_cols[:2], profile=profile
    ).agg(
        count("*").alias("transactions"),
        count_if(is_rejected()).alias("rejects"),
        F.sum(when(is_successful(), col("amt"))).alias("success_amt"),
    )
    card_window = window_by("card_num").orderBy(rollup_cols)
    hierarchy = list(enumerate(["card_num", *rollup_cols]))
    change_depths = [
        when(is_distinct_from(name, lag(name).over(card_window)), depth)
        for depth, name in hierarchy
    ]
    counts = [F.sum(name).alias(name) for name in ("transactions", "rejects")]
    turnover = total("success_amt").alias("success_amt")
    daily_totals = (
        card_totals.repartition(
            get_task_count(card_totals.sparkSession, profile.total), "card_num"
        )
        .withColumn(
            "new_from_depth", when(all_not_null("card_num"), coalesce(*change_depths))
        )
        .groupBy(*rollup_cols, "new_from_depth")
        .agg(*counts, turnover, count("*").alias("uses"))
    )
    depth = len(rollup_cols) - bit_count(grouping_id())
    card_counts = [
        F.sum(when(col("new_from_depth") <= level, col("uses")))
        for level, _ in hierarchy
    ]
    return (
        daily_totals.rollup(rollup_cols)
        .agg(
            depth.alias("depth"), *counts, array(*card_counts).alias("cards"), turnover
        )
        .withColumn("cards", zeroifnull(get("cards", "depth")))
        .select(
            "depth", *rollup_cols, "transactions", "rejects", "cards", "success_amt"
        )
    )
