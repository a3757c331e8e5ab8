"""Sketch-based aggregations that keep shuffles small regardless of transaction volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tellerhouse.fraud.enrich import with_terminal
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.operators.skew import join_summary
from tellerhouse.storage import materialize

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000
_BUCKETS_PER_HEAVY_HITTER = 16


def estimate_active_cards(
    transactions: DataFrame, terminals: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct cards per city, daily and over a trailing window of ``window_days`` days.

    Scans transactions once to build daily HyperLogLog sketches, then merges them for each window.
    """
    enriched = with_terminal(
        transactions.filter(all_not_null("card_num", "trans_date")),
        terminals,
        "terminal_city",
    )
    city_window = Window.partitionBy("terminal_city").orderBy(unix_date("trans_day"))
    trailing_window = city_window.rangeBetween(1 - window_days, 0)
    return (
        enriched.filter(all_not_null("terminal_city"))
        .groupBy("terminal_city", cast_to_date("trans_date").alias("trans_day"))
        .agg(hll_sketch_agg(xxhash64("card_num"), _HLL_BITS).alias("sketch"))
        .select(
            "terminal_city",
            "trans_day",
            hll_sketch_estimate("sketch").alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                "cards_week"
            ),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per day and operation type, with at most 0.01% rank error.

    The sketch stores doubles, so distinct large amounts can round to the same value. To return an
    actual amount, a second pass counts those below each estimate and picks among the ties by rank.
    """
    group_cols = ["trans_day", "oper_type"]
    amounts = transactions.filter(all_not_null("trans_date", "amt")).select(
        cast_to_date("trans_date").alias("trans_day"),
        "oper_type",
        "amt",
        col("amt").cast("double").alias("nearest_double"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = amounts.groupBy(group_cols).agg(
        count("*").alias("transactions"),
        percentile_approx("nearest_double", probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    # Count each amount that matches an estimate separately, and bucket those between estimates.
    value = col("nearest_double")
    bucket = sum(
        (value > get("estimates", index)).cast("int")
        for index in range(len(probabilities))
    )
    candidate = when(array_contains("estimates", value), col("amt"))
    rank_window = Window.partitionBy(group_cols).orderBy(
        "stretch", asc_nulls_first("amt")
    )
    ranked = (
        join_summary(amounts, materialize(estimates, "estimates"), group_cols)
        .groupBy(
            *group_cols, "transactions", bucket.alias("stretch"), candidate.alias("amt")
        )
        .agg(count("*").alias("copies"))
        .withColumn("last_rank", F.sum("copies").over(rank_window))
        .filter(all_not_null("amt"))
    )

    def get_nearest_rank_amount(probability: float) -> Column:
        rank_offset = ceil(col("transactions") * probability) - col("last_rank")
        distance = greatest(rank_offset, 1 - col("copies") - rank_offset, lit(0))
        return F.min(struct(distance, "amt"))["amt"]

    quantiles = [
        get_nearest_rank_amount(prob).alias(f"p{p}")
        for prob, p in zip(probabilities, percentiles)
    ]
    return ranked.groupBy(*group_cols, "transactions").agg(*quantiles)


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find cards and terminals with at least ``min_share`` of the rows where that key is non-null.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, so the second pass counts only keys in those, with no false negatives.
    """
    keys = (
        transactions.select(col("card_num").alias("card"), "terminal")
        .unpivot([], ["card", "terminal"], "key_type", "key_value")
        .filter(all_not_null("key_value"))
        .withColumn(
            "bucket",
            pmod(
                xxhash64("key_value"), lit(int(_BUCKETS_PER_HEAVY_HITTER / min_share))
            ),
        )
    )
    total_rows = F.sum("count").over(Window.partitionBy("key_type"))
    heavy_buckets = (
        keys.groupBy("key_type", "bucket")
        .count()
        .withColumn("all_rows", total_rows)
        .filter(col("count") / col("all_rows") >= min_share)
    )
    # At most 1 / min_share buckets per key type meet the threshold, bounding the broadcast size.
    return (
        keys.join(broadcast(heavy_buckets), ["key_type", "bucket"])
        .groupBy("key_type", "key_value", "all_rows")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / col("all_rows") >= min_share)
        .drop("all_rows")
    )
