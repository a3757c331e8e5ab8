"""Cluster cards into segments with similar usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
    zeroifnull,
)

from tellerhouse.fraud.rules import DEPOSIT, WITHDRAW
from tellerhouse.functions.columns import all_not_null
from tellerhouse.learning.features import log_amount
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently

SEGMENT_FEATURES = ("activity", "cash_share", "amount_level")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_SCALE_EPSILON = 1e-12


def compute_card_features(transactions: DataFrame) -> DataFrame:
    """Compute each card's log transaction count, share of cash operations and mean log amount."""
    is_cash = col("oper_type").isin(WITHDRAW, DEPOSIT)
    return (
        transactions.filter(all_not_null("card_num"))
        .groupBy("card_num")
        .agg(
            ln(count("*")).alias("activity"),
            (count_if(is_cash) / count("*")).alias("cash_share"),
            zeroifnull(avg(log_amount())).alias("amount_level"),
        )
    )


def segment_cards(
    transactions: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each card's features and ``segment``, using k-means on the standardised features.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` models is used.
    """
    cards = materialize(compute_card_features(transactions), "traits")
    stats = cards.agg(
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in SEGMENT_FEATURES]
    ).first()
    if stats.activity[0] is None:
        return cards.withColumn("segment", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev > _SCALE_EPSILON else lit(0.0)
        for name, (mean, stddev) in stats.asDict().items()
    ]
    features_df = cards.withColumn("features", array_to_vector(array(*standardised)))
    fit_jobs = [
        partial(
            KMeans(k=num_segments, maxIter=100, tol=0.005, seed=seed).fit, features_df
        )
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(cards.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return (
        best_model.setPredictionCol("segment").transform(features_df).drop("features")
    )
