"""Train and apply a fraud scoring model, using analyst verdicts as labels.

Features are point-in-time correct: they use only the transaction, its terminal and its card's
history, so the score could have been computed at transaction time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    hour,
    isnull,
    lit,
    log1p,
    try_divide,
    unix_date,
    zeroifnull,
)

from tellerhouse.fraud.rules import DEPOSIT, WITHDRAW, is_rejected
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import cast_to_date, moment
from tellerhouse.learning.features import log_amount, build_terminal_lookup
from tellerhouse.operators.asof import as_of_join
from tellerhouse.operators.skew import join_summary

# Sentinel for missing features. It is below every real value, so a tree split can isolate it.
_MISSING_FEATURE_VALUE = -100.0
_EXAMPLES_PER_TASK = 20_000
_NUM_TREES = 30
_TREE_DEPTH = 8


def get_labelled_transactions(
    transactions: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return transactions both made and reviewed before ``cutoff``, labelled with ``is_fraud``."""
    labels = verdicts.filter(col("reviewed_at") < moment(cutoff)).drop("reviewed_at")
    return transactions.filter(col("trans_date") < moment(cutoff)).join(
        labels, "trans_id"
    )


def with_features(
    target_df: DataFrame, transactions: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Add a ``features`` column to ``target_df``, a subset of ``transactions``."""
    terminal_lookup = build_terminal_lookup(terminals).spread_over(transactions)

    def with_terminal_and_day(df: DataFrame) -> DataFrame:
        day = unix_date(cast_to_date("trans_date"))
        return as_of_join(df, "trans_date", terminal_lookup).withColumn("day", day)

    prior_usage = _aggregate_prior_usage(with_terminal_and_day(transactions))
    enriched = join_summary(
        with_terminal_and_day(target_df),
        prior_usage,
        ["card_num", "terminal_city", "day"],
        "left",
    )
    features = [
        coalesce(feature.cast("double"), lit(_MISSING_FEATURE_VALUE))
        for feature in _feature_columns()
    ]
    return enriched.select(*target_df.columns, array(*features).alias("features"))


def train_fraud_model(examples: DataFrame, model_path: str) -> None:
    """Fit a random forest on ``features`` and ``is_fraud``, and save it to ``model_path``.

    Duplicate transactions count once. With no training examples, the model scores every row 0.
    """
    examples = (
        examples.select("trans_id", "features", "is_fraud").distinct().drop("trans_id")
    )
    num_examples = examples.count()
    if not num_examples:
        placeholder = array_repeat(
            lit(_MISSING_FEATURE_VALUE), len(_feature_columns())
        ).alias("features")
        examples = examples.sparkSession.range(1).select(
            placeholder, lit(False).alias("is_fraud")
        )
    # Bootstrap sampling depends on row position, so fix partitioning and order for reproducibility.
    partitioned = examples.repartition(
        num_examples // _EXAMPLES_PER_TASK + 1, "features"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    train_df = partitioned.sortWithinPartitions("features", "is_fraud").select(
        array_to_vector("features").alias("features"),
        col("is_fraud").cast("double").alias("label", metadata=label_metadata),
    )
    classifier = RandomForestClassifier(
        numTrees=_NUM_TREES, maxDepth=_TREE_DEPTH, minInstancesPerNode=5, seed=0
    )
    classifier.fit(train_df).save(model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model and return the maximum ``score`` (0 to 1) per ``trans_id``."""
    model = RandomForestClassificationModel.load(model_path)
    valid_df = features_df.filter(all_not_null("trans_id"))
    predictions = model.transform(
        valid_df.withColumn("features", array_to_vector("features"))
    )
    fraud_probability = vector_to_array(col("probability"))[1]
    return predictions.groupBy("trans_id").agg(F.max(fraud_probability).alias("score"))


def _feature_columns() -> list[Column]:
    return [
        hour("trans_date"),
        log_amount(),
        col("oper_type") == WITHDRAW,
        col("oper_type") == DEPOSIT,
        is_rejected(),
        col("terminal_type") == "ATM",
        isnull("terminal_city"),
        log1p("uses"),
        try_divide(zeroifnull("uses_here"), "uses"),
        log_amount() - col("usual_level"),
    ]


def _aggregate_prior_usage(transactions: DataFrame) -> DataFrame:
    """Compute prior usage per card, city and day: total count, in-city count and mean log amount.

    The windows run over daily aggregates, not transactions, so they stay small even for hot cards.
    """

    def sum_prior_days(measure: Column, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("day")
        return F.sum(measure).over(window.rangeBetween(Window.unboundedPreceding, -1))

    log_amount_sum = sum_prior_days(F.sum(log_amount()), "card_num")
    amount_count = sum_prior_days(count("amt"), "card_num")
    return (
        transactions.filter(all_not_null("card_num", "day"))
        .groupBy("card_num", "terminal_city", "day")
        .agg(
            sum_prior_days(count("*"), "card_num").alias("uses"),
            try_divide(log_amount_sum, amount_count).alias("usual_level"),
            sum_prior_days(count("*"), "card_num", "terminal_city").alias("uses_here"),
        )
    )
