"""Machine learning jobs on stored transactions: scoring, segmentation and forecasting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerhouse.functions.temporal import moment
from tellerhouse.learning import anomalies, forecast, scoring, segments
from tellerhouse.model import TERMINALS
from tellerhouse.plans.bank import Bank
from tellerhouse.storage import materialize, new_temp_path

# Models are trained on data available before this time and applied to later data.
CUTOFF = datetime(2024, 2, 22)


def fraud_score_model(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on labels known before ``cutoff``, save the model, and score later transactions."""
    bank = Bank(spark, folder)
    model_path = model_path or new_temp_path(spark, "fraud_model")
    in_scoring_period = col("trans_date") >= moment(cutoff)
    input_df = scoring.get_labelled_transactions(
        bank.transactions, bank.verdicts, cutoff
    ).unionByName(bank.transactions.filter(in_scoring_period), allowMissingColumns=True)
    features_df = scoring.with_features(
        input_df, bank.transactions, bank.history(TERMINALS)
    )
    features_df = materialize(
        features_df.select("trans_id", "trans_date", "features", "is_fraud"), "features"
    )
    scoring.train_fraud_model(features_df.filter(~in_scoring_period), model_path)
    return scoring.score(features_df.filter(in_scoring_period), model_path)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's anomaly score for its card and the top contributing feature."""
    bank = Bank(spark, folder)
    return anomalies.compute_anomaly_scores(bank.transactions, bank.history(TERMINALS))


def card_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards into four segments by activity, cash share and mean log amount."""
    return segments.segment_cards(Bank(spark, folder).transactions)


def city_cash_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return a one-week forecast of cash withdrawals per city, alongside the actuals."""
    bank = Bank(spark, folder)
    withdrawals_df = forecast.aggregate_daily_withdrawals(
        bank.transactions, bank.history(TERMINALS)
    )
    return forecast.forecast_cash(withdrawals_df, cutoff.date())
