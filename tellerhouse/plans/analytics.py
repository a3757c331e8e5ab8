"""Turnover, screening, card network and summary jobs over the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.analytics import networks, screening, sketches, turnover
from tellerhouse.analytics.velocity import VELOCITY_COLUMNS, with_velocity
from tellerhouse.model import BLACKLIST_FEED, CARDS, CLIENTS, TERMINALS
from tellerhouse.operators.bloom import build_bloom_filter
from tellerhouse.operators.validation import filter_accepted
from tellerhouse.plans.bank import Bank
from tellerhouse.sources.workbooks import parse_blacklist
from tellerhouse.storage import new_temp_path


def account_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's daily deposits, withdrawals and payments, with a running net total."""
    bank = Bank(spark, folder)
    return turnover.compute_account_turnover(bank.transactions, bank.history(CARDS))


def city_turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up volume, rejects, cards and turnover by city, terminal type and day, with subtotals."""
    bank = Bank(spark, folder)
    return turnover.rollup_by_city(bank.transactions, bank.history(TERMINALS))


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute card activity over the trailing 1-hour and 24-hour windows of each transaction."""
    velocity = with_velocity(Bank(spark, folder).transactions)
    return velocity.select("trans_id", "card_num", "trans_date", *VELOCITY_COLUMNS)


def blacklist_retro_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Screen stored transactions against new, backdated entries in the pending blacklist files."""
    bank = Bank(spark, folder)
    pending_entries = filter_accepted(parse_blacklist(bank.inbox.read(BLACKLIST_FEED)))
    return screening.find_backdated_exposure(
        bank.transactions, bank.histories, bank.blacklist, pending_entries
    )


def approx_blacklist_screen(
    spark: SparkSession, folder: str, filter_path: str | None = None
) -> DataFrame:
    """Find possibly blacklisted source clients, with no false negatives and ~0.1% false positives.

    The Bloom filter is written to ``filter_path`` for reuse. It contains no passport numbers.
    """
    bank = Bank(spark, folder)
    filter_path = filter_path or new_temp_path(spark, "blacklist_filter")
    build_bloom_filter(bank.blacklist, "passport_num").write.parquet(filter_path)
    return screening.find_blacklist_candidates(
        bank.source(CLIENTS), spark.read.parquet(filter_path)
    )


def common_points_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Find terminals that multiple defrauded cards used in the week before their first fraud."""
    bank = Bank(spark, folder)
    return networks.find_common_points_of_compromise(bank.transactions, bank.verdicts)


def cards_used_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find card pairs with back-to-back withdrawals at multiple terminals, a cash-out pattern."""
    return networks.find_cooccurring_card_pairs(Bank(spark, folder).transactions)


def card_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score every card and terminal by propagating risk from cards with confirmed fraud."""
    bank = Bank(spark, folder)
    return networks.propagate_risk(bank.transactions, bank.verdicts)


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct cards per city for each day and its trailing 7-day window."""
    bank = Bank(spark, folder)
    return sketches.estimate_active_cards(bank.transactions, bank.history(TERMINALS))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts per day and operation type."""
    return sketches.estimate_amount_quantiles(Bank(spark, folder).transactions)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find cards and terminals that each account for at least 0.1% of all transactions."""
    return sketches.find_heavy_hitters(Bank(spark, folder).transactions)
