"""Cardholder snapshots, ownership history and document expiry."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import moment
from tellerhouse.model import DATE
from tellerhouse.operators.asof import (
    Lookup,
    is_valid_at,
    has_valid_bounds,
    overlap_join,
)
from tellerhouse.operators.scd2 import get_live_versions


def get_holders_as_of(histories: DimensionHistories, as_of: datetime) -> DataFrame:
    """Return cards active at ``as_of``, left-joined to the account and client active at that time."""
    is_active = is_valid_at(moment(as_of)) & ~col("deleted_flg")
    account_cols = ["account_num", "valid_to", "client"]
    client_cols = ["passport_num", "passport_valid_to", "phone"]
    cards = histories.cards.filter(is_active & all_not_null("card_num")).select(
        "card_num", "account_num"
    )
    clients = histories.clients.filter(is_active).select(
        col("client_id").alias("client"), *client_cols
    )
    return (
        cards.join(
            histories.accounts.filter(is_active).select(account_cols),
            "account_num",
            "left",
        )
        .join(clients, "client", "left")
        .select("card_num", *account_cols, *client_cols)
    )


def build_holder_timeline(histories: DimensionHistories) -> DataFrame:
    """Return one row per period in which a card, account and client version overlap."""

    def get_valid_versions(history: DataFrame) -> DataFrame:
        return history.filter(
            all_not_null(history.columns[0]) & has_valid_bounds()
        ).distinct()

    clients = get_valid_versions(histories.clients).withColumnRenamed(
        "client_id", "client"
    )
    card_accounts = _intersect_histories(
        get_valid_versions(histories.cards),
        get_valid_versions(histories.accounts),
        "account_num",
    )
    return _intersect_histories(card_accounts, clients, "client").select(
        "card_num",
        "account_num",
        "client",
        "valid_to",
        "passport_num",
        "phone",
        col("effective_from").alias("period_from"),
        col("effective_to").alias("period_to"),
        col("deleted_flg").alias("any_deleted"),
    )


def find_expiring_documents(
    transactions: DataFrame,
    histories: DimensionHistories,
    today: date | None,
    horizon_days: int = 30,
) -> DataFrame:
    """Find active cards whose ``account`` or ``passport`` expires soon, with their last use time."""

    def days_until(expiry_col: str):
        return datediff(expiry_col, lit(today).cast(DATE))

    def select_expiring(
        versions: DataFrame, key: str, document_type: str, expiry_col: str
    ) -> DataFrame:
        expiring = versions.filter(days_until(expiry_col).between(1, horizon_days))
        return expiring.select(key, lit(document_type), expiry_col).toDF(
            key, "document", "expires_on"
        )

    accounts = get_live_versions(histories.accounts)
    clients = get_live_versions(histories.clients).withColumnRenamed(
        "client_id", "client"
    )
    passports = select_expiring(
        clients, "client", "passport", "passport_valid_to"
    ).distinct()
    owners = accounts.select("account_num", "client").distinct()
    documents = select_expiring(
        accounts, "account_num", "account", "valid_to"
    ).unionByName(owners.join(passports, "client").drop("client"))
    cards = get_live_versions(histories.cards).filter(all_not_null("card_num"))
    last_use = transactions.groupBy("card_num").agg(
        F.max("trans_date").alias("last_used")
    )
    return (
        cards.select("card_num", "account_num")
        .distinct()
        .join(documents.distinct(), "account_num")
        .select(
            "card_num",
            "document",
            "expires_on",
            days_until("expires_on").alias("days_left"),
        )
        .distinct()
        .join(last_use, "card_num", "left")
    )


def _intersect_histories(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Join two SCD2 histories on overlapping periods, marking a row deleted if either version is."""
    lookup = Lookup.of(right.withColumnRenamed("deleted_flg", "_deleted"), join_key)
    is_deleted = col("deleted_flg") | col("_deleted")
    return (
        overlap_join(left, lookup)
        .withColumn("deleted_flg", is_deleted)
        .drop("_deleted")
    )
