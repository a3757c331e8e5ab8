"""Screening against the passport blacklist outside the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.rules import detect_blacklisted_passport, is_successful
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.money import total
from tellerhouse.functions.text import is_blank, strip_strings
from tellerhouse.operators.bloom import apply_bloom_filter
from tellerhouse.operators.skew import anti_join
from tellerhouse.storage import materialize


def find_backdated_exposure(
    transactions: DataFrame,
    histories: DimensionHistories,
    blacklist: DataFrame,
    incoming_entries: DataFrame,
) -> DataFrame:
    """Summarize stored transactions since the entry date of each newly blacklisted passport.

    Blacklist entries can be backdated, and the daily report never reprocesses closed days.
    """
    earliest_entries = (
        incoming_entries.filter(all_not_null("passport_num", "entry_dt"))
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("entry_dt"))
    )
    new_entries = materialize(
        anti_join(earliest_entries, blacklist, "passport_num"), "listings"
    )
    return (
        detect_blacklisted_passport(transactions, histories, new_entries)
        .groupBy("passport_num", "entry_dt")
        .agg(
            count("*").alias("transactions"),
            count_distinct("card_num").alias("cards"),
            F.min("trans_date").alias("first_trans_date"),
            F.max("trans_date").alias("last_trans_date"),
            total("amt", is_successful()).alias("success_amt"),
        )
    )


def find_blacklist_candidates(
    clients: DataFrame, blacklist_filter: DataFrame
) -> DataFrame:
    """Return distinct client ID and passport pairs that match the blacklist Bloom filter."""
    cleaned = strip_strings(clients.select("client_id", "passport_num"))
    candidates = cleaned.filter(~is_blank("client_id") & ~is_blank("passport_num"))
    return apply_bloom_filter(candidates, "passport_num", blacklist_filter).distinct()
