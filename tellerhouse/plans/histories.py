"""Jobs that query and audit the SCD2 histories and resolve client identities."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.analytics import holders, identities
from tellerhouse.model import ACCOUNTS, CLIENTS, DATABASE_DIMENSIONS, DIMENSIONS
from tellerhouse.operators.marks import get_latest_day
from tellerhouse.plans.bank import Bank, format_period_end
from tellerhouse.quality.histories import get_attribute_changes, audit, reconcile
from tellerhouse.quality.links import audit_links, uses_after_deletion
from tellerhouse.threads import run_concurrently


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys with gaps or overlapping, duplicate or invalid versions in all four histories."""
    bank = Bank(spark, folder)
    audits = [
        partial(audit, bank.history(dimension), dimension) for dimension in DIMENSIONS
    ]
    return reduce(DataFrame.union, run_concurrently(spark, audits))


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the source tables with their histories and return the mismatched keys."""
    bank = Bank(spark, folder)
    mismatches = [
        reconcile(bank.source(d), bank.history(d), d) for d in DATABASE_DIMENSIONS
    ]
    return reduce(DataFrame.union, mismatches)


def transaction_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions per day that reference a missing, deleted or ambiguous dimension version."""
    bank = Bank(spark, folder)
    return audit_links(bank.transactions, bank.histories)


def transactions_after_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Report funds moved through a deleted card, account, client or terminal."""
    bank = Bank(spark, folder)
    return uses_after_deletion(bank.transactions, bank.histories)


def client_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of individual client attribute changes, with old and new values."""
    return get_attribute_changes(Bank(spark, folder).history(CLIENTS), CLIENTS)


def card_holders_as_of(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Return the cards that were active at ``as_of``, with their account and client at that time."""
    return holders.get_holders_as_of(Bank(spark, folder).histories, as_of)


def card_holder_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the card, account and client histories into a timeline of each card's holders."""
    return format_period_end(
        holders.build_holder_timeline(Bank(spark, folder).histories), "period_to"
    )


def expiring_documents_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Find active cards that will trigger an expiry rule within 30 days of the latest transaction."""
    bank = Bank(spark, folder)
    latest_day = get_latest_day(bank.transactions)
    return holders.find_expiring_documents(
        bank.transactions, bank.histories, latest_day
    )


def shared_passport_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of clients who held the same passport number at the same time."""
    shared_periods = identities.find_shared_passports(
        Bank(spark, folder).history(CLIENTS)
    )
    return format_period_end(shared_periods, "shared_to")


def duplicate_client_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of client records that likely belong to the same person."""
    return identities.find_duplicate_candidates(Bank(spark, folder).history(CLIENTS))


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients into connected components linked by shared passports, phones and accounts."""
    bank = Bank(spark, folder)
    return identities.cluster_identities(bank.history(CLIENTS), bank.history(ACCOUNTS))


def blacklist_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hops from a client to a blacklisted one via shared passports, phones or accounts."""
    bank = Bank(spark, folder)
    clients = bank.history(CLIENTS)
    accounts = bank.history(ACCOUNTS)
    return identities.compute_blacklist_distance(clients, accounts, bank.blacklist)
