"""Entry points that run each streaming job until all of its input files are processed.

To run a job continuously or resume it later, instantiate its class with your own folder and call
``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.model import (
    CLIENTS,
    LINES,
    TERMINALS,
    TRANSACTIONS,
    FRAUD_REVIEWS,
    WORKBOOKS,
)
from tellerhouse.plans.bank import Bank, format_period_end
from tellerhouse.storage import new_temp_path
from tellerhouse.streaming.activity import CardSessions, RejectWindows
from tellerhouse.streaming.alerts import (
    AmountProbingAlerts,
    CityChangeAlerts,
    DocumentAlerts,
)
from tellerhouse.streaming.histories import ChangeHistory, TerminalHistory
from tellerhouse.streaming.ingest import NewTransactions, TransactionIngest
from tellerhouse.streaming.report import LiveReport, all_feeds
from tellerhouse.streaming.verdicts import VerdictMatching, interleave


def stream_transactions_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest transactions from incoming files, processing each file exactly once."""
    job = TransactionIngest(spark, new_temp_path(spark, "ingest"))
    return job.drain(Bank(spark, folder).stream(LINES))


def stream_transactions_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incoming transactions within the stream and against stored transactions."""
    bank = Bank(spark, folder)
    job = NewTransactions(
        spark, new_temp_path(spark, "new_transactions"), bank.transactions
    )
    return job.drain(bank.stream(LINES))


def stream_terminals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the terminal history from workbooks that arrive incrementally and out of order."""
    bank = Bank(spark, folder)
    job = TerminalHistory(
        spark, new_temp_path(spark, "terminals"), bank.history(TERMINALS)
    )
    return format_period_end(job.drain(bank.stream(WORKBOOKS)))


def stream_clients_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a stream of client changes into the history, preserving every intermediate state."""
    bank = Bank(spark, folder)
    job = ChangeHistory(
        spark, new_temp_path(spark, "clients"), CLIENTS, bank.history(CLIENTS)
    )
    return format_period_end(job.drain(bank.stream(CLIENTS.source_table)))


def stream_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all three feeds as they arrive and keep each day's fraud report up to date."""
    bank = Bank(spark, folder)
    initial_state = bank.transactions, bank.histories, bank.blacklist
    job = LiveReport(spark, new_temp_path(spark, "live_report"), *initial_state)
    return job.drain(all_feeds(bank.stream(LINES), bank.stream(WORKBOOKS)))


def stream_document_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise passport and account alerts as transactions arrive."""
    bank = Bank(spark, folder)
    job = DocumentAlerts(
        spark, new_temp_path(spark, "documents"), bank.histories, bank.blacklist
    )
    return job.drain(bank.stream(TRANSACTIONS))


def stream_city_change(spark: SparkSession, folder: str) -> DataFrame:
    """Update city change alerts as transactions arrive, including arbitrarily late data."""
    bank = Bank(spark, folder)
    job = CityChangeAlerts(
        spark, new_temp_path(spark, "city_change"), bank.history(TERMINALS)
    )
    return job.drain(bank.stream(TRANSACTIONS))


def stream_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Update amount probing alerts as transactions arrive, including arbitrarily late data."""
    job = AmountProbingAlerts(spark, new_temp_path(spark, "amount_probing"))
    return job.drain(Bank(spark, folder).stream(TRANSACTIONS))


def stream_terminal_reject_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-hour sliding windows in which a terminal rejected three or more operations."""
    job = RejectWindows(spark, new_temp_path(spark, "reject_windows"))
    return job.drain(Bank(spark, folder).stream(TRANSACTIONS))


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's transactions, ending a session after a gap of over 20 minutes."""
    job = CardSessions(spark, new_temp_path(spark, "sessions"))
    return job.drain(Bank(spark, folder).stream(TRANSACTIONS))


def stream_review_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Join incoming transactions to analyst verdicts issued within a week."""
    bank = Bank(spark, folder)
    job = VerdictMatching(spark, new_temp_path(spark, "verdicts"))
    return job.drain(interleave(bank.stream(TRANSACTIONS), bank.stream(FRAUD_REVIEWS)))
