"""Jobs for the individual fraud rules, the combined report and rule hit statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.analytics import alerts
from tellerhouse.fraud import report, rules
from tellerhouse.fraud.enrich import enrich_transactions
from tellerhouse.model import REPORT, INITIAL_WATERMARK, TERMINALS, TRANSACTIONS_FEED
from tellerhouse.operators.marks import get_latest_day
from tellerhouse.operators.validation import filter_accepted
from tellerhouse.plans import steps
from tellerhouse.plans.bank import RUN_TIME, Bank
from tellerhouse.sources.delimited import parse_transactions
from tellerhouse.warehouse import loads

_TRANSACTION_COLUMNS = ("trans_id", "card_num", "trans_date")


def transactions_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with its account, client and city as of the transaction time."""
    bank = Bank(spark, folder)
    return enrich_transactions(bank.transactions, bank.histories)


def fraud_expired_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions made after the holder's passport expired (event type 1)."""
    bank = Bank(spark, folder)
    hits = rules.detect_expired_passport(bank.transactions, bank.histories)
    return hits.select(
        *_TRANSACTION_COLUMNS, "passport_num", "passport_valid_to", "fio", "phone"
    )


def fraud_blacklisted_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions made after the holder's passport was blacklisted (event type 1).

    A transaction appears once per matching blacklist entry.
    """
    bank = Bank(spark, folder)
    hits = rules.detect_blacklisted_passport(
        bank.transactions, bank.histories, bank.blacklist
    )
    return hits.select(
        *_TRANSACTION_COLUMNS, "passport_num", "entry_dt", "fio", "phone"
    )


def fraud_expired_account(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions made on an expired account (event type 2)."""
    bank = Bank(spark, folder)
    hits = rules.detect_expired_account(bank.transactions, bank.histories)
    return hits.select(
        *_TRANSACTION_COLUMNS, "account_num", "valid_to", "passport_num", "fio", "phone"
    )


def fraud_city_change(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions within an hour of the card's previous one, in another city (event type 3)."""
    bank = Bank(spark, folder)
    return rules.city_change(bank.transactions, bank.history(TERMINALS))


def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Find withdrawals that succeed after three rejects of decreasing amounts (event type 4).

    The whole sequence must fall within 20 minutes.
    """
    return rules.amount_probing(Bank(spark, folder).transactions)


def fraud_city_change_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the city change rule across all of each client's cards."""
    bank = Bank(spark, folder)
    return rules.detect_city_change_by_client(bank.transactions, bank.histories)


def fraud_report_daily(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Write and return the fraud report for ``day``, defaulting to the latest transaction date."""
    with Bank(spark, folder).new_warehouse().run(RUN_TIME) as run:
        day = day or loads.get_report_day(run)
        loads.write_report(run, day, day)
    return run.read(REPORT).drop("run_no")


def fraud_report_backfill(
    spark: SparkSession, folder: str, first_day: date | None = None
) -> DataFrame:
    """Backfill the report for all days, or from ``first_day``; return its rows numbered per day."""
    with Bank(spark, folder).new_warehouse().run(RUN_TIME) as run:
        loads.write_report(run, first_day)
    return report.with_row_number(run.report()).select(
        "report_dt", "row_no", "event_dt", "passport", "fio", "phone", "event_type"
    )


def fraud_report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how pending late transactions and backdated blacklist entries change past reports."""
    bank = Bank(spark, folder)
    last_day = get_latest_day(bank.transactions) or INITIAL_WATERMARK.date()
    pending_transactions = filter_accepted(
        parse_transactions(bank.inbox.read(TRANSACTIONS_FEED))
    )
    return alerts.compute_report_restatement(
        bank.transactions,
        bank.histories,
        bank.blacklist,
        late_transactions=report.filter_with_lookback(
            pending_transactions, None, last_day
        ),
        new_listings=steps.unseen_entries(spark, folder),
    )


def fraud_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts the sequence rules would raise under each of 13 threshold settings."""
    bank = Bank(spark, folder)
    return alerts.sweep_thresholds(bank.transactions, bank.history(TERMINALS))


def fraud_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize hits, passports and hit rate per day and event type."""
    bank = Bank(spark, folder)
    return alerts.summarize_daily_hits(
        steps.union_hits(spark, folder), bank.transactions
    )


def fraud_repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Find passports that appear in the report on more than one day."""
    return alerts.find_repeat_offenders(steps.union_hits(spark, folder))


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's hits into cases for review; a gap of over a day starts a new case."""
    return alerts.group_hits_into_cases(steps.union_hits(spark, folder))


def fraud_terminal_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terminals by number of flagged cards, per day and sequence rule."""
    bank = Bank(spark, folder)
    return alerts.find_terminal_hotspots(bank.transactions, bank.history(TERMINALS))


def fraud_rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rule's precision and recall against the analysts' fraud reviews."""
    bank = Bank(spark, folder)
    return alerts.compute_rule_precision_recall(
        steps.union_hits(spark, folder), bank.transactions, bank.verdicts
    )
