"""Boundary tests for each fraud rule, using hand-written transactions."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tellerhouse.fraud import report, rules
from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.rules import Thresholds
from tellerhouse.model import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    OPEN_END,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support.banks import assert_same_rows, table
from tests.support.rows import ALWAYS_VALID, at, make_transaction

DAY = date(2024, 1, 15)


@pytest.fixture
def histories(spark) -> DimensionHistories:
    """Build one synthetic client with a deleted card and a passport and account expiring on ``DAY``."""
    client = (
        "P1",
        "Last",
        "First",
        None,
        None,
        "0000 000001",
        DAY,
        "+0",
        *ALWAYS_VALID,
    )
    terminals = [(name, "ATM", f"City {name}", None, *ALWAYS_VALID) for name in "XY"]
    return DimensionHistories(
        accounts=table(
            spark, ACCOUNTS.history_table, [("A1", DAY, "P1", *ALWAYS_VALID)]
        ),
        cards=table(
            spark, CARDS.history_table, [("C1", "A1", ALWAYS_VALID[0], OPEN_END, True)]
        ),
        clients=table(spark, CLIENTS.history_table, [client]),
        terminals=table(spark, TERMINALS.history_table, terminals),
    )


def test_documents_are_invalid_from_one_second_into_expiry_date(spark, histories):
    rows = [
        make_transaction("midnight", at("00:00:00")),
        make_transaction("after", at("00:00:01")),
    ]
    blacklist_rows = [
        ("0000 000001", day) for day in (DAY, DAY, DAY + timedelta(1), None)
    ]
    hits_df = report.find_document_hits(
        table(spark, TRANSACTIONS, rows),
        histories,
        table(spark, BLACKLIST, blacklist_rows),
    )
    violations = [(rules.EXPIRED_PASSPORT, 1), (rules.EXPIRED_ACCOUNT, 2)]
    violations += [(rules.BLACKLISTED_PASSPORT, 1)] * 2
    assert_same_rows(
        hits_df.select("trans_id", "fio", "rule", "event_type"),
        [("after", "Last First ", *violation) for violation in violations],
    )


def test_city_change(spark, histories):
    visits_by_card = {
        "exactly an hour": [("10:00:00", "X"), ("11:00:00", "Y")],
        "a second more": [("10:00:00", "X"), ("11:00:01", "Y")],
        "stays on": [("10:00:00", "X"), ("10:10:00", "Y"), ("10:20:00", "Y")],
        "unknown between": [("10:00:00", "X"), ("10:10:00", "?"), ("10:20:00", "Y")],
        "same second": [("10:00:00", "Y"), ("10:00:00", "X")],
        "across slices": [("07:00:00", "X"), ("08:00:00", "Y")],
        None: [("10:00:00", "X"), ("10:01:00", "Y")],
    }
    rows = [
        make_transaction(str(n), at(time), card, terminal=terminal)
        for card, visits in visits_by_card.items()
        for n, (time, terminal) in enumerate(visits)
    ]
    hits_df = rules.city_change(table(spark, TRANSACTIONS, rows), histories.terminals)
    expected_cards = [
        "exactly an hour",
        "stays on",
        "same second",
        "across slices",
        None,
    ]
    assert_same_rows(
        hits_df.select("card_num", "trans_id"), [(card, "1") for card in expected_cards]
    )


def make_card_transactions(
    card: str, spec: str, last_time: str = "10:20:00"
) -> list[tuple]:
    """Build a card's transactions from space-separated tokens such as ``R400``.

    Each token is ``R`` (rejected withdrawal), ``S`` (successful withdrawal) or ``P`` (payment),
    followed by an optional amount.
    """
    operations = {
        "R": ("WITHDRAW", "REJECT"),
        "S": ("WITHDRAW", "SUCCESS"),
        "P": ("PAYMENT", "SUCCESS"),
    }
    rows = []
    for n, token in enumerate(spec.split()):
        operation_type, result = operations[token[0]]
        time = last_time if n == spec.count(" ") else f"10:0{n}:00"
        amount = int(token[1:]) if token[1:] else None
        rows.append(
            make_transaction(str(n), at(time), card, operation_type, amount, result)
        )
    return rows


def test_amount_probing(spark):
    rows = [
        *make_card_transactions("exactly twenty minutes", "R400 R300 R200 S100"),
        *make_card_transactions("a second more", "R400 R300 R200 S100", "10:20:01"),
        *make_card_transactions(
            "counted from the third reject", "R1 R400 R300 R200 S100", "10:21:00"
        ),
        *make_card_transactions("payment between", "R400 R300 P900 R200 S100"),
        *make_card_transactions("level amounts", "R400 R300 R300 S100"),
        *make_card_transactions("two rejects", "R300 R200 S100"),
        *make_card_transactions("unknown amount", "R400 R R200 S100"),
        *make_card_transactions("success between", "R500 R400 S300 R200 S100"),
    ]
    hits_df = rules.amount_probing(table(spark, TRANSACTIONS, rows))
    expected_cards = [
        "exactly twenty minutes",
        "counted from the third reject",
        "payment between",
    ]
    assert_same_rows(
        hits_df.select("card_num", "first_amt"),
        [(card, 400) for card in expected_cards],
    )


@pytest.mark.parametrize("hours", [1, 3])
def test_daily_report_lookback_covers_configured_window(spark, histories, hours):
    thresholds = Thresholds(city_window=timedelta(hours=hours))
    rows = [
        make_transaction(
            "eve", at(f"{24 - hours}:00:00", day=14), "stranger", terminal="X"
        ),
        make_transaction("midnight", at("00:00:00"), "stranger", terminal="Y"),
    ]
    recent_df = report.filter_with_lookback(
        table(spark, TRANSACTIONS, rows), DAY, DAY, thresholds
    )
    hits_df = report.report_rows(
        recent_df, histories, table(spark, BLACKLIST, []), thresholds
    )
    unknown_cardholder_hit = (at("00:00:00"), None, "  ", None, 3, DAY)
    assert_same_rows(
        report.filter_date_range(hits_df, DAY, DAY), [unknown_cardholder_hit]
    )
