"""Tests for pair detection on skewed data. All clients and cards are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from tellerhouse.analytics.identities import (
    find_duplicate_candidates,
    find_shared_passports,
)
from tellerhouse.analytics.networks import find_cooccurring_card_pairs
from tellerhouse.functions.temporal import HOUR
from tellerhouse.model import CLIENTS, OPEN_END, TRANSACTIONS
from tests.support.banks import assert_same_rows, table
from tests.support.rows import ALWAYS_VALID, at, make_transaction

LAST_NAMES = {f"{n:03}": "Same" if n < 80 else "Sames" for n in range(100)}
SKEWED_CLIENT_ROWS = [
    (client, name, "First", None, date(1900, 1, 1), "P", None, None, *ALWAYS_VALID)
    for client, name in LAST_NAMES.items()
]


def test_shared_passports_returns_each_pair_once_for_skewed_passport(spark):
    pairs_df = find_shared_passports(
        table(spark, CLIENTS.history_table, SKEWED_CLIENT_ROWS * 2)
    )
    expected = [
        ("P", *pair, ALWAYS_VALID[0], OPEN_END) for pair in combinations(LAST_NAMES, 2)
    ]
    assert_same_rows(pairs_df, expected)


def test_duplicate_candidates_returns_each_pair_once_for_skewed_names(spark):
    candidates_df = find_duplicate_candidates(
        table(spark, CLIENTS.history_table, SKEWED_CLIENT_ROWS)
    )
    pairs = combinations(LAST_NAMES.items(), 2)
    assert_same_rows(
        candidates_df,
        [
            (id_a, id_b, int(name_a != name_b), True)
            for (id_a, name_a), (id_b, name_b) in pairs
        ],
    )


def test_finds_cooccurring_cards_without_pair_explosion_at_hot_terminal(spark):
    def make_withdrawal(card: str, terminal: str, time: str) -> tuple:
        return make_transaction(None, at(time), card, "WITHDRAW", terminal=terminal)

    cooccurring_rows = [
        make_withdrawal("a", "busy", "10:00:00"),
        make_withdrawal("b", "busy", "10:05:00"),
        make_withdrawal("b", "busy", "10:05:01"),
        make_withdrawal("a", "quiet", "09:00:01"),
        make_withdrawal("b", "quiet", "09:00:00"),
    ]
    # These 100,000 cards form five billion pairs at the busy terminal and co-occur nowhere else.
    template_rows = [
        make_withdrawal("", terminal, "10:00:00") for terminal in ("busy", None)
    ]
    card_num = explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    skewed_df = table(spark, TRANSACTIONS, template_rows).withColumn(
        "card_num", card_num
    )
    skewed_df = skewed_df.withColumn("terminal", coalesce("terminal", "card_num"))

    pairs_df = find_cooccurring_card_pairs(
        skewed_df.union(table(spark, TRANSACTIONS, cooccurring_rows))
    )
    assert_same_rows(pairs_df, [("a", "b", 2, at("09:00:01"), at("10:05:00"))])


def test_avoids_pair_explosion_when_densest_terminal_is_not_the_busiest(spark):
    # All 50,000 cards co-occur at one terminal. The other has more rows but only two cards at a time.
    visits = [("crowded", "10:00:00"), ("popular", "10:00:00"), ("popular", "10:00:01")]
    template_rows = [
        make_transaction(None, at(time), "", "WITHDRAW", terminal=terminal)
        for terminal, time in visits
    ]
    skewed_df = table(spark, TRANSACTIONS, template_rows).withColumn(
        "n", expr("explode(sequence(0, 49999))")
    )
    hour_offset = when(col("terminal") == "popular", floor(col("n") / 2)).otherwise(0)
    trans_date = col("trans_date") + lit(HOUR) * hour_offset
    skewed_df = skewed_df.withColumns(
        {"card_num": col("n").cast("string"), "trans_date": trans_date}
    )
    assert find_cooccurring_card_pairs(skewed_df).count() == 25_000
