"""Graph and co-occurrence analysis of card usage across terminals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from tellerhouse.analytics.alerts import get_confirmed_fraud
from tellerhouse.fraud.rules import WITHDRAW
from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import WEEK, shift_timestamp, time_slot
from tellerhouse.operators.graph import bipartite_pagerank
from tellerhouse.operators.skew import join_summary
from tellerhouse.storage import materialize

MAX_COOCCURRENCE_GAP = timedelta(minutes=5)


def find_common_points_of_compromise(
    transactions: DataFrame, verdicts: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Find terminals used by multiple cards in the ``lookback`` before their first confirmed fraud.

    A high ``victim_share`` among all cards used at a terminal suggests skimming.
    """
    valid_transactions = transactions.filter(all_not_null("card_num", "trans_date"))
    victims = (
        get_confirmed_fraud(valid_transactions, verdicts)
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("hit"))
    )
    ts = col("trans_date")
    return (
        join_summary(
            valid_transactions.filter(all_not_null("terminal")),
            victims,
            "card_num",
            "left",
        )
        .groupBy("terminal", "card_num")
        .agg(
            F.max((ts < col("hit")) & (ts >= shift_timestamp("hit", -lookback))).alias(
                "visited"
            )
        )
        .groupBy("terminal")
        .agg(count_if("visited").alias("victims"), count("*").alias("cards"))
        .filter(col("victims") > 1)
        .withColumn("victim_share", col("victims") / col("cards"))
    )


def propagate_risk(
    transactions: DataFrame,
    verdicts: DataFrame,
    iterations: int = 5,
    damping: float = 0.85,
) -> DataFrame:
    """Score card and terminal ``risk`` with personalized PageRank seeded from defrauded cards."""
    valid_transactions = transactions.filter(all_not_null("card_num", "terminal"))
    edges = valid_transactions.select(
        col("card_num").alias("card"), "terminal"
    ).distinct()
    seeds = get_confirmed_fraud(transactions, verdicts).select("card_num")
    return bipartite_pagerank(edges, seeds, iterations, damping).toDF(
        "node_type", "node_id", "risk"
    )


def find_cooccurring_card_pairs(
    transactions: DataFrame, gap: timedelta = MAX_COOCCURRENCE_GAP
) -> DataFrame:
    """Find card pairs with withdrawals within ``gap`` of each other at two or more terminals.

    Self-joining at high-traffic terminals would generate many coincidental pairs. A qualifying pair
    must also co-occur at a terminal that is neither card's busiest, so candidates are generated
    only there. The one excluded terminal is then checked for each candidate pair.
    """
    visits = materialize(_aggregate_terminal_visits(transactions, gap), "visits")
    low_traffic_visits = visits.filter(col("terminal") != col("card.busiest.terminal"))
    card = col("card")
    other_card = col("other_card")
    candidates = materialize(
        _find_cooccurrences(
            low_traffic_visits, low_traffic_visits, gap, ["terminal"], card < other_card
        )
        .groupBy("card", "other_card", "terminal")
        .agg(*_cooccurrence_span_aggs()),
        "meetings",
    )

    # Card structs sort by visit count, so the join expands only the less active card's visits.
    excluded_terminal = least("card.busiest", "other_card.busiest")["terminal"].alias(
        "terminal"
    )
    pairs_to_check = candidates.select(
        "card", "other_card", excluded_terminal
    ).distinct()
    visits_to_check = pairs_to_check.join(visits, ["card", "terminal"])
    extra_matches = _find_cooccurrences(
        visits_to_check, visits, gap, ["terminal", "other_card"], lit(True)
    )

    card_num_cols = ("card.card_num", "other_card.card_num")
    return (
        candidates.union(extra_matches.select(candidates.columns))
        .groupBy(
            least(*card_num_cols).alias("card_a"),
            greatest(*card_num_cols).alias("card_b"),
        )
        .agg(count_distinct("terminal").alias("terminals"), *_cooccurrence_span_aggs())
        .filter(col("terminals") > 1)
    )


def _aggregate_terminal_visits(transactions: DataFrame, gap: timedelta) -> DataFrame:
    """Collect distinct withdrawal ``times`` per card, terminal and time slot of length ``gap``.

    Drops visits with no other card in the same or an adjacent slot, then cards left with only one
    terminal. ``card`` is a struct of the visit count, card number and busiest terminal (the one
    where a self-join would generate the most pairs).
    """
    is_valid_withdrawal = all_not_null("card_num", "terminal", "trans_date") & (
        col("oper_type") == WITHDRAW
    )
    visits = (
        transactions.filter(is_valid_withdrawal)
        .groupBy("card_num", "terminal", time_slot("trans_date", gap).alias("slot"))
        .agg(collect_set("trans_date").alias("times"))
    )
    multi_card_slots = (
        visits.withColumn("slot", _explode_adjacent_slots())
        .groupBy("terminal", "slot")
        .agg(
            count("*").alias("crowd"),
            (F.min("card_num") != F.max("card_num")).alias("mixed"),
        )
        .filter("mixed")
    )
    visits = materialize(
        join_summary(visits, multi_card_slots.drop("mixed"), ["terminal", "slot"]),
        "company",
    )
    visit_counts = visits.groupBy("card_num", "terminal").count()
    traffic = visits.groupBy("terminal").agg(F.sum(col("crowd").cast("decimal(28)")))
    traffic = traffic.toDF("terminal", "traffic")
    sort_key = struct("traffic", "terminal")
    cards = (
        join_summary(visit_counts, traffic, "terminal")
        .groupBy("card_num")
        .agg(
            struct(
                F.sum("count").alias("uses"),
                "card_num",
                F.max(sort_key).alias("busiest"),
            ),
            count("*"),
        )
        .toDF("card_num", "card", "terminals")
        .filter(col("terminals") > 1)
    )
    return join_summary(visits, cards, "card_num").drop(
        "card_num", "terminals", "crowd"
    )


def _explode_adjacent_slots() -> Column:
    return explode(sequence(col("slot") - 1, col("slot") + 1))


def _find_cooccurrences(
    visits: DataFrame,
    other_visits: DataFrame,
    gap: timedelta,
    join_keys: list[str],
    condition: Column,
) -> DataFrame:
    """Find pairs of visits in the same or adjacent slots that are within ``gap`` of each other.

    Each co-occurrence takes the later of its two timestamps.
    """
    other_visits = other_visits.withColumnsRenamed(
        {"card": "other_card", "times": "other_times"}
    )
    overlap_start = greatest(array_min("times"), array_min("other_times"))
    overlap_end = shift_timestamp(
        least(array_max("times"), array_max("other_times")), gap
    )
    eligible_times = F.filter(
        concat("times", "other_times"), lambda ts: ts <= overlap_end
    )
    return (
        visits.withColumn("slot", _explode_adjacent_slots())
        .join(other_visits, [*join_keys, "slot"])
        .filter(condition & (overlap_start <= overlap_end))
        .withColumns(
            {"first_met": overlap_start, "last_met": array_max(eligible_times)}
        )
    )


def _cooccurrence_span_aggs() -> list[Column]:
    return [F.min("first_met").alias("first_met"), F.max("last_met").alias("last_met")]
