"""Fraud rule hit analytics: hotspots, precision and recall, trends and restatements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from tellerhouse.fraud import rules
from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.report import event_type, rule_hits, find_sequence_hits
from tellerhouse.fraud.rules import AMOUNT_PROBING, CITY_CHANGE, EVENT_TYPES
from tellerhouse.functions.columns import any_of, all_not_null
from tellerhouse.functions.temporal import DAY, MINUTE, cast_to_date, time_slot
from tellerhouse.model import BLACKLIST_COLUMNS, INT, REPORT_COLUMNS, TEXT, schema
from tellerhouse.operators.intervals import with_island_id
from tellerhouse.operators.skew import join_summary, semi_join
from tellerhouse.storage import materialize, create_small_dataframe
from tellerhouse.threads import run_concurrently

ANY_RULE = "any"


def get_confirmed_fraud(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the transactions that an analyst confirmed as fraud."""
    return join_summary(
        transactions, verdicts.filter("is_fraud"), "trans_id", "left_semi"
    )


def summarize_daily_hits(report: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute hit count, passport count and hit rate per event type for each day with transactions.

    ``new_passports`` counts passports with no hit of that type on an earlier day.
    """
    first_hit_date = F.min("report_dt").over(
        Window.partitionBy("event_type", "passport")
    )
    counts = (
        report.groupBy("report_dt", "event_type", "passport")
        .count()
        .withColumn(
            "is_new", all_not_null("passport") & (col("report_dt") == first_hit_date)
        )
        .groupBy("report_dt", "event_type")
        .agg(
            F.sum("count").alias("hits"),
            count("passport").alias("passports"),
            count_if("is_new").alias("new_passports"),
        )
    )
    daily_totals = (
        transactions.filter(all_not_null("trans_date"))
        .groupBy(cast_to_date("trans_date").alias("report_dt"))
        .agg(count("*").alias("transactions"))
        .withColumn("event_type", explode(lit(sorted(set(EVENT_TYPES.values())))))
    )
    return (
        daily_totals.join(counts, ["report_dt", "event_type"], "left")
        .fillna(0)
        .select(*counts.columns, "transactions")
        .withColumn("hit_rate", col("hits") / col("transactions"))
    )


def find_repeat_offenders(report: DataFrame) -> DataFrame:
    """Return hit statistics for each passport with hits on more than one day."""
    row_number = F.row_number().over(
        Window.partitionBy("passport").orderBy("report_dt")
    )
    event_types = array_sort(array_distinct(flatten(collect_set("types"))))
    return (
        report.filter(all_not_null("passport"))
        .groupBy("passport", "report_dt")
        .agg(
            count("*").alias("hits"),
            F.min("event_dt").alias("first"),
            F.max("event_dt").alias("last"),
            collect_set("event_type").alias("types"),
        )
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("streak", unix_date("report_dt") - row_number)
        .withColumn("length", count("*").over(Window.partitionBy("passport", "streak")))
        .groupBy("passport")
        .agg(
            F.sum("hits").alias("hits"),
            count("*").cast(INT).alias("hit_days"),
            F.max("length").cast(INT).alias("longest_streak"),
            F.min("first").alias("first_event_dt"),
            F.max("last").alias("last_event_dt"),
            array_join(event_types.cast("array<string>"), ",").alias("event_types"),
        )
        .filter(col("hit_days") > 1)
    )


def group_hits_into_cases(hits: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Sessionize each card's hits into cases, splitting on inactivity longer than ``gap``.

    An invalid passport triggers a hit on every transaction but only needs to be reviewed once.
    """
    triggered_rules = array_sort(array_distinct(flatten(collect_set("rules"))))
    intervals = (
        hits.filter(all_not_null("card_num"))
        .groupBy("card_num", time_slot("event_dt", gap))
        .agg(
            F.min("event_dt").alias("first"),
            F.max("event_dt").alias("last"),
            count("*").alias("hits"),
            collect_set("rule").alias("rules"),
        )
    )
    return (
        with_island_id(intervals, "card_num", "first", "last", gap)
        .groupBy("card_num", "island")
        .agg(
            F.min("first").alias("first_event_dt"),
            F.max("last").alias("last_event_dt"),
            F.sum("hits").alias("hits"),
            array_join(triggered_rules, ",").alias("rules"),
        )
        .drop("island")
    )


def find_terminal_hotspots(
    transactions: DataFrame, terminals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` terminals by distinct flagged cards for each day and sequence rule."""
    rank_window = Window.partitionBy("report_dt", "event_type").orderBy(
        desc("cards"), desc("hits"), "terminal"
    )
    return (
        find_sequence_hits(transactions, terminals)
        .filter(all_not_null("terminal"))
        .groupBy(
            cast_to_date("trans_date").alias("report_dt"), event_type(), "terminal"
        )
        .agg(count_distinct("card_num").alias("cards"), count("*").alias("hits"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("report_dt", "event_type", "place", "terminal", "cards", "hits")
    )


def compute_rule_precision_recall(
    hits: DataFrame, transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute precision and recall by transaction ID, per rule and for all rules combined (``any``).

    Transactions without a verdict are excluded from both metrics.
    """
    spark = hits.sparkSession
    rule_names = create_small_dataframe(
        spark, zip([*EVENT_TYPES, ANY_RULE]), schema(rule_name=TEXT)
    )
    frauds = get_confirmed_fraud(transactions, verdicts)
    counts = (
        hits.filter(all_not_null("trans_id"))
        .groupBy("trans_id")
        .agg(array_append(collect_set("rule"), ANY_RULE).alias("rules"))
        .join(verdicts, "trans_id", "left")
        .select(explode("rules").alias("rule_name"), "is_fraud")
        .groupBy("rule_name")
        .agg(
            count("*").alias("flagged"),
            count("is_fraud").alias("reviewed"),
            count_if("is_fraud").alias("confirmed"),
        )
    )
    metrics = {
        "rule_precision": try_divide("confirmed", "reviewed"),
        "rule_recall": try_divide(
            "confirmed", frauds.agg(count_distinct("trans_id")).scalar()
        ),
    }
    return rule_names.join(counts, "rule_name", "left").fillna(0).withColumns(metrics)


def sweep_thresholds(
    transactions: DataFrame,
    terminals: DataFrame,
    city_minutes: Sequence[int] = (15, 30, 60, 120),
    probing_minutes: Sequence[int] = (10, 20, 40),
    probing_rejects: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count sequence rule hits and distinct flagged cards for each threshold combination.

    Each rule sorts the transactions once and evaluates all of its thresholds in a single pass.
    """
    grid_schema = schema(event_type=INT, window_minutes=INT, rejects=INT)
    city_conditions = {
        (EVENT_TYPES[CITY_CHANGE], minutes, 0): rules.is_city_change(minutes * MINUTE)
        for minutes in city_minutes
    }
    probing_conditions = {
        (EVENT_TYPES[AMOUNT_PROBING], minutes, n): rules.is_amount_probing(
            n, minutes * MINUTE
        )
        for minutes, n in product(probing_minutes, probing_rejects)
    }

    def evaluate_conditions(
        df: DataFrame, conditions: dict[tuple, Column]
    ) -> DataFrame:
        matches = [
            when(cond, struct(*map(lit, params)).cast(grid_schema))
            for params, cond in conditions.items()
        ]
        return df.filter(any_of(conditions.values())).select(
            "card_num", inline(array(*matches))
        )

    transitions = rules.build_city_transitions(
        transactions, terminals, max(city_minutes) * MINUTE
    )
    sequences = rules.build_withdrawal_sequences(
        transactions, max(probing_rejects), max(probing_minutes) * MINUTE
    )
    counts = (
        evaluate_conditions(transitions, city_conditions)
        .union(evaluate_conditions(sequences, probing_conditions))
        .filter(all_not_null("event_type"))
        .groupBy(grid_schema.names)
        .agg(count("*").alias("hits"), count_distinct("card_num").alias("cards"))
    )
    param_grid = create_small_dataframe(
        transactions.sparkSession, [*city_conditions, *probing_conditions], grid_schema
    )
    return param_grid.join(counts, grid_schema.names, "left").fillna(0)


def compute_report_restatement(
    transactions: DataFrame,
    histories: DimensionHistories,
    blacklist: DataFrame,
    late_transactions: DataFrame,
    new_listings: DataFrame,
) -> DataFrame:
    """Return report rows whose count changes with late transactions and new blacklist entries.

    Hits can also be removed, because a late-arriving row may break a sequence. All rules are
    evaluated per card, so only cards that the new data can affect are reprocessed.
    """
    spark = transactions.sparkSession
    late_rows, listings = run_concurrently(
        spark,
        [
            partial(
                materialize, late_transactions.select(transactions.columns), "late"
            ),
            partial(materialize, new_listings.select(*BLACKLIST_COLUMNS), "listings"),
        ],
    )
    affected_cards = (
        late_rows.select("card_num")
        .union(find_cards_by_passport(histories, listings))
        .distinct()
    )
    affected_cards = materialize(
        affected_cards.withColumn("touched", lit(True)), "touched"
    )
    affected_rows = join_summary(
        transactions, affected_cards, "card_num", "left_semi"
    ).union(late_rows)
    affected_rows = materialize(affected_rows, "rejudged")
    hits_before, hits_after = run_concurrently(
        spark,
        [
            partial(rule_hits, transactions, histories, blacklist),
            partial(
                rule_hits, affected_rows, histories, blacklist.unionByName(listings)
            ),
        ],
    )
    hits_before = join_summary(
        hits_before, affected_cards, "card_num", "left"
    ).withColumn("original", lit(True))
    return (
        hits_before.unionByName(hits_after, allowMissingColumns=True)
        .groupBy(*REPORT_COLUMNS)
        .agg(
            count("original").alias("rows_before"),
            count_if(isnull("touched")).alias("rows_after"),
        )
        .filter(col("rows_before") != col("rows_after"))
    )


def find_cards_by_passport(
    histories: DimensionHistories, passports: DataFrame
) -> DataFrame:
    """Find cards linked to the passports through any dimension versions, ignoring effective dates."""
    clients = semi_join(histories.clients, passports, "passport_num")
    owners = clients.select(col("client_id").alias("client"))
    accounts = semi_join(histories.accounts, owners, "client")
    return semi_join(histories.cards, accounts, "account_num").select("card_num")
