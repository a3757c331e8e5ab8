"""Individual steps of the next daily run, computed without writing to the warehouse.

Use them to preview a load or debug an unexpected result: what would be read, what would change,
and why a transaction was or was not reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tellerhouse.fraud import report, rules
from tellerhouse.fraud.enrich import with_terminal
from tellerhouse.functions.columns import all_not_null
from tellerhouse.model import (
    BLACKLIST_COLUMNS,
    BLACKLIST_FEED,
    CARDS,
    CLIENTS,
    DATABASE_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from tellerhouse.operators import scd2
from tellerhouse.operators.asof import Lookup, as_of_join
from tellerhouse.operators.marks import (
    get_history_watermark,
    get_max_value,
    get_latest_day,
)
from tellerhouse.operators.ordered import with_lag_columns
from tellerhouse.operators.validation import filter_accepted
from tellerhouse.plans.bank import RUN_TIME, Bank
from tellerhouse.quality.histories import entity_columns
from tellerhouse.sources import changes
from tellerhouse.sources.workbooks import parse_blacklist
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse import daily, facts


def cdc_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key and change time of every source row that the next load would read."""

    def extract_changes(bank: Bank, dimension: Dimension) -> DataFrame:
        watermark = get_history_watermark(bank.history(dimension))
        changed_df = changes.clean_changes(bank.source(dimension), dimension, watermark)
        return changed_df.select(*entity_columns(dimension), "update_dt")

    return _union_across_sources(Bank(spark, folder), extract_changes)


def cdc_live_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct keys in the source tables, which the next load will not delete."""

    def get_live_keys(bank: Bank, dimension: Dimension) -> DataFrame:
        return changes.live_keys(bank.source(dimension), dimension).select(
            entity_columns(dimension)
        )

    return _union_across_sources(Bank(spark, folder), get_live_keys).dropna().distinct()


def new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys for which the next load would insert a version without closing one."""
    return _union_across_sources(
        Bank(spark, folder), partial(_get_planned_changes, scd2.INSERT)
    )


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys whose open version the next load would replace, with any skip reason."""
    return _union_across_sources(
        Bank(spark, folder), partial(_get_planned_changes, scd2.UPDATE)
    )


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that the next load would delete, with any skip reason.

    A large number of deletions suggests a problem with the source.
    """
    return _union_across_sources(
        Bank(spark, folder), partial(_get_planned_changes, scd2.DELETE)
    )


def open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open client versions that the next load compares against, including tombstones."""
    return scd2.get_open_versions(Bank(spark, folder).history(CLIENTS)).drop(
        "effective_to"
    )


def oldest_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that the next run would load: each feed's oldest pending delivery."""
    bank = Bank(spark, folder)
    pending_dfs = [
        files_df.select(lit(feed.name).alias("feed"), "file_dt", "file_path")
        for feed, files_df in daily.get_oldest_pending_files(
            bank.inbox, bank.new_warehouse().current()
        ).items()
    ]
    return reduce(DataFrame.union, pending_dfs)


def unseen_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries that loading all pending deliveries would append to the blacklist."""
    bank = Bank(spark, folder)
    staged_df = filter_accepted(parse_blacklist(bank.inbox.read(BLACKLIST_FEED)))
    new_entries_df = facts.unseen_in_turn(
        materialize(staged_df, "listings"), bank.blacklist
    )
    return new_entries_df.select(*BLACKLIST_COLUMNS)


def lookback_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input transactions for the latest day's report, including the lookback window."""
    dated_df = Bank(spark, folder).transactions.filter(all_not_null("trans_date"))
    return report.filter_with_lookback(dated_df, get_latest_day(dated_df))


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to its card's account and deletion flag as of the transaction time."""
    bank = Bank(spark, folder)
    card_lookup = Lookup.of(bank.history(CARDS), "card_num").spread_over(
        bank.transactions
    )
    return as_of_join(bank.transactions, "trans_date", card_lookup)


def previous_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dated transaction with the time and city of the card's previous transaction.

    No lookback limit applies.
    """
    bank = Bank(spark, folder)
    card_usage_df = bank.transactions.filter(all_not_null("trans_date")).drop(
        "oper_type", "amt", "oper_result"
    )
    with_city_df = with_terminal(
        card_usage_df, bank.history(TERMINALS), "terminal_city"
    )
    columns = ["trans_date", "terminal_city"]
    return with_lag_columns(
        with_city_df,
        ["card_num"],
        rules.CARD_USAGE_ORDER,
        columns,
        key_sizes_from=card_usage_df,
    )


def previous_n_events(spark: SparkSession, folder: str, depth: int = 3) -> DataFrame:
    """Return each dated withdrawal with the time, result and amount of the card's previous ones."""
    withdrawals_df = rules.filter_withdrawals(Bank(spark, folder).transactions)
    columns = ["trans_date", "oper_result", "amt"]
    return with_lag_columns(
        withdrawals_df, ["card_num"], rules.WITHDRAWAL_ORDER, columns, depth
    )


def union_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report rows for all days, extended with each hit's rule, transaction and card."""
    bank = Bank(spark, folder)
    return report.rule_hits(bank.transactions, bank.histories, bank.blacklist)


def _union_across_sources(
    bank: Bank, step: Callable[[Bank, Dimension], DataFrame]
) -> DataFrame:
    tasks = [partial(step, bank, dimension) for dimension in DATABASE_DIMENSIONS]
    return reduce(DataFrame.union, run_concurrently(bank.spark, tasks))


def _get_planned_changes(action: str, bank: Bank, dimension: Dimension) -> DataFrame:
    source_df = bank.source(dimension)
    history_df = bank.history(dimension)
    validated_df = changes.stage_changes(
        source_df, dimension, get_history_watermark(history_df)
    )
    staged_df = materialize(filter_accepted(validated_df), "staged")
    max_update_dt = get_max_value(staged_df, "update_dt")
    deletion_policy = scd2.DeletionPolicy.beside(
        max_update_dt, changes.live_keys(source_df, dimension), RUN_TIME
    )
    planned_df = scd2.plan_changes(history_df, staged_df, dimension, deletion_policy)
    filtered_df = planned_df.filter(col("action") == action)
    return filtered_df.select(
        *entity_columns(dimension), "changed_at", scd2.SKIP_REASON
    )
