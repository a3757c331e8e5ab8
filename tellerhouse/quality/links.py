"""Referential integrity checks between transactions and dimension histories."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.rules import is_successful
from tellerhouse.functions.columns import first_matching_label, all_not_null
from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension
from tellerhouse.operators.asof import Lookup, Period, as_of_join
from tellerhouse.operators.intervals import composed, build_coverage_timeline
from tellerhouse.operators.skew import KeyProfile
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently

# Maps each link to its dimension, its join key and, if any, its foreign key to the next dimension.
_LINKS = {
    "terminal": (TERMINALS, "terminal"),
    "card": (CARDS, "card_num", "account_num"),
    "account": (ACCOUNTS, "account_num", "client"),
    "client": (CLIENTS, "client"),
}


def audit_links(transactions: DataFrame, histories: DimensionHistories) -> DataFrame:
    """Count dated transactions per ``trans_day``, ``link`` and ``status``.

    The card and terminal are always checked. The account and client are checked only if each
    preceding lookup matches exactly one version. The status is ``null_key``, ``unknown`` (key not
    in the history), ``uncovered`` (no version at that time), ``ambiguous``, ``deleted`` or ``ok``.

    Versions are counted before joining, so the lookups never duplicate a transaction.
    """
    dated_df = transactions.filter(all_not_null("trans_date")).select(
        "trans_date", "card_num", "terminal"
    )
    has_unique_card = col("card_versions") == 1
    has_unique_account = col("account_versions") == 1
    statuses = {
        "terminal": _link_status("terminal", "terminal"),
        "card": _link_status("card", "card_num"),
        "account": when(has_unique_card, _link_status("account", "account_num")),
        "client": when(
            has_unique_card & has_unique_account, _link_status("client", "client")
        ),
    }
    return (
        _join_link_histories(dated_df, histories, _count_versions_per_period)
        .withColumns(statuses)
        .groupBy(cast_to_date("trans_date").alias("trans_day"), *statuses)
        .count()
        .unpivot(["trans_day", "count"], list(statuses), "link", "status")
        .filter(all_not_null("status"))
        .groupBy("trans_day", "link", "status")
        .agg(F.sum("count").alias("transactions"))
    )


def uses_after_deletion(
    transactions: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Find successful transactions whose card, account, client or terminal was already deleted.

    The fraud rules treat tombstones like any other version, so they do not flag this case. Returns
    one row per distinct transaction and deleted ``link``, with its key and ``deleted_at`` time.
    """

    def select_deletion_times(
        link: str, history: DataFrame, key: str, *foreign_keys: str
    ) -> DataFrame:
        deleted_at = when(col("deleted_flg"), col("effective_from")).alias(
            f"{link}_deleted"
        )
        return history.select(
            key, *foreign_keys, deleted_at, "effective_from", "effective_to"
        )

    findings = [
        struct(
            lit(link).alias("link"),
            col(key).alias("entity_key"),
            col(f"{link}_deleted").alias("deleted_at"),
        )
        for link, (_, key, *_) in _LINKS.items()
    ]
    return (
        _join_link_histories(
            transactions.filter(is_successful()), histories, select_deletion_times
        )
        .filter(coalesce(*[f"{link}_deleted" for link in _LINKS]).isNotNull())
        .select("trans_id", "card_num", "trans_date", "amt", inline(array(*findings)))
        .filter(all_not_null("deleted_at"))
        .distinct()
    )


def _join_link_histories(
    events_df: DataFrame,
    histories: DimensionHistories,
    transform_history: Callable[..., DataFrame],
) -> DataFrame:
    """As-of join the events to each link's history after applying ``transform_history`` to it.

    Histories that are too large to broadcast are first joined to each other. The events are then
    shuffled only by terminal and by card, with hot and null keys distributed across all tasks.
    """

    def build_lookup(
        link: str, dimension: Dimension, key: str, *foreign_keys: str
    ) -> Lookup:
        history = getattr(histories, dimension.name).withColumnRenamed(
            dimension.key, key
        )
        return Lookup.of(transform_history(link, history, key, *foreign_keys), key)

    tasks = [
        partial(build_lookup, link, *join_spec) for link, join_spec in _LINKS.items()
    ]
    lookups = run_concurrently(events_df.sparkSession, tasks)
    if not all(lookup.is_broadcast for lookup in lookups):
        profile = KeyProfile.of(
            events_df, ["terminal"], ["card_num"], extent_of="trans_date"
        )
        terminal_lookup, *cardholder_lookups = [
            lookup.during(Period.profiled(profile)) for lookup in lookups
        ]
        lookups = [
            lookup.spread_over(profile)
            for lookup in (terminal_lookup, composed(*cardholder_lookups))
        ]
    return as_of_join(events_df, "trans_date", *lookups)


def _count_versions_per_period(
    link: str, history: DataFrame, key: str, *foreign_keys: str
) -> DataFrame:
    periods_df = build_coverage_timeline(
        history, key, "deleted_flg", *foreign_keys
    ).withColumnsRenamed(
        {"versions": f"{link}_versions", "deleted_flg": f"{link}_deleted"}
    )
    return materialize(periods_df, "coverage")


def _link_status(link: str, key: str) -> Column:
    version_count = col(f"{link}_versions")
    return first_matching_label(
        {
            "null_key": isnull(key),
            "unknown": version_count.isNull(),
            "uncovered": version_count == 0,
            "ambiguous": version_count > 1,
            "deleted": col(f"{link}_deleted"),
            "ok": lit(True),
        }
    )
