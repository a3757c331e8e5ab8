"""Point-in-time enrichment of transactions with cardholder and terminal attributes.

Tombstones join like any other version, so a deleted card still resolves to its last holder.
Unmatched transactions are kept with nulls, and overlapping versions produce one row per match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tellerhouse.functions.temporal import moment
from tellerhouse.functions.text import full_name
from tellerhouse.model import DIMENSIONS, OPEN_END
from tellerhouse.operators.asof import Lookup, Period, SlotGrid, as_of_join
from tellerhouse.operators.intervals import composed
from tellerhouse.operators.skew import KeyProfile, semi_join, will_be_broadcast
from tellerhouse.sources.tables import Tables
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently

HOLDER_COLUMNS = (
    "account_num",
    "client",
    "valid_to",
    "fio",
    "passport_num",
    "passport_valid_to",
    "phone",
)

# Full name for an unknown cardholder: three empty name parts separated by spaces.
_EMPTY_FULL_NAME = "  "


@dataclass(frozen=True)
class DimensionHistories:
    """The four SCD Type 2 dimension tables."""

    accounts: DataFrame
    cards: DataFrame
    clients: DataFrame
    terminals: DataFrame

    @classmethod
    def read(cls, source: Tables) -> DimensionHistories:
        return cls(**{dim.name: source.read(dim.history_table) for dim in DIMENSIONS})


@dataclass(frozen=True)
class HolderLookups:
    """The card, account and client lookups that are chained to resolve a cardholder."""

    cards: Lookup
    accounts: Lookup
    clients: Lookup
    period: Period
    profile: KeyProfile

    @classmethod
    def of(
        cls,
        histories: DimensionHistories,
        transactions: DataFrame,
        *keys: Sequence[str],
        probe: bool = True,
    ) -> HolderLookups:
        """Build the lookups for the time range covered by ``transactions``.

        A single pass finds the range and profiles ``keys``, plus the card and terminal keys if
        their joins need a shuffle. With ``probe=False``, detection of long histories is deferred
        to ``probed``, which is cheaper once the lookups have been filtered.
        """
        name_columns = ("last_name", "first_name", "patronymic")
        clients_df = (
            histories.clients.withColumnRenamed("client_id", "client")
            .withColumn("fio", full_name(*name_columns))
            .drop(*name_columns, "date_of_birth")
        )
        history_by_key = {
            "card_num": histories.cards,
            "account_num": histories.accounts,
            "client": clients_df,
        }
        build_lookup = Lookup.of if probe else Lookup.unprobed
        tasks = [
            partial(build_lookup, df.drop("deleted_flg"), key)
            for key, df in history_by_key.items()
        ]
        join_tables = {
            "card_num": history_by_key.values(),
            "terminal": [histories.terminals],
        }
        keys += tuple(
            [key]
            for key in join_tables
            if not all(map(will_be_broadcast, join_tables[key]))
        )
        tasks.append(
            partial(KeyProfile.of, transactions, *keys, extent_of="trans_date")
        )
        *lookups, profile = run_concurrently(clients_df.sparkSession, tasks)
        period = Period.profiled(profile)
        return cls(*[lookup.during(period) for lookup in lookups], period, profile)

    @property
    def is_broadcast(self) -> bool:
        return all(
            lookup.is_broadcast for lookup in (self.cards, self.accounts, self.clients)
        )

    def probed(self) -> HolderLookups:
        """Return the lookups with time slot grids for any long histories they still contain."""
        # Treat versions clipped at the end of the period as open so they do not widen the slots.
        effective_to = col("effective_to")
        unclipped_end = when(
            effective_to < moment(self.period.last), effective_to
        ).otherwise(moment(OPEN_END))

        def with_grid(lookup: Lookup) -> Lookup:
            versions = lookup.versions.withColumn("effective_to", unclipped_end)
            return replace(lookup, grid=SlotGrid.of(versions, lookup.key))

        tasks = [
            partial(with_grid, lookup)
            for lookup in (self.cards, self.accounts, self.clients)
        ]
        lookups = run_concurrently(self.cards.versions.sparkSession, tasks)
        return HolderLookups(*lookups, self.period, self.profile)

    def reached_by(self, events_df: DataFrame) -> HolderLookups:
        """Filter the lookups to versions reachable from the cards in a materialized ``events_df``.

        Each filtered lookup is materialized in turn so it can be broadcast if it is small enough.
        """
        filtered_lookups, reachable_df = [], events_df
        for lookup in (self.cards, self.accounts, self.clients):
            reachable_df = materialize(
                semi_join(lookup.versions, reachable_df, lookup.key), "versions"
            )
            is_broadcastable = will_be_broadcast(reachable_df)
            filtered_lookups.append(
                replace(lookup, versions=reachable_df, is_broadcast=is_broadcastable)
            )
        return HolderLookups(*filtered_lookups, self.period, self.profile)

    def only_clients(self, versions: DataFrame) -> HolderLookups:
        """Filter the lookups to the given client versions and their accounts and cards."""
        accounts_df = semi_join(self.accounts.versions, versions, "client")
        return replace(
            self.only_accounts(accounts_df),
            clients=self.clients.with_versions(versions),
        )

    def only_accounts(self, versions: DataFrame) -> HolderLookups:
        """Filter the account and card lookups to the given account versions and their cards."""
        cards_df = semi_join(self.cards.versions, versions, "account_num")
        account_lookup = self.accounts.with_versions(versions)
        return replace(
            self, cards=self.cards.with_versions(cards_df), accounts=account_lookup
        )


def with_holder(
    events_df: DataFrame, lookups: HolderLookups, how: str = "left"
) -> DataFrame:
    """Add ``HOLDER_COLUMNS``: the account and client for ``card_num`` as of ``trans_date``.

    Histories that are too large to broadcast are joined to each other first, so the events are
    shuffled once instead of three times.
    """
    lookup_chain = [lookups.cards, lookups.accounts, lookups.clients]
    if not lookups.is_broadcast:
        lookup_chain = [composed(*lookup_chain, how=how).spread_over(lookups.profile)]
    enriched_df = as_of_join(events_df, "trans_date", *lookup_chain, how=how)
    return enriched_df.withColumn("fio", coalesce("fio", lit(_EMPTY_FULL_NAME)))


def with_terminal(
    events_df: DataFrame,
    terminals: DataFrame,
    *attributes: str,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add the given attributes of ``terminal`` as of ``trans_date``."""
    versions = terminals.select(
        col("terminal_id").alias("terminal"),
        *attributes,
        "effective_from",
        "effective_to",
    )
    lookup = Lookup.of(versions, "terminal").spread_over(profile or events_df)
    return as_of_join(events_df, "trans_date", lookup)


def enrich_transactions(
    transactions: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Add the cardholder columns and ``terminal_city`` to each transaction."""
    lookups = HolderLookups.of(histories, transactions)
    # Join terminals first to avoid another shuffle of the wide client columns.
    with_city_df = with_terminal(
        transactions, histories.terminals, "terminal_city", profile=lookups.profile
    )
    enriched_df = with_holder(with_city_df, lookups)
    return enriched_df.select(*transactions.columns, *HOLDER_COLUMNS, "terminal_city")
