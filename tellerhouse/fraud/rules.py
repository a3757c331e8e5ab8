"""The five fraud detection rules.

Three *document* rules check each transaction, regardless of type or result, against the
cardholder's passport and account. Dates are compared as start-of-day timestamps, so a document is
expired from one second into its last day. Few cardholders violate these rules, so the histories are
filtered before joining to transactions. Two *sequence* rules compare a transaction with the
preceding ones on the same card. They detect hot keys unless given a ``profile`` of ``SEQUENCE_KEY``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tellerhouse.fraud.enrich import (
    DimensionHistories,
    HolderLookups,
    enrich_transactions,
    with_holder,
    with_terminal,
)
from tellerhouse.functions.columns import ColumnLike, all_of, all_not_null
from tellerhouse.functions.temporal import to_midnight, shift_timestamp
from tellerhouse.operators.ordered import (
    SLICE,
    add_time_slices,
    drop_slice_overlap,
    lag_column_name,
    with_lag_columns,
)
from tellerhouse.operators.skew import KeyProfile, join_summary, semi_join
from tellerhouse.storage import materialize

EXPIRED_PASSPORT = "fraud_expired_passport"
BLACKLISTED_PASSPORT = "fraud_blacklisted_passport"
EXPIRED_ACCOUNT = "fraud_expired_account"
CITY_CHANGE = "fraud_city_change"
AMOUNT_PROBING = "fraud_amount_probing"

# The event type reported for each rule.
EVENT_TYPES = {
    EXPIRED_PASSPORT: 1,
    BLACKLISTED_PASSPORT: 1,
    EXPIRED_ACCOUNT: 2,
    CITY_CHANGE: 3,
    AMOUNT_PROBING: 4,
}

# Values of the oper_type and oper_result columns.
PAYMENT = "PAYMENT"
WITHDRAW = "WITHDRAW"
DEPOSIT = "DEPOSIT"
SUCCESS, REJECT = "SUCCESS", "REJECT"

# Sort order of a card's transactions. Columns after the timestamp are deterministic tie-breakers.
CARD_USAGE_ORDER = ("trans_date", "trans_id", "terminal", "terminal_city")
WITHDRAWAL_ORDER = ("trans_date", "trans_id", "oper_result", "amt", "terminal")

# Shuffle key for the sequence rules, after transactions are time-sliced based on the lookback.
SEQUENCE_KEY = ("card_num", SLICE)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the sequence rules. Both windows have an inclusive upper bound."""

    city_window: timedelta = timedelta(hours=1)
    probing_window: timedelta = timedelta(minutes=20)
    probing_rejects: int = 3

    @property
    def lookback(self) -> timedelta:
        """How far back an earlier transaction can affect a rule's result."""
        return max(self.city_window, self.probing_window)


DEFAULT_THRESHOLDS = Thresholds()


def is_successful() -> Column:
    return col("oper_result") == SUCCESS


def is_rejected() -> Column:
    return col("oper_result") == REJECT


def is_transaction_after(date_col: ColumnLike) -> Column:
    """Return true for transactions made after the start of the day in ``date_col``."""
    return col("trans_date") > to_midnight(date_col)


def is_valid_after(date_col: str) -> Column:
    """Return true for versions still effective after the start of the day in ``date_col``."""
    return col("effective_to") > to_midnight(date_col)


def detect_expired_passport(
    transactions: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Return transactions made after the passport expired, with cardholder columns."""
    lookups = HolderLookups.of(histories, transactions)
    candidate_lookups = lookups.only_clients(
        lookups.clients.versions.filter(is_valid_after("passport_valid_to"))
    )
    return with_holder(transactions, candidate_lookups, "inner").filter(
        is_transaction_after("passport_valid_to")
    )


def detect_expired_account(
    transactions: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Return transactions made after the account expired, with cardholder columns."""
    lookups = HolderLookups.of(histories, transactions)
    candidate_lookups = lookups.only_accounts(
        lookups.accounts.versions.filter(is_valid_after("valid_to"))
    )
    return with_holder(transactions, candidate_lookups).filter(
        is_transaction_after("valid_to")
    )


def detect_blacklisted_passport(
    transactions: DataFrame, histories: DimensionHistories, blacklist: DataFrame
) -> DataFrame:
    """Return transactions with cardholder columns, once per earlier passport blacklist entry."""
    lookups = HolderLookups.of(histories, transactions)
    blacklisted_clients_df = semi_join(
        lookups.clients.versions, blacklist, "passport_num"
    )
    enriched_df = with_holder(
        transactions, lookups.only_clients(blacklisted_clients_df), "inner"
    )
    entries_df = blacklist.select("passport_num", "entry_dt")
    matched_df = join_summary(
        enriched_df.filter(all_not_null("passport_num")), entries_df, "passport_num"
    )
    return matched_df.filter(is_transaction_after("entry_dt"))


def find_candidate_cards(lookups: HolderLookups, blacklist: DataFrame) -> DataFrame:
    """Return the card versions that could trigger a document rule, without reading transactions."""
    clients_df = lookups.clients.versions
    accounts_df = lookups.accounts.versions
    candidate_clients_df = clients_df.filter(
        is_valid_after("passport_valid_to")
    ).unionByName(semi_join(clients_df, blacklist, "passport_num"))
    candidate_accounts_df = accounts_df.filter(is_valid_after("valid_to")).unionByName(
        lookups.only_clients(candidate_clients_df).accounts.versions
    )
    return lookups.only_accounts(candidate_accounts_df).cards.versions


def build_city_transitions(
    transactions: DataFrame,
    terminals: DataFrame,
    lookback: timedelta,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return timestamped transactions with their city and the card's previous city and time.

    The previous transaction is only guaranteed to be found if it is within ``lookback``.
    """
    card_usage_df = transactions.select(
        "trans_id", "card_num", "trans_date", "terminal"
    )
    sliced_df = add_time_slices(card_usage_df, "trans_date", lookback)
    transitions_df = with_lag_columns(
        with_terminal(sliced_df, terminals, "terminal_city", profile=profile),
        SEQUENCE_KEY,
        CARD_USAGE_ORDER,
        ["trans_date", "terminal_city"],
        key_sizes_from=profile or sliced_df,
    )
    return drop_slice_overlap(transitions_df).withColumnRenamed(
        lag_column_name("terminal_city"), "prev_city"
    )


def is_city_change(window: timedelta) -> Column:
    """Return true for transitions between two different non-null cities within ``window``."""
    within_window = col("trans_date") <= shift_timestamp(
        lag_column_name("trans_date"), window
    )
    return (col("terminal_city") != col("prev_city")) & within_window


def city_change(
    transactions: DataFrame,
    terminals: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return transactions whose card was last used in another city within ``city_window``."""
    transitions_df = build_city_transitions(
        transactions, terminals, thresholds.lookback, profile
    )
    return transitions_df.filter(is_city_change(thresholds.city_window))


def detect_city_change_by_client(
    transactions: DataFrame,
    histories: DimensionHistories,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply the city change rule across all cards a client held at transaction time."""
    order_by = ["trans_date", "trans_id", "card_num", "terminal_city"]
    window = thresholds.city_window
    enriched_df = enrich_transactions(transactions, histories).filter(
        all_not_null("client")
    )
    card_usage_df = enriched_df.select(
        "client", "trans_id", "card_num", "trans_date", "terminal_city"
    )
    transitions_df = with_lag_columns(
        add_time_slices(materialize(card_usage_df, "uses"), "trans_date", window),
        ["client", SLICE],
        order_by,
        ["card_num", "trans_date", "terminal_city"],
    )
    transitions_df = drop_slice_overlap(transitions_df).withColumnRenamed(
        lag_column_name("terminal_city"), "prev_city"
    )
    return transitions_df.filter(is_city_change(window))


def filter_withdrawals(transactions: DataFrame) -> DataFrame:
    """Return timestamped withdrawals. Other operations are dropped and do not break a sequence."""
    is_withdrawal = all_not_null("trans_date") & (col("oper_type") == WITHDRAW)
    return transactions.filter(is_withdrawal).select("card_num", *WITHDRAWAL_ORDER)


def build_withdrawal_sequences(
    transactions: DataFrame,
    num_lags: int,
    lookback: timedelta,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return each withdrawal with the card's previous ``num_lags`` withdrawals within ``lookback``."""
    sequences_df = with_lag_columns(
        add_time_slices(filter_withdrawals(transactions), "trans_date", lookback),
        SEQUENCE_KEY,
        WITHDRAWAL_ORDER,
        ["trans_date", "oper_result", "amt"],
        num_lags,
        key_sizes_from=profile,
    )
    return drop_slice_overlap(sequences_df)


def is_amount_probing(num_rejects: int, window: timedelta) -> Column:
    """Return true for a success that directly follows ``num_rejects`` rejected attempts.

    The amounts must be strictly decreasing and the whole sequence must fall within ``window``.
    """
    lag_offsets = range(1, num_rejects + 1)
    amounts = [col("amt"), *[col(lag_column_name("amt", n)) for n in lag_offsets]]
    return all_of(
        [
            is_successful(),
            *[col(lag_column_name("oper_result", n)) == REJECT for n in lag_offsets],
            *[amounts[n - 1] < amounts[n] for n in lag_offsets],
            col("trans_date")
            <= shift_timestamp(lag_column_name("trans_date", num_rejects), window),
        ]
    )


def amount_probing(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return withdrawals that succeeded after probing the balance with decreasing amounts."""
    num_rejects = thresholds.probing_rejects
    window = thresholds.probing_window
    return (
        build_withdrawal_sequences(
            transactions, num_rejects, thresholds.lookback, profile
        )
        .filter(is_amount_probing(num_rejects, window))
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "terminal",
            "amt",
            col(lag_column_name("trans_date", num_rejects)).alias("first_trans_date"),
            col(lag_column_name("amt", num_rejects)).alias("first_amt"),
        )
    )
