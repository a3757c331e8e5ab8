"""The fraud report: one row per rule hit, with the cardholder as of the transaction time.

Rows are not deduplicated. A passport that is both expired and blacklisted produces two identical
rows, and each duplicate blacklist entry produces its own row.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tellerhouse.fraud import rules
from tellerhouse.fraud.enrich import DimensionHistories, HolderLookups, with_holder
from tellerhouse.fraud.rules import DEFAULT_THRESHOLDS, Thresholds, is_transaction_after
from tellerhouse.functions.columns import (
    any_of,
    condition_labels,
    nulls_last,
    all_not_null,
)
from tellerhouse.functions.temporal import (
    DAY,
    cast_to_date,
    moment,
    shift_timestamp,
    start_of_day,
)
from tellerhouse.model import DAY_COLUMN, INT, REPORT_COLUMNS, REPORT_POSITION, TEXT
from tellerhouse.operators.ordered import add_time_slices, number_by_position
from tellerhouse.operators.skew import KeyProfile, join_summary, semi_join
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently

# Sort order within each report date, ascending with nulls last.
REPORT_ORDER = ("event_dt", "fio", "passport", "event_type", "phone")

_PREFILTER_MIN_SPAN = 3 * DAY
# Low bits of a stored position that hold the row index. The higher bits identify the writer task.
_ROW_BITS = 33


def event_type() -> Column:
    """Map the ``rule`` column to its ``event_type``."""
    entries = [lit(value) for entry in rules.EVENT_TYPES.items() for value in entry]
    return create_map(*entries)[col("rule")].alias("event_type")


def find_document_hits(
    transactions: DataFrame, histories: DimensionHistories, blacklist: DataFrame
) -> DataFrame:
    """Return the hits for the three document rules."""
    lookups = HolderLookups.of(histories, transactions, probe=False)
    return _evaluate_rules(
        _prefilter_transactions(transactions, lookups, blacklist), lookups, blacklist
    )


def find_sequence_hits(
    transactions: DataFrame,
    terminals: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return the transactions flagged by the two sequence rules, labeled by ``rule``."""
    city_change_df, probing_df = run_concurrently(
        transactions.sparkSession,
        [
            partial(rules.city_change, transactions, terminals, thresholds, profile),
            partial(rules.amount_probing, transactions, thresholds, profile),
        ],
    )
    return _to_rule_events(city_change_df, rules.CITY_CHANGE).union(
        _to_rule_events(probing_df, rules.AMOUNT_PROBING)
    )


def rule_hits(
    transactions: DataFrame,
    histories: DimensionHistories,
    blacklist: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return all rule hits with ``rule``, ``trans_id``, ``card_num`` and the report columns.

    The sequence rules need no cardholder data, so they run on a narrow projection. Their hits are
    then unioned with the document rule candidates and joined to the cardholder lookups.
    Transactions are scanned four times: for profiling, each sequence rule and the document rules.
    """
    sliced_df = add_time_slices(transactions, "trans_date", thresholds.lookback)
    lookups = HolderLookups.of(histories, sliced_df, rules.SEQUENCE_KEY, probe=False)
    sequence_hits_df = find_sequence_hits(
        transactions, histories.terminals, thresholds, lookups.profile
    )
    return _evaluate_rules(
        _prefilter_transactions(transactions, lookups, blacklist).union(
            sequence_hits_df
        ),
        lookups,
        blacklist,
    )


def report_rows(
    transactions: DataFrame,
    histories: DimensionHistories,
    blacklist: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the unsorted report for all the given transactions."""
    return rule_hits(transactions, histories, blacklist, thresholds).select(
        *REPORT_COLUMNS
    )


def filter_with_lookback(
    transactions: DataFrame,
    first_day: date | None,
    last_day: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Filter transactions to a date range plus the lookback window the sequence rules need."""
    has_day_column = DAY_COLUMN in transactions.columns
    if first_day:
        start = shift_timestamp(moment(start_of_day(first_day)), -thresholds.lookback)
        transactions = transactions.filter(col("trans_date") >= start)
        if has_day_column:
            transactions = transactions.filter(col(DAY_COLUMN) >= cast_to_date(start))
    if last_day:
        end = shift_timestamp(moment(start_of_day(last_day)), DAY)
        transactions = transactions.filter(col("trans_date") < end)
        if has_day_column:
            transactions = transactions.filter(col(DAY_COLUMN) <= last_day)
    return transactions


def filter_date_range(
    report_df: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Drop hits outside a date range. Apply this only after the rules have been evaluated."""
    if first_day:
        report_df = report_df.filter(col("report_dt") >= first_day)
    return report_df.filter(col("report_dt") <= last_day) if last_day else report_df


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort by date and ``REPORT_ORDER``. Partition ID breaks ties to avoid skew from duplicates."""
    return report_df.orderBy(
        "report_dt", *nulls_last(*REPORT_ORDER), spark_partition_id()
    )


def with_row_number(report_df: DataFrame) -> DataFrame:
    """Add ``row_no`` to a stored report, numbering the rows of each date in write order."""
    with_task_df = report_df.withColumn("_task", shiftright(REPORT_POSITION, _ROW_BITS))
    return number_by_position(
        with_task_df, "report_dt", "_task", REPORT_POSITION, "row_no"
    ).drop("_task")


def _to_rule_events(df: DataFrame, rule: str | None) -> DataFrame:
    """Select the event columns. ``rule`` labels sequence hits and is null for unevaluated rows."""
    label = lit(rule).cast(TEXT).alias("rule")
    return df.select(label, "trans_id", "card_num", "trans_date", "terminal")


def _prefilter_transactions(
    transactions: DataFrame, lookups: HolderLookups, blacklist: DataFrame
) -> DataFrame:
    """Return the candidate transactions for the document rules.

    Prefiltering by card skips two joins for most transactions but costs a second scan of the
    histories. It is worthwhile when transactions outnumber cards (not the case for a single day),
    or when the histories are too large to broadcast and would be joined to each other in full.
    """
    events_df = _to_rule_events(transactions, None)
    if (
        lookups.is_broadcast
        and lookups.period.last - lookups.period.first < _PREFILTER_MIN_SPAN
    ):
        return events_df
    return semi_join(
        events_df, rules.find_candidate_cards(lookups, blacklist), "card_num"
    )


def _with_blacklist_entries(
    lookups: HolderLookups, blacklist: DataFrame
) -> HolderLookups:
    """Add ``listings`` to each client version: its passport's blacklist entry counts by date.

    The array is bounded by the number of distinct dates and avoids joining transactions by passport.
    """
    listings_df = (
        blacklist.filter(all_not_null("passport_num", "entry_dt"))
        .groupBy("passport_num", "entry_dt")
        .agg(count("*").cast(INT).alias("copies"))
        .groupBy("passport_num")
        .agg(collect_list(struct("entry_dt", "copies")).alias("listings"))
    )
    clients_df = join_summary(
        lookups.clients.versions, listings_df, "passport_num", "left"
    )
    return replace(lookups, clients=lookups.clients.with_versions(clients_df))


def _evaluate_rules(
    events_df: DataFrame, lookups: HolderLookups, blacklist: DataFrame
) -> DataFrame:
    expiry_conditions = {
        rules.EXPIRED_PASSPORT: is_transaction_after("passport_valid_to"),
        rules.EXPIRED_ACCOUNT: is_transaction_after("valid_to"),
    }
    active_entries = F.filter(
        "listings", lambda entry: is_transaction_after(entry["entry_dt"])
    )
    blacklist_count = aggregate(
        active_entries, lit(0), lambda acc, entry: acc + entry["copies"]
    )
    violations = concat(
        condition_labels(expiry_conditions),
        array_repeat(
            lit(rules.BLACKLISTED_PASSPORT), coalesce(blacklist_count, lit(0))
        ),
    )
    if lookups.is_broadcast:
        lookups = _with_blacklist_entries(lookups.probed(), blacklist)
    else:
        events_df = materialize(events_df, "events")
        lookups = (
            _with_blacklist_entries(lookups, blacklist).reached_by(events_df).probed()
        )
    hits_df = (
        with_holder(events_df, lookups)
        .filter(
            all_not_null("rule")
            | all_not_null("listings")
            | any_of(expiry_conditions.values())
        )
        .withColumn(
            "rule",
            explode(when(all_not_null("rule"), array("rule")).otherwise(violations)),
        )
        .filter(all_not_null("rule"))
    )
    return hits_df.select(
        "rule",
        "trans_id",
        "card_num",
        col("trans_date").alias("event_dt"),
        col("passport_num").alias("passport"),
        "fio",
        "phone",
        event_type(),
        cast_to_date("trans_date").alias("report_dt"),
    )
