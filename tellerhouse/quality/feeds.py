"""Data quality checks that run on deliveries before they are loaded."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    equal_null,
    lead,
    lit,
    when,
)

from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.money import total
from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.model import (
    BLACKLIST_FEED,
    DATE,
    TERMINALS,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
    schema,
)
from tellerhouse.operators.scd2 import get_live_versions
from tellerhouse.operators.skew import join_summary
from tellerhouse.operators.validation import REJECT_REASON
from tellerhouse.sources.delimited import parse_transactions
from tellerhouse.sources.inbox import Inbox, sender_folder
from tellerhouse.sources.workbooks import UNREADABLE, parse_blacklist, parse_terminals
from tellerhouse.storage import create_small_dataframe

_PARSERS = {
    TRANSACTIONS_FEED: parse_transactions,
    TERMINALS_FEED: parse_terminals,
    BLACKLIST_FEED: parse_blacklist,
}


def compute_control_totals(inbox: Inbox) -> DataFrame:
    """Count files and accepted and rejected rows per delivery, for reconciliation with the sender.

    For transactions, also count the rows dated before the delivery date and sum all amounts.
    """
    files_df = inbox.classified_files().filter(all_not_null("feed", "file_dt"))
    parsed_dfs = [
        parse(inbox.read(feed)).withColumn("feed", lit(feed.name))
        for feed, parse in _PARSERS.items()
    ]
    is_file = all_not_null("source_table")
    reject_reason = col(REJECT_REASON)
    is_transactions_feed = col("feed") == TRANSACTIONS_FEED.name
    is_late = cast_to_date("trans_date") < col("file_dt")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            parsed_dfs,
            files_df,
        )
        .groupBy("feed", "file_dt")
        .agg(
            count_if(is_file).alias("files"),
            count_if(reject_reason == UNREADABLE).alias("unreadable_files"),
            count_if(~is_file & reject_reason.isNull()).alias("accepted_rows"),
            count_if(reject_reason != UNREADABLE).alias("rejected_rows"),
            when(is_transactions_feed, count_if(is_late)).alias("late_rows"),
            when(is_transactions_feed, total("amt")).alias("total_amt"),
        )
    )


def check_sender_coverage(inbox: Inbox) -> DataFrame:
    """For each delivery, flag whether a file has ``arrived`` from each ``sender`` of its feed.

    Loading a terminal snapshot without one branch's workbook deletes all that branch's terminals.
    """
    sent_dates_df = (
        inbox.classified_files()
        .filter(all_not_null("feed", "file_dt"))
        .groupBy("feed", sender_folder().alias("sender"))
        .agg(collect_set("file_dt").alias("sent"))
    )
    has_arrived = array_contains("sent", col("file_dt")).alias("arrived")
    return join_summary(sent_dates_df, inbox.queue(), "feed").select(
        "feed", "file_dt", "sender", has_arrived
    )


def summarize_late_arrivals(staged_df: DataFrame) -> DataFrame:
    """Return the count and total amount of dated transactions by delivery and days late.

    The maximum delay determines how far back reports must be restated after loading the delivery.
    """
    days_late = datediff("file_dt", cast_to_date("trans_date")).alias("days_late")
    return (
        staged_df.filter(all_not_null("trans_date"))
        .groupBy("file_dt", days_late)
        .agg(count("*").alias("transactions"), total("amt").alias("total_amt"))
    )


def diff_terminal_snapshots(
    history_df: DataFrame, snapshots_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the terminal rows ``added`` or ``removed`` in each snapshot since the previous one.

    ``snapshots_df`` holds the accepted rows of the deliveries for ``dates``. The first snapshot is
    compared with the live versions in ``history_df``. A changed terminal produces one row on each
    ``side``.
    """
    columns = list(TERMINALS.columns)
    delivered_df = snapshots_df.select("file_dt", *columns)
    states_df = delivered_df.unionByName(
        get_live_versions(history_df).select(columns), allowMissingColumns=True
    )
    previous_df = _shift_to_next_delivery(states_df, pairwise([None, *dates]))
    return (
        delivered_df.withColumn("side", lit("added"))
        .union(previous_df.select("file_dt", *columns, lit("removed")))
        .groupBy("file_dt", *columns)
        .agg(F.min("side").alias("side"), F.max("side").alias("other_side"))
        .filter(col("side") == col("other_side"))
        .select("file_dt", "side", *columns)
    )


def find_removed_blacklist_entries(
    entries_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Find passports that are missing from a blacklist delivery but present in the previous one.

    The blacklist resets each month, so only deliveries within the same month are compared.
    """
    same_month_pairs = [
        (a, b) for a, b in pairwise(dates) if (a.year, a.month) == (b.year, b.month)
    ]
    passports_df = (
        entries_df.filter(all_not_null("passport_num"))
        .groupBy("file_dt", "passport_num")
        .agg(F.min("entry_dt").alias("entry_dt"))
    )
    next_listed_dt = lead("file_dt").over(
        Window.partitionBy("passport_num").orderBy("file_dt")
    )
    return (
        _shift_to_next_delivery(
            passports_df.withColumn("next_named", next_listed_dt), same_month_pairs
        )
        .filter(~equal_null("next_named", "file_dt"))
        .select("file_dt", "passport_num", "last_seen_dt", "entry_dt")
    )


def _shift_to_next_delivery(
    df: DataFrame, date_pairs: Iterable[tuple[date | None, date]]
) -> DataFrame:
    """Set ``file_dt`` to the next delivery date, keeping the original as ``last_seen_dt``."""
    next_delivery_df = create_small_dataframe(
        df.sparkSession, date_pairs, schema(last_seen_dt=DATE, file_dt=DATE)
    )
    return join_summary(
        df.withColumnRenamed("file_dt", "last_seen_dt"),
        next_delivery_df,
        "last_seen_dt",
    )
