"""Reliability metrics for feed senders, computed from the upload log.

A sender is identified by its inbox folder and is expected to deliver each of its feeds daily.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    greatest,
    isnull,
    lead,
    lit,
)

from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import to_midnight, seconds_between, shift_timestamp
from tellerhouse.operators.skew import join_summary
from tellerhouse.sources.inbox import Inbox, classify, infer_file_kind, sender_folder

# Each day's files are due in time for the 06:00 run on the following day.
DELIVERY_SLA = timedelta(days=1, hours=6)


def find_delivery_gaps(receipts_df: DataFrame, inbox: Inbox) -> DataFrame:
    """Find date ranges in which a sender delivered no files for a feed it had previously sent.

    Pending files count as delivered. A gap is ``ongoing`` if it extends to the feed's latest date.
    For the terminals feed, this means the sender's terminals have been deleted or will be by
    upcoming loads.
    """
    deliveries_df = (
        _get_dated_files_with_sender(classify(receipts_df, infer_file_kind()))
        .unionByName(
            _get_dated_files_with_sender(inbox.classified_files()),
            allowMissingColumns=True,
        )
        .select("feed", "sender", "file_dt")
        .distinct()
    )
    latest_dates_df = deliveries_df.groupBy("feed").agg(
        F.max("file_dt").alias("newest")
    )
    next_file_dt = lead("file_dt").over(
        Window.partitionBy("feed", "sender").orderBy("file_dt")
    )
    gaps_df = deliveries_df.withColumn("resumed", next_file_dt).filter(
        ~equal_null("resumed", date_add("file_dt", 1))
    )
    last_missed = coalesce(date_sub("resumed", 1), "newest")
    return (
        join_summary(gaps_df, latest_dates_df, "feed")
        .filter(last_missed > col("file_dt"))
        .select(
            "feed",
            "sender",
            date_add("file_dt", 1).alias("first_missed"),
            last_missed.alias("last_missed"),
            datediff(last_missed, "file_dt").alias("days"),
            isnull("resumed").alias("ongoing"),
        )
    )


def summarize_delivery_timeliness(
    receipts_df: DataFrame, due_after: timedelta = DELIVERY_SLA
) -> DataFrame:
    """Count delivered days, days that missed the SLA and repeated uploads per feed and sender.

    A day is complete once each of its files has arrived at least once. A re-uploaded path is not
    reloaded, so ``repeated_uploads`` may include corrections that were never applied.
    """
    files_df = (
        _get_dated_files_with_sender(classify(receipts_df, infer_file_kind()))
        .groupBy("feed", "sender", "file_dt", "file_path")
        .agg(F.min("received_at").alias("arrived"), (count("*") - 1).alias("repeats"))
    )
    delay_seconds = seconds_between(
        shift_timestamp(to_midnight("file_dt"), due_after), F.max("arrived")
    )
    return (
        files_df.groupBy("feed", "sender", "file_dt")
        .agg(
            greatest(delay_seconds, lit(0)).alias("delay"),
            F.sum("repeats").alias("repeats"),
        )
        .groupBy("feed", "sender")
        .agg(
            count("*").alias("days_sent"),
            count_if(col("delay") > 0).alias("days_late"),
            F.max("delay").alias("longest_delay_seconds"),
            F.sum("repeats").alias("repeated_uploads"),
        )
    )


def _get_dated_files_with_sender(files_df: DataFrame) -> DataFrame:
    return files_df.filter(all_not_null("feed", "file_dt")).withColumn(
        "sender", sender_folder()
    )
