"""Roll back a faulty delivery, leaving the warehouse as if its files had never arrived.

A rollback uses only stored data, so the files need not still be in the inbox. It is a single run,
which is atomic for readers. The files stay recorded as withdrawn and are not loaded again.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    equal_null,
    isnull,
    least,
    lit,
    zeroifnull,
)

from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.report import sort_report, report_rows, filter_date_range
from tellerhouse.fraud.rules import DEFAULT_THRESHOLDS, Thresholds
from tellerhouse.functions.temporal import calendar_day, start_of_day
from tellerhouse.model import (
    BLACKLIST,
    BLACKLIST_FEED,
    DATABASE_DIMENSIONS,
    FACT_TABLES,
    FEEDS,
    REPORT,
    REPORT_COLUMNS,
    INITIAL_WATERMARK,
    TERMINALS_FEED,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
    Feed,
)
from tellerhouse.operators.marks import get_max_value, get_latest_day
from tellerhouse.sources.inbox import collect_file_dates
from tellerhouse.sources.workbooks import (
    is_unreadable,
    stamp_file_date,
    validate_terminals,
)
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.facts import unseen_in_turn
from tellerhouse.warehouse.loads import (
    apply_terminal_snapshots,
    read_pruned_transactions,
    get_report_transactions,
)
from tellerhouse.warehouse.store import Run, Snapshot, Warehouse
from tellerhouse.warehouse.terminals import RewoundHistory


class Delivery(NamedTuple):
    """The files of one feed and date that were ingested by a single run."""

    run_no: int
    file_dt: date


def withdraw(
    warehouse: Warehouse,
    file_dt: date,
    run_time: datetime,
    feeds: Collection[Feed] = FEEDS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Roll back the given feeds' loaded files for ``file_dt``. No-op if there are none."""
    state = warehouse.current()
    delivery_lists = run_concurrently(
        state.spark, [partial(_list_deliveries, state, feed) for feed in FEEDS]
    )
    deliveries_by_feed = dict(zip(FEEDS, delivery_lists))
    to_withdraw = {
        (feed, d)
        for feed in feeds
        for d in deliveries_by_feed[feed]
        if d.file_dt == file_dt
    }
    if not to_withdraw:
        return
    first_run = min(delivery.run_no for _, delivery in to_withdraw)
    # Reports written before that run may still include files that were withdrawn after it.
    for watermark in reversed(state.log):
        if watermark.withdrawn_dt and watermark.run_no > first_run:
            file_loads = (
                load for load in state.loads(watermark.table_name) if load.first_day
            )
            first_run = min(
                first_run,
                *[
                    load.run_no
                    for load in file_loads
                    if load.spans(watermark.withdrawn_dt)
                ],
            )
    replay_queues = {
        feed: [
            d
            for d in deliveries
            if d.run_no >= first_run and (feed, d) not in to_withdraw
        ]
        for feed, deliveries in deliveries_by_feed.items()
    }
    with warehouse.for_several_reports() as cached_warehouse, cached_warehouse.run(
        run_time
    ) as run:
        affected_feeds = {feed for feed, _ in to_withdraw}
        run_concurrently(
            run.spark,
            [
                partial(_ROLLBACK_HANDLERS[feed], run, file_dt)
                for feed in affected_feeds
            ],
        )
        _ReportReplay(run, first_run, replay_queues, thresholds).rewrite_report()


def summarize_table_diffs(
    before: Snapshot, after: Snapshot, tables: Sequence[str]
) -> DataFrame:
    """Return each table's before, removed, added and after row counts, including duplicates.

    No run modifies the initial fact rows or the transactions loaded by another run. Such rows that
    are visible in both snapshots are therefore only counted, and just the rest are compared.
    """
    states = (before, after)
    same_initial_state = (before.warehouse, before.opening_run) == (
        after.warehouse,
        after.opening_run,
    )

    def count_occurrences(table: str) -> DataFrame:
        old_df, new_df = (state.read(table).drop("run_no") for state in states)
        if table not in FACT_TABLES or not same_initial_state:
            return _copies(old_df, new_df)
        is_shared = isnull("run_no")
        if table == TRANSACTIONS:
            is_shared |= before.holds_transaction() & after.holds_transaction()
        remaining_dfs = [
            state.partitioned(table).filter(~is_shared) for state in states
        ]
        shared_count_df = before.partitioned(table).filter(is_shared).groupBy().count()
        counts_df = _copies(*[df.select(old_df.columns) for df in remaining_dfs])
        return counts_df.union(shared_count_df.select("count", "count"))

    def summarize_table(table: str) -> DataFrame:
        counts_df = count_occurrences(table)
        n_before = col("had")
        n_after = col("has")
        n_unchanged = least("had", "has")
        metrics = {
            "before": n_before,
            "removed": n_before - n_unchanged,
            "added": n_after - n_unchanged,
            "after": n_after,
        }
        totals = [
            zeroifnull(F.sum(count)).alias(f"rows_{name}")
            for name, count in metrics.items()
        ]
        return counts_df.select(lit(table).alias("table_name"), *totals)

    return reduce(DataFrame.union, map(summarize_table, tables))


def _copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``old`` (``had``) and ``new`` (``has``)."""
    combined_df = old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    counts = [count_if(~col("is_new")).alias("had"), count_if("is_new").alias("has")]
    return combined_df.groupBy(old.columns).agg(*counts).select("had", "has")


def _list_deliveries(state: Snapshot, feed: Feed) -> list[Delivery]:
    files_df = state.files(feed).filter(~col("withdrawn"))
    return sorted(
        Delivery(*row)
        for row in files_df.select(*Delivery._fields).distinct().collect()
    )


def _is_from_deliveries(deliveries: Collection[Delivery]) -> Column:
    delivery_keys = [f"{run_no} {file_dt}" for run_no, file_dt in deliveries]
    # Unlike the concatenated key, this filter is pushed down to Parquet to skip other runs' files.
    run_filter = col("run_no").isin([delivery.run_no for delivery in deliveries])
    return run_filter & concat_ws(" ", *Delivery._fields).isin(delivery_keys)


def _get_report_day(
    transactions: DataFrame, latest_deliveries: Collection[Delivery]
) -> date:
    latest_day = get_latest_day(
        transactions.filter(_is_from_deliveries(latest_deliveries))
    ) or get_latest_day(transactions)
    return latest_day or INITIAL_WATERMARK.date()


def _roll_back_transactions(run: Run, file_dt: date) -> None:
    remaining_deliveries = [
        d for d in _list_deliveries(run, TRANSACTIONS_FEED) if d.file_dt != file_dt
    ]
    remaining_df = run.partitioned(TRANSACTIONS).filter(
        ~equal_null("file_dt", lit(file_dt))
    )
    run.loaded(
        TRANSACTIONS,
        start_of_day(_get_report_day(remaining_df, remaining_deliveries[-1:])),
        withdrawn_dt=file_dt,
    )


def _roll_back_blacklist(run: Run, file_dt: date) -> None:
    entries_df = run.landed(BLACKLIST_FEED).filter(col("file_dt") != file_dt)
    initial_df = run.before(run.opening_run + 1).read(BLACKLIST)
    run.store(BLACKLIST, unseen_in_turn(entries_df, initial_df, Delivery._fields))
    dates = [
        d.file_dt for d in _list_deliveries(run, BLACKLIST_FEED) if d.file_dt != file_dt
    ]
    run.loaded(
        BLACKLIST,
        start_of_day(dates[-1]) if dates else INITIAL_WATERMARK,
        withdrawn_dt=file_dt,
    )


def _roll_back_terminals(run: Run, file_dt: date) -> None:
    rewound_history = RewoundHistory.to_before(file_dt, run)
    remaining_df = rewound_history.rows.filter(col("file_dt") != file_dt)
    watermark = apply_terminal_snapshots(
        run, rewound_history, remaining_df, set(rewound_history.dates) - {file_dt}
    )
    run.loaded(TERMINALS_FEED.target_table, watermark, withdrawn_dt=file_dt)


_ROLLBACK_HANDLERS = {
    TRANSACTIONS_FEED: _roll_back_transactions,
    TERMINALS_FEED: _roll_back_terminals,
    BLACKLIST_FEED: _roll_back_blacklist,
}


class _ReportRevision(NamedTuple):
    """Recomputed fraud hits and the range of report days that they replace."""

    hits: DataFrame
    first_day: date | None = None
    last_day: date | None = None


@dataclass(frozen=True)
class _ReportReplay:
    """Recomputes the reports since ``first_run`` from the deliveries remaining in ``queues``.

    Daily reports are point-in-time, so step n sees only the first n deliveries of each queue, and
    the cardholder dimensions as of the n-th daily run.
    """

    run: Run
    first_run: int
    queues: Mapping[Feed, list[Delivery]]
    thresholds: Thresholds

    def rewrite_report(self) -> None:
        run = self.run
        prior_state = self.run.before(self.first_run)
        stale_loads = [
            load for load in run.loads(REPORT) if load.run_no >= self.first_run
        ]
        if not stale_loads:
            return
        replay_loads = [
            load for load in stale_loads if load.run_no not in run.withdrawing_runs()
        ]
        daily_runs = sorted(
            {load.run_no for load in replay_loads} & self._runs(TRANSACTIONS)
        )
        dimension_runs = self._runs(
            *[dimension.history_table for dimension in DATABASE_DIMENSIONS]
        )
        dimension_steps = [
            step
            for step, run_no in enumerate(daily_runs, 1)
            if run_no in dimension_runs
        ]
        n_steps = (
            max(*map(len, self.queues.values()), *dimension_steps) if daily_runs else 0
        )
        tasks = [
            partial(self._daily, step, daily_runs[:step][-1])
            for step in range(1, n_steps + 1)
        ]
        # On-demand rebuilds are replayed against current data rather than point-in-time data.
        current_inputs = lit(True), DimensionHistories.read(run), run.read(BLACKLIST)
        requested_ranges = [
            (load.first_day, load.last_day)
            for load in replay_loads
            if load.run_no not in daily_runs
        ]
        tasks += [
            partial(self._edition, *current_inputs, *days) for days in requested_ranges
        ]
        revisions = run_concurrently(run.spark, tasks)

        report_df = prior_state.read(REPORT).select(*REPORT_COLUMNS)
        latest_hit_day = prior_state.mark(REPORT).max_update_dt.date()
        for hits_df, first_day, last_day in revisions:
            bounds = map(calendar_day, (first_day or date.min, last_day or date.max))
            in_range = col("report_dt").between(*bounds)
            report_df = report_df.filter(~in_range).union(hits_df.filter(in_range))
            latest_hit_day = get_max_value(hits_df, "report_dt", latest_hit_day)
        first_days = [date_range.first_day for date_range in (*stale_loads, *revisions)]
        start_day = None if None in first_days else min(first_days)
        run.store_report(sort_report(filter_date_range(report_df, start_day, None)))
        run.loaded(REPORT, start_of_day(latest_hit_day), start_day)

    def _runs(self, *tables: str) -> set[int]:
        return {load.run_no for table in tables for load in self.run.loads(table)}

    def _daily(self, step: int, run_no: int) -> _ReportRevision:
        transaction_filter, blacklist_filter = (
            ~_is_from_deliveries(self.queues[feed][step:])
            for feed in (TRANSACTIONS_FEED, BLACKLIST_FEED)
        )
        transactions_df = self.run.partitioned(TRANSACTIONS).filter(transaction_filter)
        blacklist_df = self.run.partitioned(BLACKLIST).filter(blacklist_filter)
        histories_as_of_run = DimensionHistories.read(self.run.before(run_no + 1))
        histories = replace(histories_as_of_run, terminals=self._terminals(step))
        report_day = _get_report_day(
            transactions_df, self.queues[TRANSACTIONS_FEED][step - 1 : step]
        )
        return self._edition(
            transaction_filter, histories, blacklist_df, report_day, None
        )

    def _terminals(self, step: int) -> DataFrame:
        future_deliveries = self.queues[TERMINALS_FEED][step:]
        if not future_deliveries:
            return self.run.read(TERMINALS_FEED.target_table)
        rewound_history = RewoundHistory.to_before(
            min(d.file_dt for d in future_deliveries), self.run
        )
        visible_dates = {
            d.file_dt
            for d in set(_list_deliveries(self.run, TERMINALS_FEED))
            - set(future_deliveries)
        }
        validated_df = stamp_file_date(
            validate_terminals(
                rewound_history.rows.filter(~_is_from_deliveries(future_deliveries))
            )
        )
        unreadable_dates = collect_file_dates(validated_df.filter(is_unreadable()))
        changes_df = rewound_history.plan(
            validated_df,
            visible_dates.intersection(rewound_history.dates),
            unreadable_dates,
        )
        return materialize(rewound_history.apply(changes_df), "terminals")

    def _edition(
        self,
        transaction_filter: Column,
        histories: DimensionHistories,
        blacklist_df: DataFrame,
        *days: date | None,
    ) -> _ReportRevision:
        transactions_df = read_pruned_transactions(
            self.run, *days, self.thresholds
        ).filter(transaction_filter)
        filtered_df = get_report_transactions(transactions_df, *days, self.thresholds)
        hits_df = report_rows(filtered_df, histories, blacklist_df, self.thresholds)
        return _ReportRevision(materialize(hits_df, "hits"), *days)
