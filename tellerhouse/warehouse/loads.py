"""The steps of a run: staging a source, loading it into its table, and writing the report."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tellerhouse import model
from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.fraud.report import (
    sort_report,
    filter_with_lookback,
    report_rows,
    filter_date_range,
)
from tellerhouse.fraud.rules import DEFAULT_THRESHOLDS, Thresholds
from tellerhouse.functions.temporal import start_of_day
from tellerhouse.functions.text import is_blank, too_long
from tellerhouse.model import (
    BLACKLIST,
    REPORT,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
    Feed,
)
from tellerhouse.operators.marks import (
    DistinctDatesObserver,
    MaxTimeObserver,
    get_latest_day,
)
from tellerhouse.operators.scd2 import (
    SKIP_REASON,
    DeletionPolicy,
    apply_changes,
    get_open_versions,
    plan_changes,
)
from tellerhouse.operators.skew import join_summary
from tellerhouse.operators.validation import (
    REJECT_REASON,
    filter_accepted,
    filter_rejected,
)
from tellerhouse.quality.histories import repair_history
from tellerhouse.sources import changes
from tellerhouse.sources.delimited import parse_transactions
from tellerhouse.sources.inbox import Inbox
from tellerhouse.sources.workbooks import (
    unreadable_file_date,
    decode_terminals,
    parse_blacklist,
    parse_terminals,
    stamp_file_date,
    validate_terminals,
)
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.facts import unseen_entries, unseen_in_turn
from tellerhouse.warehouse.store import Run
from tellerhouse.warehouse.terminals import RewoundHistory


def stage_dimension(
    run: Run, source_df: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DeletionPolicy]:
    """Stage the source rows changed since the watermark, and all live keys.

    Returns the validated rows, including rejects, and the matching deletion policy.
    """

    def stage_increment() -> tuple[DataFrame, datetime | None]:
        watermark = run.mark(dimension.history_table).max_update_dt
        validated_df = changes.stage_changes(source_df, dimension, watermark)
        observer = MaxTimeObserver(
            validated_df, when(isnull(REJECT_REASON), col("update_dt"))
        )
        return (
            _write_staging_table(run, dimension.staging_table, observer.rows),
            observer.value(),
        )

    stage_keys = partial(
        run.stage, dimension.live_keys_table, changes.live_keys(source_df, dimension)
    )
    (validated_df, max_update_dt), live_keys_df = run_concurrently(
        run.spark, [stage_increment, stage_keys]
    )
    return validated_df, DeletionPolicy.beside(max_update_dt, live_keys_df, run.time)


def stage_transactions(run: Run, lines: DataFrame) -> DataFrame:
    """Parse and stage transactions from the raw lines of one or more files."""
    return _write_staging_table(
        run, model.STAGED_TRANSACTIONS, parse_transactions(lines)
    )


def stage_terminals(run: Run, workbooks_df: DataFrame) -> DataFrame:
    """Stage a terminal snapshot. The keys of rejected rows still count as live."""
    validated_df = _write_staging_table(
        run, TERMINALS.staging_table, stamp_file_date(parse_terminals(workbooks_df))
    )
    run.stage(TERMINALS.live_keys_table, validated_df.select(TERMINALS.key).dropna())
    return validated_df


def stage_blacklist(run: Run, workbooks_df: DataFrame) -> DataFrame:
    """Stage the month-to-date passport blacklist entries."""
    return _write_staging_table(
        run, model.STAGED_BLACKLIST, stamp_file_date(parse_blacklist(workbooks_df))
    )


def load_dimension(
    run: Run, source_df: DataFrame, dimension: Dimension, revive: bool = False
) -> None:
    """Merge a source table's inserts, updates and deletes into its SCD2 history.

    If nothing was staged, deletions are stamped with the run time. That does not reflect how far
    the source has been read, so the watermark is not advanced in that case.
    """
    validated_df, deletion_policy = stage_dimension(run, source_df, dimension)
    watermark = _merge_history(
        run, filter_accepted(validated_df), dimension, deletion_policy, revive
    )
    run.loaded(
        dimension.history_table, None if deletion_policy.estimated else watermark
    )


def resync_dimension(run: Run, source_df: DataFrame, dimension: Dimension) -> None:
    """Reconcile a history table with a full snapshot of its source, as of the run time.

    This catches what incremental loads miss: changes stamped at or before the watermark, rows
    without audit timestamps, and deleted keys that reappeared unchanged. The watermark is kept.
    """
    key = dimension.key
    table = dimension.history_table
    snapshot_df = changes.stage_snapshot(source_df, dimension, run.time)
    validated_df = _write_staging_table(run, dimension.staging_table, snapshot_df)
    # Blank or oversized keys can never be staged, so their absence is not a deletion.
    invalid_keys_df = get_open_versions(run.read(table)).filter(
        is_blank(key) | too_long(key)
    )
    live_keys_df = validated_df.select(key).union(invalid_keys_df.select(key))
    _merge_history(
        run,
        filter_accepted(validated_df),
        dimension,
        DeletionPolicy(live_keys_df, run.time),
        revive=True,
    )
    run.loaded(table, None)


def repair_dimension(run: Run, dimension: Dimension) -> None:
    """Repair and rewrite a corrupt history table without advancing its watermark."""
    table = dimension.history_table
    run.store_history(table, repair_history(run.read(table), dimension, run.time))
    run.loaded(table, None)


def load_files(run: Run, inbox: Inbox, feed: Feed, files: DataFrame) -> list[date]:
    """Load the feed files identified by ``file_path`` and ``file_dt``, and return their dates.

    A feed with no files is skipped rather than loaded as empty. Call at most once per feed per run.
    """
    claimed_df, dates = run.claim(feed, files)
    if dates:
        paths_df = claimed_df.select("file_path")
        contents_df = join_summary(
            inbox.read(feed, *dates), paths_df, "file_path", "left_semi"
        )
        run.loaded(
            feed.target_table,
            _FEED_LOADERS[feed](run, contents_df, dates),
            dates[0],
            dates[-1],
        )
    return dates


def apply_terminal_snapshots(
    run: Run, rewound_history: RewoundHistory, rows: DataFrame, dates: Collection[date]
) -> datetime:
    """Stage the given dates' snapshots, merge them into the history, and return its watermark."""
    staging_table = TERMINALS.staging_table
    history_table = TERMINALS.history_table
    unreadable_observer = DistinctDatesObserver(
        stamp_file_date(validate_terminals(rows.drop("run_no"))), unreadable_file_date()
    )
    validated_df = run.stage(staging_table, unreadable_observer.rows)
    run.quarantine(
        staging_table, filter_rejected(validated_df), rewound_history.merging_runs
    )

    def merge_snapshots() -> datetime:
        changes_df = rewound_history.plan(
            validated_df, dates, unreadable_observer.value()
        )
        skipped_df = _get_skipped_as_rejects(
            changes_df.drop("first_change", "next_change")
        )
        run.quarantine(history_table, skipped_df, rewound_history.merging_runs)
        return run.store_history(history_table, rewound_history.apply(changes_df))

    live_keys_df = validated_df.select(TERMINALS.key).dropna()
    stage_keys = partial(run.stage, TERMINALS.live_keys_table, live_keys_df)
    return run_concurrently(run.spark, [merge_snapshots, stage_keys])[0]


def _load_terminals(run: Run, workbooks_df: DataFrame, dates: list[date]) -> datetime:
    """Apply full terminal snapshots, each from the start of its day, and replay any later ones."""
    landed_df = run.land(model.TERMINALS_FEED, decode_terminals(workbooks_df))
    rewound_history = RewoundHistory.to_before(dates[0], run)
    all_dates = {*dates, *rewound_history.dates}
    return apply_terminal_snapshots(
        run, rewound_history, landed_df.union(rewound_history.rows), all_dates
    )


def _load_transactions(
    run: Run, lines: DataFrame, dates: list[date]
) -> datetime | None:
    """Append transactions, including late and duplicate rows. The watermark is their latest day."""
    staged_df = run.signed(filter_accepted(stage_transactions(run, lines)))
    observer = MaxTimeObserver(
        staged_df.select(*model.TRANSACTION_COLUMNS, *model.LINEAGE_COLUMNS),
        "trans_date",
    )
    run.store(TRANSACTIONS, observer.rows)
    latest_day = observer.value() or get_latest_day(run.read(TRANSACTIONS))
    return latest_day and start_of_day(latest_day)


def _load_blacklist(run: Run, workbooks_df: DataFrame, dates: list[date]) -> datetime:
    """Append the passports that were not blacklisted before their delivery. Nothing is deleted."""
    staged_df = run.signed(filter_accepted(stage_blacklist(run, workbooks_df)))
    entries_df = staged_df.select(*model.BLACKLIST_COLUMNS, *model.LINEAGE_COLUMNS)
    new_entries_df = (unseen_in_turn if len(dates) > 1 else unseen_entries)(
        entries_df, run.read(BLACKLIST)
    )
    land_entries = partial(run.land, model.BLACKLIST_FEED, entries_df)
    run_concurrently(
        run.spark, [land_entries, partial(run.store, BLACKLIST, new_entries_df)]
    )
    return start_of_day(dates[-1])


# Each loader writes the file contents for the given dates and returns the table's new watermark.
_FEED_LOADERS: dict[Feed, Callable[[Run, DataFrame, list[date]], datetime | None]] = {
    model.TRANSACTIONS_FEED: _load_transactions,
    model.TERMINALS_FEED: _load_terminals,
    model.BLACKLIST_FEED: _load_blacklist,
}


def get_report_day(run: Run) -> date:
    """Return the report day: the last delivery's latest transaction date, not its file date."""
    return run.mark(TRANSACTIONS).max_update_dt.date()


def read_pruned_transactions(
    run: Run, first_day: date | None, last_day: date | None, thresholds: Thresholds
) -> DataFrame:
    """Read transactions, pruning partitions that a report for the date range does not need."""
    if not first_day:
        return run.partitioned(TRANSACTIONS)
    lookback_start = start_of_day(first_day) - thresholds.lookback
    if last_day:
        # A bounded range may be far in the past, so caching all later rows is not worthwhile.
        return run.partitioned(TRANSACTIONS, reaching=lookback_start.date())
    return run.transactions_since(lookback_start)


def get_report_transactions(
    transactions: DataFrame,
    first_day: date | None,
    last_day: date | None,
    thresholds: Thresholds,
) -> DataFrame:
    """Apply ``filter_with_lookback`` and materialize the result unless it is the whole table.

    The fraud rules scan the result several times. Base rows read in place are not partitioned by
    day, so each pass would otherwise scan them all.
    """
    filtered_df = filter_with_lookback(transactions, first_day, last_day, thresholds)
    filtered_df = filtered_df.select(*model.TRANSACTION_COLUMNS)
    return (
        materialize(filtered_df, "in_reach") if first_day or last_day else filtered_df
    )


def write_report(
    run: Run,
    first_day: date | None = None,
    last_day: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Rebuild the report for a date range, which may be unbounded at either end.

    Every stored day in the range is replaced, even if it no longer has any hits. The watermark is
    set to the day of the latest hit, including hits in the lookback window before ``first_day``.
    """
    transactions_df = read_pruned_transactions(run, first_day, last_day, thresholds)
    transactions_df = get_report_transactions(
        transactions_df, first_day, last_day, thresholds
    )
    report_df = report_rows(
        transactions_df, DimensionHistories.read(run), run.read(BLACKLIST), thresholds
    )
    observer = MaxTimeObserver(report_df, "report_dt")
    # Materialize first: sorting samples its input, which would evaluate the rules twice.
    hits_df = materialize(observer.rows, "hits")
    run.store_report(sort_report(filter_date_range(hits_df, first_day, last_day)))
    run.loaded(REPORT, observer.value(), first_day, last_day)


def _get_skipped_as_rejects(changes_df: DataFrame) -> DataFrame:
    return filter_rejected(changes_df.withColumnRenamed(SKIP_REASON, REJECT_REASON))


def _write_staging_table(run: Run, table: str, validated_df: DataFrame) -> DataFrame:
    staged_df = run.stage(table, validated_df)
    run.quarantine(table, filter_rejected(staged_df))
    return staged_df


def _merge_history(
    run: Run,
    staged_df: DataFrame,
    dimension: Dimension,
    deletion_policy: DeletionPolicy | None,
    revive: bool = False,
) -> datetime:
    """Write the merged history, quarantine skipped changes, and return max ``effective_from``."""
    table = dimension.history_table
    history_df = run.read(table)
    changes_df = materialize(
        plan_changes(history_df, staged_df, dimension, deletion_policy, revive),
        "changes",
    )
    run.quarantine(table, _get_skipped_as_rejects(changes_df))
    return run.store_history(table, apply_changes(history_df, changes_df, dimension))
