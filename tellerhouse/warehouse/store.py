"""Warehouse storage: Parquet folders under a single root.

====================================  =========================================================
``dim_*_hist/run=N``                  the full history as of run N
``fact_*/run=N``                      rows appended by run N; transactions by ``trans_day``
``rep_fraud/run=N/report_dt=D``       report partitions written by run N
``files_<feed>/run=N``                files ingested by run N
``rows_<feed>/run=N``                 workbook rows landed by run N, retained for replay
``quarantine/run=N/step=S``           rejected rows, with the reject reason
``stg_*``                             overwritten by every load
``meta_dwh/run=N``                    watermarks after run N
====================================  =========================================================

A run reads the output of earlier runs, writes to its own partitions, and writes its watermarks
last. Readers resolve tables through the watermarks, so that one small write commits the tables and
the report and marks the files as ingested. A run that fails earlier is retried with its number.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tellerhouse import model, storage
from tellerhouse.functions.columns import any_of
from tellerhouse.functions.temporal import cast_to_date, start_of_day
from tellerhouse.model import (
    BLACKLIST,
    DAY_COLUMN,
    WATERMARKS,
    LINEAGE_COLUMNS,
    REPORT,
    REPORT_POSITION,
    INITIAL_WATERMARK,
    TRANSACTIONS,
    WAREHOUSE_SCHEMAS,
    Feed,
)
from tellerhouse.operators.marks import (
    DistinctDatesObserver,
    MaxTimeObserver,
    get_history_watermark,
    get_latest_day,
)
from tellerhouse.operators.validation import REJECT_REASON
from tellerhouse.sources.inbox import Inbox
from tellerhouse.sources.tables import Tables
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.facts import write_by_day
from tellerhouse.warehouse.recent import RecentTransactionCache

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = model.schema(
    reject_reason=model.TEXT, file_path=model.TEXT, row_no=model.LONG, record=model.TEXT
)

_QUARANTINE_PARTITION_COLUMNS = {"run": model.INT, "step": model.TEXT}
_LANDED_COLUMNS = {
    model.TERMINALS_FEED: {"row_no": model.INT, **model.TERMINALS.columns},
    model.BLACKLIST_FEED: model.BLACKLIST_COLUMNS,
}


class Watermark(NamedTuple):
    """A table's load progress and the run that recorded it. Initial watermarks have no run time.

    ``first_day`` and ``last_day`` bound the ingested file dates, if any. For the report they bound
    the rebuilt days, and either may be None. A rollback sets ``withdrawn_dt`` to the delivery date.
    """

    table_name: str
    max_update_dt: datetime
    run_no: int = 0
    run_time: datetime | None = None
    first_day: date | None = None
    last_day: date | None = None
    withdrawn_dt: date | None = None

    def spans(self, day: date) -> bool:
        return (self.first_day or day) <= day <= (self.last_day or day)


@dataclass(frozen=True)
class Warehouse:
    """A single-writer warehouse stored at ``root``.

    If ``base`` is set, the history and fact rows that predate the first run are read from it in
    place, and ``root`` holds only what runs add. The base is read-only.
    """

    spark: SparkSession
    root: str
    base: Tables | None = None
    recent: RecentTransactionCache | None = field(
        default=None, compare=False, repr=False
    )

    def create(
        self,
        existing_tables: Mapping[str, DataFrame] | None = None,
        replace: bool = False,
    ) -> None:
        """Create all tables, copy in existing histories and facts, and seed the watermarks.

        This is idempotent. Once a run has committed, ``replace`` is required; the earlier runs'
        folders are then left in place, but are never read again.
        """
        state = self.current()
        is_loaded = state.last_run > state.opening_run
        if is_loaded and not replace:
            raise ValueError(f"{self.root} already holds loaded data")
        if existing_tables and self.base:
            raise ValueError(
                "Existing tables are either copied or read in place, not both"
            )
        initial_run = Run(self, [], number=state.last_run + is_loaded, time=None)
        tasks = [
            partial(initial_run.create_table, table, (existing_tables or {}).get(table))
            for table in WAREHOUSE_SCHEMAS
            if table != WATERMARKS
        ]
        run_concurrently(self.spark, tasks)
        initial_run.finish()

    def current(self) -> Snapshot:
        """Return a snapshot of the warehouse as of the last committed run."""
        if not storage.exists(self.spark, self.path(WATERMARKS)):
            return Snapshot(self, [])
        watermarks = {
            Watermark(*row)
            for row in self.scan(WATERMARKS, WAREHOUSE_SCHEMAS[WATERMARKS]).collect()
        }
        initial_run_no = Snapshot(self, watermarks).opening_run
        active_watermarks = (wm for wm in watermarks if wm.run_no >= initial_run_no)
        return Snapshot(self, sorted(active_watermarks, key=lambda wm: wm.run_no))

    def read(self, table: str) -> DataFrame:
        """Read a table as of the last committed run."""
        return self.current().read(table)

    def quarantined(self) -> DataFrame:
        """Return all rows quarantined by committed runs, with their ``run`` and ``step``."""
        return self.current().quarantined()

    def begin(self, run_time: datetime) -> Run:
        """Start the next run. Its time is truncated to seconds for use as ``effective_from``."""
        state = self.current()
        if not state.log and not self.base:
            raise ValueError(f"There is no warehouse at {self.root}; create it first")
        return Run(self, state.log, state.last_run + 1, run_time.replace(microsecond=0))

    @contextmanager
    def run(self, run_time: datetime) -> Iterator[Run]:
        """Yield a new run and commit it on exit, unless the block raises."""
        run = self.begin(run_time)
        with storage.discarding_intermediates(self.spark):
            yield run
            run.finish()

    @contextmanager
    def for_several_reports(self) -> Iterator[Warehouse]:
        """Yield this warehouse with a cache that lets daily reports share one scan of the base.

        Base transactions are not partitioned by day, so each report would need a full scan. Rows
        from the first report's lookback window onward are cached instead, until the block exits.
        """
        if self.recent or not self.base:
            yield self
            return
        base_df = Snapshot(self, []).partitioned(TRANSACTIONS)
        with storage.temporary_folder(self.spark, "recent") as folder:
            yield Warehouse(
                self.spark,
                self.root,
                self.base,
                RecentTransactionCache(base_df, folder),
            )

    def reopen(self) -> Run:
        """Restart the last run. Its watermarks are cleared first, as if it had never committed."""
        state = self.current()
        if state.last_run == state.opening_run:
            raise ValueError("There is no run to reopen")
        self.write(self.empty(WATERMARKS), WATERMARKS, f"run={state.last_run}")
        return Run(
            self,
            state.before(state.last_run).log,
            state.last_run,
            state.log[-1].run_time,
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def empty(self, table: str) -> DataFrame:
        return storage.create_small_dataframe(self.spark, [], WAREHOUSE_SCHEMAS[table])

    def folders(self, table: str, pattern: str) -> list[str]:
        """List the folders of a table that match a glob pattern, relative to the table path."""
        paths = storage.glob_paths(self.spark, self.path(table), pattern)
        return ["/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths]

    def scan(
        self, table: str, schema: StructType, folders: list[str] | None = None
    ) -> DataFrame:
        """Read the given folders of a table, or all of them by default."""
        path = self.path(table)
        if folders is None:
            folders = [""] if storage.exists(self.spark, path) else []
        if not folders:
            return storage.create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", path)
        return reader.parquet(*[self.path(table, name) for name in folders]).select(
            schema.names
        )

    def write(self, df: DataFrame, *parts: str) -> None:
        """Overwrite a folder under the warehouse root."""
        df.write.parquet(self.path(*parts), mode="overwrite")


class Snapshot:
    """A point-in-time view of the warehouse, defined by a watermark log ordered oldest first."""

    def __init__(self, warehouse: Warehouse, log: Iterable[Watermark]) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.log = list(log)
        self.opening_run = max(
            (wm.run_no for wm in self.log if not wm.run_time), default=0
        )
        self.last_run = max((wm.run_no for wm in self.log), default=0)

    def before(self, run_no: int) -> Snapshot:
        """Return the snapshot just before the given run."""
        return Snapshot(self.warehouse, (wm for wm in self.log if wm.run_no < run_no))

    def mark(self, table: str) -> Watermark:
        """Return a table's latest watermark, deriving one from its initial rows if it has none."""
        if table not in self._newest_marks():
            self.log.append(
                Watermark(table, self._opening_mark(table), self.opening_run)
            )
        return self._newest_marks()[table]

    def loads(self, table: str) -> list[Watermark]:
        """Return the watermarks of all runs that changed a table, oldest first."""
        return [wm for wm in self.log if wm.table_name == table and wm.run_time]

    def withdrawing_runs(self) -> set[int]:
        return {wm.run_no for wm in self.log if wm.withdrawn_dt}

    def files(self, feed: Feed) -> DataFrame:
        """Return a feed's ingested files as ``LINEAGE_COLUMNS`` plus a ``withdrawn`` flag."""
        return self._delivered(f"files_{feed.name}", {}, self.loads(feed.target_table))

    def pending(self, inbox: Inbox, feed: Feed) -> DataFrame:
        """Return the ``file_path`` and ``file_dt`` of a feed's files that are not yet ingested."""
        return inbox.feed_files(feed).join(self.files(feed), "file_path", "left_anti")

    def landed(self, feed: Feed, since_run: int = 0) -> DataFrame:
        """Return a feed's landed workbook rows, excluding withdrawn ones."""
        watermarks = [
            wm for wm in self.loads(feed.target_table) if wm.run_no >= since_run
        ]
        return _exclude_withdrawn(
            self._delivered(f"rows_{feed.name}", _LANDED_COLUMNS[feed], watermarks)
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with the columns of its declared schema."""
        warehouse = self.warehouse
        schema = WAREHOUSE_SCHEMAS[table]
        if table in model.FACT_TABLES:
            return self.partitioned(table).select(schema.names)
        if table in model.HISTORY_TABLES:
            runs = [wm.run_no for wm in self.loads(table)]
            if warehouse.base and not runs:
                return warehouse.base.read(table)
            return warehouse.scan(
                table, schema, [f"run={max(runs, default=self.opening_run)}"]
            )
        if table == WATERMARKS:
            return storage.create_small_dataframe(
                self.spark, self._newest_marks().values(), schema
            )
        if table == REPORT:
            return self.report().select(schema.names)
        return self._staged(table, schema).filter(~col("rejected")).select(schema.names)

    def partitioned(self, table: str, reaching: date = date.min) -> DataFrame:
        """Read a fact table with its partition column and ``LINEAGE_COLUMNS``.

        Initial rows have null lineage. Loads ending before ``reaching`` are pruned without listing.
        """
        columns = {field.name: field.dataType for field in WAREHOUSE_SCHEMAS[table]}
        derived_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in LINEAGE_COLUMNS.items()
        }
        watermarks = self.loads(table)
        if table == TRANSACTIONS:
            columns[DAY_COLUMN], derived_columns[DAY_COLUMN] = model.DATE, cast_to_date(
                "trans_date"
            )
            watermarks = [
                wm
                for wm in watermarks
                if wm.max_update_dt.date() >= reaching or wm.withdrawn_dt
            ]
        loaded_df = _exclude_withdrawn(self._delivered(table, columns, watermarks))
        if self.warehouse.base:
            return (
                self.warehouse.base.read(table)
                .withColumns(derived_columns)
                .unionByName(loaded_df)
            )
        return self.warehouse.scan(
            table, loaded_df.schema, [f"run={self.opening_run}"]
        ).union(loaded_df)

    def transactions_since(self, start: datetime) -> DataFrame:
        """Return the ``partitioned`` transactions from ``start`` on; may include earlier rows."""
        df = self.partitioned(TRANSACTIONS, start.date())
        cache = self.warehouse.recent
        return cache.since(start).union(df.filter(isnotnull("run_no"))) if cache else df

    def holds_transaction(self) -> Column:
        """Return a predicate for transactions loaded by this snapshot's runs and not withdrawn."""
        watermarks = self.loads(TRANSACTIONS)
        runs = [wm.run_no for wm in watermarks if wm.first_day]
        return col("run_no").isin(runs) & ~_is_withdrawn(watermarks)

    def report(self) -> DataFrame:
        """Read each day's report from the last run that rebuilt it, with ``REPORT_POSITION``."""
        watermarks_desc = self.loads(REPORT)[::-1]

        def is_current_partition(folder: str) -> bool:
            run_no, day = (part.partition("=")[2] for part in folder.split("/"))
            covering_runs = (
                wm.run_no for wm in watermarks_desc if wm.spans(date.fromisoformat(day))
            )
            return next(covering_runs, None) == int(run_no)

        folders = list(
            filter(
                is_current_partition,
                self.warehouse.folders(REPORT, "run=*/report_dt=*"),
            )
        )
        schema = _extend_schema(
            WAREHOUSE_SCHEMAS[REPORT], **{REPORT_POSITION: model.LONG}
        )
        return self.warehouse.scan(REPORT, schema, folders)

    def quarantined(self) -> DataFrame:
        """Return all rows quarantined by this snapshot's runs, with their ``run`` and ``step``."""
        df = self.warehouse.scan(
            QUARANTINE,
            _extend_schema(QUARANTINE_SCHEMA, **_QUARANTINE_PARTITION_COLUMNS),
        )
        return df.filter(col("run").between(self.opening_run + 1, self.last_run))

    def inventory(self, tables: Collection[str]) -> DataFrame:
        """Return each table's ``row_count`` and its stored watermark, if any."""
        watermarks = {
            name: wm.max_update_dt for name, wm in self._newest_marks().items()
        }
        tables_df = storage.create_small_dataframe(
            self.spark,
            [(table, watermarks.get(table)) for table in tables],
            model.schema(table_name=model.TEXT, max_update_dt=model.TIMESTAMP),
        )
        tagged_dfs = [
            self.read(table).select(lit(table).alias("table_name")) for table in tables
        ]
        counts_df = reduce(DataFrame.union, tagged_dfs).groupBy("table_name").count()
        return tables_df.join(counts_df, "table_name", "left").select(
            "table_name", zeroifnull("count").alias("row_count"), "max_update_dt"
        )

    def ledger(self) -> DataFrame:
        """Return each ingested file's feed, date, run and fact row count (``stored_rows``)."""

        def summarize_files(feed: Feed) -> DataFrame:
            files_df = self.files(feed)
            stored_rows = lit(None).cast(model.LONG)
            if feed.target_table in model.FACT_TABLES:
                counts_df = (
                    self.partitioned(feed.target_table).groupBy("file_path").count()
                )
                files_df = files_df.join(counts_df, "file_path", "left")
                stored_rows = zeroifnull("count")
            columns = [
                "file_path",
                "file_dt",
                "run_no",
                stored_rows.alias("stored_rows"),
            ]
            return files_df.select(lit(feed.name).alias("feed"), *columns)

        return reduce(DataFrame.union, map(summarize_files, model.FEEDS))

    def _newest_marks(self) -> dict[str, Watermark]:
        return {wm.table_name: wm for wm in self.log}

    def _opening_mark(self, table: str) -> datetime:
        if table in model.HISTORY_TABLES:
            return get_history_watermark(self.read(table))
        latest_day = get_latest_day(self.read(table)) if table == TRANSACTIONS else None
        return start_of_day(latest_day) if latest_day else INITIAL_WATERMARK

    def _delivered(
        self, table: str, columns: Mapping, watermarks: list[Watermark]
    ) -> DataFrame:
        """Read the rows ingested by the given runs, flagging those ``withdrawn`` by a later run."""
        rollbacks = [wm for wm in watermarks if wm.withdrawn_dt]
        runs = [wm.run_no for wm in watermarks if wm.first_day]
        if table == BLACKLIST and rollbacks:
            # A rollback can admit later entries once skipped as duplicates, so it rewrites all entries.
            runs = [
                rollbacks[-1].run_no,
                *[n for n in runs if n > rollbacks[-1].run_no],
            ]
        schema = model.schema(**columns, **LINEAGE_COLUMNS)
        df = self.warehouse.scan(table, schema, [f"run={run_no}" for run_no in runs])
        return df.withColumn("withdrawn", _is_withdrawn(watermarks))

    def _staged(self, table: str, schema: StructType) -> DataFrame:
        # A failed write leaves no files, which must not be mistaken for an empty source.
        if not storage.exists(self.spark, self.warehouse.path(table, "_SUCCESS")):
            raise ValueError(f"{table} has not been staged")
        return self.warehouse.scan(
            table, _extend_schema(schema, rejected=model.BOOLEAN)
        )


class Run(Snapshot):
    """An in-progress run. It sees earlier committed runs and its own uncommitted loads."""

    def __init__(
        self,
        warehouse: Warehouse,
        log: list[Watermark],
        number: int,
        time: datetime | None,
    ) -> None:
        super().__init__(warehouse, log)
        self.number = self.last_run = number
        self.time = time
        self.folder = f"run={number}"
        self._turned_away: list[DataFrame] = []
        self._quarantine_is_stored = False
        if time is None:
            self.opening_run = number

    def create_table(self, table: str, initial_df: DataFrame | None) -> None:
        """Write a table's initial rows, or an empty table, and derive its watermark."""
        warehouse = self.warehouse
        schema = WAREHOUSE_SCHEMAS[table]
        initial_df = (
            warehouse.empty(table) if initial_df is None else initial_df.to(schema)
        )
        if table in model.HISTORY_TABLES and not warehouse.base:
            self.loaded(table, self.store_history(table, initial_df))
        elif table in model.WATERMARKED_TABLES:
            self.store(table, initial_df)
            self.mark(table)
        else:
            self.stage(table, initial_df)

    def claim(self, feed: Feed, files_df: DataFrame) -> tuple[DataFrame, list[date]]:
        """Write the manifest of files that this run loads, and return it with the file dates.

        The files count as ingested once the run commits.
        """
        observer = DistinctDatesObserver(
            self.signed(files_df).select(*LINEAGE_COLUMNS), "file_dt"
        )
        return self.store(f"files_{feed.name}", observer.rows), observer.value()

    def land(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Write workbook rows to the feed's landing table and read them back."""
        landing_df = self.signed(df).select(*_LANDED_COLUMNS[feed], *LINEAGE_COLUMNS)
        return self.store(f"rows_{feed.name}", landing_df)

    def signed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_no", lit(self.number))

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a staging table and read back all written rows.

        The same write puts rows with a ``reject_reason`` in a partition that ``read`` excludes.
        """
        is_rejected = (
            isnotnull(REJECT_REASON) if REJECT_REASON in df.columns else lit(False)
        )
        path = self.warehouse.path(table)
        storage.write_partitioned(
            df.withColumn("rejected", is_rejected), path, "rejected"
        )
        return self._staged(table, df.schema).drop("rejected")

    def quarantine(
        self, step: str, rejected_df: DataFrame, prior_runs: Collection[int] = ()
    ) -> None:
        """Buffer materialized rejects for quarantine, except those recorded by ``prior_runs``."""
        records_df = _to_quarantine_records(rejected_df).withColumn("step", lit(step))
        if prior_runs:
            folders = [f"run={run_no}" for run_no in prior_runs]
            existing_df = self.warehouse.scan(QUARANTINE, records_df.schema, folders)
            records_df = records_df.exceptAll(existing_df.filter(col("step") == step))
        self._turned_away.append(records_df)
        self._quarantine_is_stored = False

    def store_quarantine(self) -> None:
        """Store the buffered rejects of all steps in a single write. Called by ``finish``."""
        empty_df = storage.create_small_dataframe(
            self.spark, [], _extend_schema(QUARANTINE_SCHEMA, step=model.TEXT)
        )
        records_df = reduce(DataFrame.union, self._turned_away, empty_df)
        storage.write_partitioned(
            records_df, self.warehouse.path(QUARANTINE, self.folder), "step"
        )
        self._quarantine_is_stored = True

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Write this run's table partition, overwriting any earlier attempt, and read it back."""
        if table == TRANSACTIONS:
            path = self.warehouse.path(table, self.folder)
            return write_by_day(df, path, "overwrite", in_time_order=True)
        self.warehouse.write(df, table, self.folder)
        return self.warehouse.scan(table, df.schema, [self.folder])

    def store_history(self, table: str, history_df: DataFrame) -> datetime:
        """Write this run's version of a history table and return its latest ``effective_from``."""
        observer = MaxTimeObserver(history_df, "effective_from")
        self.warehouse.write(observer.rows, table, self.folder)
        return observer.value() or INITIAL_WATERMARK

    def store_report(self, sorted_df: DataFrame) -> None:
        """Write this run's report partitions. Its watermark determines which days they replace."""
        report_df = self.signed(sorted_df).withColumn(
            REPORT_POSITION, monotonically_increasing_id()
        )
        storage.write_partitioned(
            report_df, self.warehouse.path(REPORT, self.folder), "report_dt"
        )

    def loaded(
        self,
        table: str,
        watermark: datetime | None,
        *days: date | None,
        **extra_fields: date,
    ) -> None:
        """Record a load with its ``Watermark`` dates. A watermark of None keeps the current one."""
        max_update_dt = watermark or self.mark(table).max_update_dt
        self.log.append(
            Watermark(
                table, max_update_dt, self.number, self.time, *days, **extra_fields
            )
        )

    def finish(self, tables: Collection[str] = ()) -> None:
        """Commit this run's loads, if any, by writing the watermarks to a single file.

        Watermarks for ``tables`` are included even if no run has loaded them yet.
        """
        for table in tables:
            self.mark(table)
        if not any(wm.run_no == self.number for wm in self.log):
            return
        if self.time and not self._quarantine_is_stored:
            self.store_quarantine()
        self.warehouse.write(self.read(WATERMARKS).coalesce(1), WATERMARKS, self.folder)


def _is_withdrawn(watermarks: Iterable[Watermark]) -> Column:
    conditions = [
        (col("file_dt") == wm.withdrawn_dt) & (col("run_no") < wm.run_no)
        for wm in watermarks
        if wm.withdrawn_dt
    ]
    return any_of([lit(False), *conditions])


def _exclude_withdrawn(df: DataFrame) -> DataFrame:
    return df.filter(~col("withdrawn")).drop("withdrawn")


def _to_quarantine_records(df: DataFrame) -> DataFrame:
    """Convert rejects of any schema to ``QUARANTINE_SCHEMA``, keeping the raw line or else JSON."""
    df = df.withColumnRenamed("line_no", "row_no")
    payload_columns = [
        name for name in df.columns if name not in QUARANTINE_SCHEMA.names
    ]
    record = (
        col("raw_line")
        if "raw_line" in payload_columns
        else to_json(struct(*payload_columns))
    )
    return df.withColumn("record", record).to(QUARANTINE_SCHEMA)


def _extend_schema(schema: StructType, **columns) -> StructType:
    return StructType([*schema, *model.schema(**columns)])
