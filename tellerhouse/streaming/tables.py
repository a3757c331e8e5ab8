"""Append-only and revisable tables with idempotent micro-batch writes.

After a restart, Spark replays the unfinished micro-batch with the same id and rows. Every write
goes to a folder named after that id, and every state read specifies which batches to include, so
the replay overwrites the first attempt.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType

from tellerhouse import storage
from tellerhouse.functions.temporal import DAY, cast_to_date
from tellerhouse.model import LONG, schema
from tellerhouse.storage import NULL_PARTITION

PartitionValue = date | int | None

_BATCHES_PER_MERGE = 8


@dataclass(frozen=True)
class DayPartitioner:
    """Partitions rows by the date of a column."""

    column: str
    name = "day"

    def value(self) -> Column:
        return cast_to_date(self.column)

    def part(self, folder: str) -> date | None:
        raw_value = folder.rpartition("=")[2]
        return None if raw_value == NULL_PARTITION else date.fromisoformat(raw_value)


@dataclass(frozen=True)
class ByKey:
    """Partitions rows into a fixed number of buckets by the hash of a column."""

    column: str
    buckets: int
    name = "bucket"

    def value(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.buckets))

    def part(self, folder: str) -> int:
        return int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class _PartitionedTable:
    spark: SparkSession
    path: str
    columns: StructType
    layout: DayPartitioner | ByKey

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *self.columns.names, self.layout.value().alias(self.layout.name)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        return storage.read_folders(self.spark, folders, self.columns)

    def _parts_in(self, folder: str) -> list[str]:
        return storage.glob_paths(self.spark, folder, f"{self.layout.name}=*")


class Log(_PartitionedTable):
    """An append-only table partitioned into folders such as ``batch=N/day=D``.

    When the table is read as state, every eight batches are compacted into a copy under
    ``_merged``, every eight of those copies are compacted again, and so on. A read opens at most
    seven batch ranges per compaction level.
    """

    def append(
        self, rows: DataFrame, batch_id: int
    ) -> tuple[DataFrame, list[PartitionValue]]:
        """Write a batch and return the stored rows and their partition values."""
        folder = f"{self.path}/batch={batch_id}"
        self._write(rows, folder, regroup=isinstance(self.layout, ByKey))
        partition_paths = self._parts_in(folder)
        return self._scan(partition_paths), [
            self.layout.part(path) for path in partition_paths
        ]

    def parts(self, before_batch: int | None = None) -> set[PartitionValue]:
        """Return the partition values written before ``before_batch``, or all if it is omitted."""
        return {self.layout.part(folder) for folder in self._folders(before_batch)}

    def read(
        self,
        before_batch: int | None = None,
        partitions: Collection[PartitionValue] | None = None,
        tolerance: timedelta = timedelta(0),
    ) -> DataFrame:
        """Read the table, optionally pruned by batch and partition.

        ``before_batch`` limits the read to earlier batches. ``partitions`` limits it to the given
        partitions and any days within ``tolerance`` of them.
        """
        folders = [
            folder
            for folder in self._folders(before_batch)
            if partitions is None
            or _is_within_days(
                self.layout.part(folder), partitions, ceil(tolerance / DAY)
            )
        ]
        return self._scan(folders)

    def _folders(self, before_batch: int | None) -> list[str]:
        if before_batch is None:
            return storage.glob_paths(
                self.spark, self.path, f"batch=*/{self.layout.name}=*"
            )
        return [
            folder
            for batch_range in _compaction_ranges(before_batch)
            for folder in self._merged(batch_range)
        ]

    def _merged(self, batch_range: range) -> list[str]:
        if len(batch_range) == 1:
            return self._parts_in(f"{self.path}/batch={batch_range[0]}")
        folder = f"{self.path}/_merged/{batch_range[0]}-{batch_range[-1]}"
        if not storage.exists(self.spark, f"{folder}/_SUCCESS"):
            step = len(batch_range) // _BATCHES_PER_MERGE
            subrange_folders = [
                self._merged(range(start, start + step))
                for start in batch_range[::step]
            ]
            self._write(self._scan(sum(subrange_folders, [])), folder, regroup=True)
        return self._parts_in(folder)

    def _write(self, rows: DataFrame, folder: str, regroup: bool) -> None:
        with_partition_df = self._placed(rows)
        output_df = (
            with_partition_df.hint("rebalance", self.layout.name)
            if regroup
            else with_partition_df
        )
        storage.write_partitioned(output_df, folder, self.layout.name)


class RevisableTable(_PartitionedTable):
    """A table whose rows can be retracted by late-arriving events.

    The current rows are stored as plain Parquet, and each batch overwrites the partitions it
    changes. ``revisions`` is the per-batch changelog: its ``copies`` column counts the occurrences
    of a row that were added (positive) or retracted (negative).
    """

    @property
    def revisions(self) -> Log:
        changelog_schema = StructType([*self.columns, *schema(copies=LONG)])
        return Log(self.spark, f"{self.path}_revisions", changelog_schema, self.layout)

    def revise(
        self, batch_id: int, old: DataFrame | None, new: DataFrame
    ) -> list[PartitionValue]:
        """Replace the ``old`` rows, if any, with ``new`` and return the changed partitions."""
        changes_df = self._counted(new, 1)
        if old is not None:
            grouped = changes_df.union(self._counted(old, -1)).groupBy(
                self.columns.names
            )
            changes_df = grouped.agg(F.sum("copies").alias("copies")).filter(
                col("copies") != 0
            )
        _, changed_partitions = self.revisions.append(changes_df, batch_id)
        current_df = self._placed(self.as_before(batch_id + 1, changed_partitions))
        storage.replace_partitions(
            current_df, self.path, self.layout.name, changed_partitions
        )
        return changed_partitions

    def read(self) -> DataFrame:
        return self._scan(self._parts_in(self.path))

    def as_before(
        self, batch_id: int, partitions: Collection[PartitionValue]
    ) -> DataFrame:
        """Reconstruct the given partitions as of the start of batch ``batch_id``."""
        revisions_df = self.revisions.read(batch_id, partitions)
        added_df, retracted_df = (
            revisions_df.filter(col("copies") * sign > 0)
            .withColumn("copies", explode(sequence(lit(1), F.abs("copies"))))
            .drop("copies")
            for sign in (1, -1)
        )
        return added_df if retracted_df.isEmpty() else added_df.exceptAll(retracted_df)

    def _counted(self, rows: DataFrame, copies: int) -> DataFrame:
        return rows.select(*self.columns.names, lit(copies).cast(LONG).alias("copies"))


def _compaction_ranges(n_batches: int) -> list[range]:
    """Split the first ``n_batches`` into ranges sized in powers of ``_BATCHES_PER_MERGE``."""
    batch_ranges, range_size = [], 1
    while n_batches:
        while n_batches % (range_size * _BATCHES_PER_MERGE):
            batch_ranges.append(range(n_batches - range_size, n_batches))
            n_batches -= range_size
        range_size *= _BATCHES_PER_MERGE
    return batch_ranges


def _is_within_days(
    partition: PartitionValue, targets: Collection[PartitionValue], days: int
) -> bool:
    if not days or partition is None:
        return partition in targets
    return any(abs((partition - target).days) <= days for target in targets if target)
