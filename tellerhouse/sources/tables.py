"""Read Parquet tables from a folder using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.model import SCHEMAS
from tellerhouse.storage import escape_glob

_BYTES_PER_MICRO_BATCH = 64 * 1024**3


class Tables(Protocol):
    """Interface for reading tables by name from a folder, a database or the warehouse."""

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTables:
    """Reads tables stored at ``<folder>/<table>.parquet`` as a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream of its existing and newly added files."""
        # A plain streaming path must be a folder, so use a glob that can also match a single file.
        folder = escape_glob(str(self.folder))
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)
            .parquet(f"{folder}/{table}[.]parquet")
        )
