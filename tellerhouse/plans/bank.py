"""Expose a folder of tables as the bank's source database, inbox and initial warehouse state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tellerhouse.fraud.enrich import DimensionHistories
from tellerhouse.functions.temporal import format_timestamp
from tellerhouse.model import BLACKLIST, TRANSACTIONS, FRAUD_REVIEWS, Dimension
from tellerhouse.sources.inbox import Inbox, TableInbox
from tellerhouse.sources.tables import ParquetTables
from tellerhouse.storage import new_temp_path
from tellerhouse.warehouse.store import Warehouse

# Default timestamp of the morning run that the jobs simulate.
RUN_TIME = datetime(2024, 3, 3, 6)


class Bank(ParquetTables):
    """Convenience accessors for the tables in the folder."""

    @property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    @property
    def blacklist(self) -> DataFrame:
        return self.read(BLACKLIST)

    @property
    def verdicts(self) -> DataFrame:
        return self.read(FRAUD_REVIEWS)

    @property
    def histories(self) -> DimensionHistories:
        return DimensionHistories.read(self)

    @property
    def inbox(self) -> Inbox:
        return TableInbox(self)

    def history(self, dimension: Dimension) -> DataFrame:
        return self.read(dimension.history_table)

    def source(self, dimension: Dimension) -> DataFrame:
        return self.read(dimension.source_table)

    def new_warehouse(self) -> Warehouse:
        """Create an isolated warehouse on top of the folder's history and fact tables."""
        return Warehouse(self.spark, new_temp_path(self.spark, "warehouse"), base=self)


def format_period_end(df: DataFrame, column: str = "effective_to") -> DataFrame:
    """Format a period end as a string, since the ``OPEN_END`` sentinel is out of range for pandas."""
    return df.withColumn(column, format_timestamp(column))
