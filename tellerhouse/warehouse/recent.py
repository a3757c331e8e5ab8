"""A cache that lets several daily reports share one scan of a large transactions table."""

from __future__ import annotations

import threading
import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerhouse.functions.temporal import moment
from tellerhouse.storage import read_folders


class RecentTransactionCache:
    """A lazily written Parquet cache of the recent rows of an immutable transactions table."""

    def __init__(self, transactions: DataFrame, folder: str) -> None:
        self._transactions = transactions
        self._folder = folder
        self._copies: dict[datetime, DataFrame] = {}
        self._lock = threading.Lock()

    def since(self, start: datetime) -> DataFrame:
        """Return at least the rows from ``start`` on, rescanning only for a new earliest start."""
        with self._lock:
            if not self._copies or start < min(self._copies):
                recent_df = self._transactions.filter(
                    col("trans_date") >= moment(start)
                )
                path = f"{self._folder}/{uuid.uuid4().hex}"
                recent_df.write.parquet(path)
                self._copies[start] = read_folders(
                    recent_df.sparkSession, [path], recent_df.schema
                )
            return self._copies[min(self._copies)]
