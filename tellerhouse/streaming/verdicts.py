"""Stream-stream join of transactions and analyst verdicts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import WEEK, seconds_between, shift_timestamp
from tellerhouse.model import BOOLEAN, LONG, MONEY, TEXT, TIMESTAMP, schema
from tellerhouse.streaming.job import StreamingJob
from tellerhouse.threads import run_concurrently

_TRANSACTION_COLUMNS = {
    "trans_id": TEXT,
    "card_num": TEXT,
    "trans_date": TIMESTAMP,
    "amt": MONEY,
}
_VERDICT_COLUMNS = {"trans_id": TEXT, "reviewed_at": TIMESTAMP, "is_fraud": BOOLEAN}


def interleave(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Union the transaction and verdict streams so that they share a checkpoint."""
    return transactions.select(*_TRANSACTION_COLUMNS).unionByName(
        verdicts, allowMissingColumns=True
    )


class VerdictMatching(StreamingJob):
    """Joins each transaction to verdicts issued during the ``within`` interval after it.

    The input is the combined stream from ``interleave``. Either side may arrive first; the match is
    written by the micro-batch that contains the second.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = WEEK
    ) -> None:
        super().__init__(spark, folder)
        self.within = within
        self.transactions = self.log(
            "transactions", schema(**_TRANSACTION_COLUMNS), "trans_date"
        )
        self.verdicts = self.log("verdicts", schema(**_VERDICT_COLUMNS), "reviewed_at")
        match_schema = schema(
            **_TRANSACTION_COLUMNS | _VERDICT_COLUMNS, delay_seconds=LONG
        )
        self.matches = self.log("matches", match_schema, "trans_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        (new_transactions_df, transaction_days), (new_verdicts_df, review_days) = (
            run_concurrently(
                self.spark,
                [
                    partial(
                        table.append,
                        batch_df.filter(all_not_null("trans_id", table.layout.column)),
                        batch_id,
                    )
                    for table in (self.transactions, self.verdicts)
                ],
            )
        )
        previous_transactions_df = self.transactions.read(
            batch_id, review_days, self.within
        )
        all_verdicts_df = self.verdicts.read(
            batch_id + 1, transaction_days, self.within
        )
        joined_df = new_transactions_df.join(all_verdicts_df, "trans_id").union(
            previous_transactions_df.join(new_verdicts_df, "trans_id")
        )
        deadline = shift_timestamp("trans_date", self.within)
        is_in_window = col("reviewed_at").between(col("trans_date"), deadline)
        delay = seconds_between("trans_date", "reviewed_at")
        self.matches.append(
            joined_df.filter(is_in_window).withColumn("delay_seconds", delay), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read()
