"""DuckDB reference implementation of the daily job, with one SQL statement per load."""

from __future__ import annotations

from datetime import date

from tellerhouse.model import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tellerhouse.plans import fraud_sql, loading_sql, staging_sql
from tests.support.banks import Scenario

SOURCE_LOADS = {
    ACCOUNTS.history_table: loading_sql.ACCOUNTS_AFTER_INCREMENT,
    CARDS.history_table: loading_sql.CARDS_AFTER_INCREMENT,
    CLIENTS.history_table: loading_sql.CLIENTS_AFTER_INCREMENT,
}
FEED_LOADS = {
    TERMINALS.history_table: loading_sql.TERMINALS_AFTER_DELIVERY,
    TRANSACTIONS: loading_sql.TRANSACTIONS_AFTER_DELIVERY,
    BLACKLIST: loading_sql.BLACKLIST_AFTER_DELIVERY,
}


class SqlWarehouse:
    def __init__(self, scenario: Scenario) -> None:
        self.database = scenario.duckdb()
        self.deliveries = (
            self.value(f"SELECT max(delivery_no) FROM ({staging_sql.MANIFEST})") or 0
        )

    def rows(self, statement: str, **parameters) -> list[tuple]:
        return self.database.execute(statement, parameters).fetchall()

    def value(self, statement: str, **parameters):
        return self.rows(statement, **parameters)[0][0]

    def load(self, table: str, delivery_no: int) -> None:
        statement = f"CREATE OR REPLACE TABLE {table} AS {FEED_LOADS[table]}"
        self.rows(statement, delivery_no=delivery_no)

    def load_all(self, table: str) -> list[tuple]:
        for delivery_no in range(1, self.deliveries + 1):
            self.load(table, delivery_no)
        return self.rows(f"FROM {table}")

    def report_after_all_feeds(self) -> list[tuple]:
        for table in FEED_LOADS:
            self.load_all(table)
        return self.rows(fraud_sql.FULL_REPORT)

    def run(self, run_no: int) -> tuple[date, list[tuple]]:
        """Execute one daily run and return its report date and report rows."""
        for table, statement in SOURCE_LOADS.items() if run_no == 1 else ():
            self.rows(f"CREATE OR REPLACE TABLE {table} AS {statement}")
        for table in FEED_LOADS:
            self.load(table, run_no)
        report_date = self.value(loading_sql.REPORT_DAY_OF_DELIVERY, delivery_no=run_no)
        return report_date, [
            row for row in self.rows(fraud_sql.FULL_REPORT) if row[-1] >= report_date
        ]

    def catch_up(self) -> list[tuple]:
        """Process all pending deliveries and return the report rows, prefixed with run numbers."""
        report_rows = []
        for run_no in range(1, max(self.deliveries, 1) + 1):
            report_date, new_rows = self.run(run_no)
            report_rows = [row for row in report_rows if row[-1] < report_date] + [
                (run_no, *row) for row in new_rows
            ]
        return report_rows
