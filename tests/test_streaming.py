"""Streams that arrive out of order, in several batches, with a crash and restarts in between."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tellerhouse.model import (
    CLIENTS,
    LINES,
    TERMINALS,
    TRANSACTIONS,
    FRAUD_REVIEWS,
    WORKBOOKS,
)
from tellerhouse.plans import fraud_sql, staging_sql, streams_sql
from tellerhouse.plans.bank import Bank, format_period_end
from tellerhouse.sources.inbox import FolderInbox
from tellerhouse.streaming import tables
from tellerhouse.streaming.activity import CardSessions, RejectWindows
from tellerhouse.streaming.alerts import (
    AmountProbingAlerts,
    CityChangeAlerts,
    DocumentAlerts,
)
from tellerhouse.streaming.histories import ChangeHistory, TerminalHistory
from tellerhouse.streaming.ingest import NewTransactions, TransactionIngest
from tellerhouse.streaming.report import LiveReport, all_feeds
from tellerhouse.streaming.tables import ByKey, Log, RevisableTable
from tellerhouse.streaming.verdicts import VerdictMatching, interleave
from tests.support.banks import (
    Scenario,
    assert_same_rows,
    started_early,
    write_table,
    write_tables,
)
from tests.support.inboxes import inbox_files, write_files
from tests.support.rows import ALWAYS_VALID, at, make_transaction
from tests.support.sql_warehouse import SqlWarehouse

BATCHES = 3


@dataclass(frozen=True)
class RoughRide:
    """Feeds a job batch by batch, restarting it for each. The second fails after its writes."""

    messy: Scenario
    tables: dict[str, list[tuple]]
    bank: Bank
    folder: Path

    def on_tables(
        self, names: list[str], job_class, *arguments, combine=lambda stream: stream
    ):
        """Run a job on the shuffled rows of some tables."""
        arrivals = Bank(self.bank.spark, str(self.folder / "arrivals"))

        def deliver(batch: int) -> DataFrame:
            for name in names:
                rows = Random(0).sample(self.tables[name], len(self.tables[name]))
                path = Path(arrivals.folder, f"{name}.parquet", f"{batch}.parquet")
                write_table(path, name, rows[batch::BATCHES])
            return combine(*map(arrivals.stream, names))

        return self.on(deliver, job_class, *arguments)

    def on(self, deliver: Callable[[int], DataFrame], job_class, *arguments):
        class Doomed(job_class):
            def process(self, batch: DataFrame, batch_id: int) -> None:
                super().process(batch, batch_id)
                raise OSError("cluster lost")

        arguments = (self.bank.spark, str(self.folder / "job"), *arguments)
        for batch in range(BATCHES):
            stream = deliver(batch)
            if batch == 1:
                with pytest.raises(StreamingQueryException, match="cluster lost"):
                    Doomed(*arguments).drain(stream)
            job_class(*arguments).drain(stream)
        return job_class(*arguments)


def has_retracted_rows(table: RevisableTable) -> bool:
    """Whether any row was taken back, of which a plain Parquet reader must see no trace."""
    assert_same_rows(
        table.spark.read.parquet(table.path).drop(table.layout.name), table.read()
    )
    return not table.revisions.read().filter("copies < 0").isEmpty()


def workbooks_apply_in_date_order(ride: RoughRide):
    job = ride.on_tables([WORKBOOKS], TerminalHistory, ride.bank.history(TERMINALS))
    assert_same_rows(
        job.result(), SqlWarehouse(ride.messy).load_all(TERMINALS.history_table)
    )
    rejects = [row for row in ride.messy.sql(staging_sql.STAGED_TERMINALS) if row[-1]]
    assert_same_rows(job.quarantined(), rejects)


def client_changes_merge_in_time_order(ride: RoughRide):
    opening = ride.bank.history(CLIENTS)
    job = ride.on_tables([CLIENTS.source_table], ChangeHistory, CLIENTS, opening, 12)
    assert has_retracted_rows(job.history)
    expected = ride.messy.sql(streams_sql.CLIENT_CHANGE_HISTORY_SQL)
    assert_same_rows(format_period_end(job.result()), expected)
    reasons = job.quarantine.read().select("reject_reason").distinct()
    assert_same_rows(reasons, zip(["no_key", "too_long", "conflict"]))


def late_files_revise_the_report(ride: RoughRide):
    opening = ride.bank.transactions, ride.bank.histories, ride.bank.blacklist
    job = ride.on_tables([LINES, WORKBOOKS], LiveReport, *opening, combine=all_feeds)
    assert_same_rows(job.result(), SqlWarehouse(ride.messy).report_after_all_feeds())


def a_late_transaction_clears_the_next_day_s_report(ride: RoughRide):
    cities = [(name, "ATM", name, None, *ALWAYS_VALID) for name in "XY"]
    uses = [
        (14, "23:50", "X"),
        (15, "00:10", "Y"),
        (17, "10:00", "X"),
        (17, "10:01", "Y"),
    ]
    facts = [
        make_transaction(None, at(clock, day), terminal=name)
        for day, clock, name in uses
    ]
    folder = write_tables(
        ride.folder, {TERMINALS.history_table: cities, TRANSACTIONS: facts}
    )
    bank = Bank(ride.bank.spark, folder)
    arrivals = Bank(ride.bank.spark, f"{folder}/arrivals")
    job = LiveReport(
        bank.spark, f"{folder}/job", bank.transactions, bank.histories, bank.blacklist
    )
    for line, days in [("", [15, 17]), (";2024-01-14 23:55:00;;C1;;;Y", [14, 17])]:
        path = Path(arrivals.folder, f"{LINES}.parquet", f"{days[0]}.parquet")
        write_table(path, LINES, [("transactions_18012024.txt", 2, line)])
        report = job.drain(all_feeds(arrivals.stream(LINES), bank.stream(WORKBOOKS)))
        assert_same_rows(report.selectExpr("day(report_dt)"), zip(days))


def documents_are_judged_as_of_each_transaction(ride: RoughRide):
    job = ride.on_tables(
        [TRANSACTIONS], DocumentAlerts, ride.bank.histories, ride.bank.blacklist
    )
    assert_same_rows(job.result(), ride.messy.sql(streams_sql.DOCUMENT_ALERTS_SQL))


def late_transactions_withdraw_city_alerts(ride: RoughRide):
    job = ride.on_tables([TRANSACTIONS], CityChangeAlerts, ride.bank.history(TERMINALS))
    assert_same_rows(job.result(), ride.messy.sql(fraud_sql.CITY_CHANGE_HITS))
    assert has_retracted_rows(job.output)


def late_withdrawals_complete_probing_runs(ride: RoughRide):
    job = ride.on_tables([TRANSACTIONS], AmountProbingAlerts)
    assert_same_rows(job.result(), ride.messy.sql(fraud_sql.AMOUNT_PROBING_HITS))


def late_transactions_revise_reject_windows(ride: RoughRide):
    job = ride.on_tables([TRANSACTIONS], RejectWindows)
    assert_same_rows(job.result(), ride.messy.sql(streams_sql.REJECT_WINDOWS_SQL))
    assert has_retracted_rows(job.output)


def late_transactions_join_sessions(ride: RoughRide):
    job = ride.on_tables([TRANSACTIONS], CardSessions)
    assert_same_rows(job.result(), ride.messy.sql(streams_sql.CARD_SESSIONS_SQL))
    assert has_retracted_rows(job.sessions)


def verdicts_match_whichever_side_comes_first(ride: RoughRide):
    job = ride.on_tables(
        [TRANSACTIONS, FRAUD_REVIEWS], VerdictMatching, combine=interleave
    )
    assert_same_rows(job.result(), ride.messy.sql(streams_sql.MATCHED_VERDICTS_SQL))


def repeats_are_dropped_across_batches(ride: RoughRide):
    job = ride.on_tables([LINES], NewTransactions, ride.bank.transactions)
    assert_same_rows(job.result(), ride.messy.sql(streams_sql.NEW_TRANSACTIONS_SQL))


def real_files_land_exactly_once(ride: RoughRide):
    files = list(inbox_files(ride.tables).items())

    def deliver(batch: int) -> DataFrame:
        root = write_files(ride.folder / "inbox", dict(files[batch::BATCHES]))
        return FolderInbox(ride.bank.spark, root).stream_lines()

    job = ride.on(deliver, TransactionIngest)
    staged = ride.messy.sql(staging_sql.STAGED_TRANSACTIONS)
    assert_same_rows(job.result(), [row[:-1] for row in staged if not row[-1]])
    rejects = [(*row[:3], row[-1]) for row in staged if row[-1]]
    assert_same_rows(job.quarantine.read().drop("raw_line"), rejects)


CASES = [
    late_files_revise_the_report,
    a_late_transaction_clears_the_next_day_s_report,
    workbooks_apply_in_date_order,
    client_changes_merge_in_time_order,
    documents_are_judged_as_of_each_transaction,
    late_transactions_withdraw_city_alerts,
    late_withdrawals_complete_probing_runs,
    late_transactions_revise_reject_windows,
    late_transactions_join_sessions,
    verdicts_match_whichever_side_comes_first,
    repeats_are_dropped_across_batches,
    real_files_land_exactly_once,
]


@pytest.fixture(scope="module")
def rides(request, spark, messy, messy_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    bank = Bank(spark, messy.folder)

    def check(case: Callable[[RoughRide], None]) -> None:
        case(RoughRide(messy, messy_tables, bank, root / case.__name__))

    with started_early(request, check, workers=5) as outcomes:
        yield outcomes


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.__name__)
def test_stream(case, rides):
    rides[case].result()


def test_many_batches_are_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_BATCHES_PER_MERGE", 3)
    log = Log(spark, str(tmp_path), spark.range(0).schema, ByKey("id", 1))
    for batch_id in range(13):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert len(log.read(13).inputFiles()) == 3
    for n_batches in (13, 11):
        assert_same_rows(log.read(n_batches), zip(range(n_batches)))
    assert_same_rows(spark.read.parquet(log.path).select("id"), log.read())
