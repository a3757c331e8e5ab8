"""Folders of test tables, seen from both Spark and DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tellerhouse.model import SCHEMAS, WORKBOOKS
from tellerhouse.storage import create_small_dataframe
from tests.support.workbooks import sheet_rows

Rows = Sequence[tuple]


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def write_table(path: Path, name: str, rows: Rows) -> None:
    records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table of the model, empty unless rows are given for it."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in frame.toArrow().columns]))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Rows as a multiset, with floats cut to nine digits."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert actual == expected, (
        f"unexpected: {list((actual - expected).items())[:3]}, "
        f"missing: {list((expected - actual).items())[:3]}"
    )


@dataclass(frozen=True)
class Scenario:
    """A folder of tables, and the session in which to process it."""

    name: str
    spark: SparkSession
    folder: str

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        return job(self.spark, self.folder, **options)

    def duckdb(self) -> duckdb.DuckDBPyConnection:
        """A new in-process DuckDB with copies of the tables, and the workbooks' ``sheet_rows``."""
        database = duckdb.connect()
        for name in SCHEMAS:
            path = Path(self.folder, f"{name}.parquet")
            if path.exists():
                database.from_arrow(pq.read_table(path)).create(name)
        files = database.execute(
            f"SELECT file_path, file_bytes FROM {WORKBOOKS}"
        ).fetchall()
        cells = [(path, *row) for path, content in files for row in sheet_rows(content)]
        types = {"file_path": "string", "row_no": "int32", "a_is_number": "bool"}
        schema = pa.schema(types | dict.fromkeys("abcd", "string"))
        records = [dict(zip(schema.names, row)) for row in cells]
        database.from_arrow(pa.Table.from_pylist(records, schema)).create("sheet_rows")
        return database

    def sql(self, statement: str) -> list[tuple]:
        return self.duckdb().execute(statement).fetchall()


def check_scenarios(
    scenarios: Sequence[Scenario], check: Callable[[Scenario], None]
) -> None:
    """Run a check on all scenarios at once, since small Spark jobs mostly wait."""

    def named_check(scenario: Scenario) -> None:
        try:
            check(scenario)
        except Exception as error:
            error.add_note(f"in the {scenario.name} scenario")
            raise

    with ThreadPoolExecutor(len(scenarios)) as pool:
        list(pool.map(named_check, scenarios))


@contextmanager
def started_early(
    request, check: Callable, workers: int = 3
) -> Iterator[dict[Hashable, Future]]:
    """Check all of a module's selected ``case`` parameters in the background, a few at a time."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(workers)
    try:
        yield {case: pool.submit(check, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
