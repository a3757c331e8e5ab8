"""Tests for upserts and deduplication in the transaction fact table."""

from __future__ import annotations

from datetime import date

from tellerhouse.model import (
    DATE,
    LONG,
    TEXT,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    schema,
)
from tellerhouse.storage import create_small_dataframe
from tellerhouse.warehouse.facts import deduplicate, upsert, write_by_day
from tests.support.banks import assert_same_rows, table
from tests.support.rows import at, make_transaction

STAGED_SCHEMA = schema(
    file_dt=DATE, file_path=TEXT, line_no=LONG, **TRANSACTION_COLUMNS
)


def test_upsert_moves_corrected_row_to_new_partition_and_is_idempotent(spark, tmp_path):
    existing_df = table(
        spark, TRANSACTIONS, [make_transaction("1", at("10:00:00", day=14))] * 2
    )
    superseded, corrected = (
        make_transaction("1", at("10:00:00"), amount=amount) for amount in (9, 5)
    )
    staged_rows = [
        (date(2024, 1, 15), "z", 9, *superseded),
        (date(2024, 1, 16), "a", 2, *corrected),
    ]
    staged_df = create_small_dataframe(spark, staged_rows, STAGED_SCHEMA)

    merged_df = write_by_day(upsert(existing_df, staged_df), str(tmp_path / "facts"))
    assert_same_rows(merged_df, [(*corrected, "replaced")])
    assert [partition.name for partition in tmp_path.glob("facts/*=*")] == [
        "trans_day=2024-01-15"
    ]
    assert_same_rows(upsert(merged_df.drop("outcome"), staged_df), merged_df)


def test_rows_with_null_id_are_deduplicated_only_when_identical(spark):
    early, late = (make_transaction("1", at(time)) for time in ("10:00:00", "11:00:00"))
    null_id_a, null_id_b = (
        make_transaction(None, None, amount=amount) for amount in (1, 2)
    )
    df = table(
        spark, TRANSACTIONS, [early, early, late, null_id_a, null_id_a, null_id_b]
    )
    assert_same_rows(
        deduplicate(df), [(*late, 3, 2), (*null_id_a, 2, 1), (*null_id_b, 1, 1)]
    )
