"""Tests for parsing file names, text lines and workbooks. All malformed input is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tellerhouse.model import (
    BLACKLIST_FEED,
    FEEDS,
    LINES,
    TERMINALS_FEED,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_FEED,
)
from tellerhouse.plans.bank import Bank
from tellerhouse.sources.delimited import parse_transactions
from tellerhouse.sources.inbox import FolderInbox
from tellerhouse.sources.workbooks import parse_blacklist
from tellerhouse.sources.xlsx import scan_first_sheets
from tests.support.banks import assert_same_rows, collect_rows, table
from tests.support.inboxes import inbox_files, write_files
from tests.support.workbooks import make_xlsx_package, make_workbook


def test_manifest_numbers_deliveries_by_date_and_leaves_unrecognized_files_unnumbered(
    spark, tmp_path
):
    expected = {
        "a/transactions_01022024.txt": ("transactions", date(2024, 2, 1), 2),
        "a/transactions_31012024.txt": ("transactions", date(2024, 1, 31), 1),
        "b +%/v1.2_transactions_31012024.csv": ("transactions", date(2024, 1, 31), 1),
        "b +%/terminals_29022024": ("terminals", date(2024, 2, 29), 1),
        "_b/transactions_31012024.txt": ("transactions", date(2024, 1, 31), 1),
        "a/_transactions_01022024.txt": ("transactions", date(2024, 2, 1), 2),
        "terminals_no_transactions_29022024.xlsx": ("terminals", date(2024, 2, 29), 1),
        "transactions_31022024.txt": ("transactions", None, None),
        "transactions_01010000.txt": ("transactions", None, None),
        "transactions_101022024.txt": ("transactions", None, None),
        "transactions_01022024.txt.backup": ("transactions", None, None),
        "terminals_01032024 (1).xlsx": ("terminals", None, None),
        "terminals/TERMINALS_01032024.xlsx": (None, date(2024, 3, 1), None),
        "01032024.txt": (None, None, None),
    }
    inbox = FolderInbox(
        spark, write_files(tmp_path / "in box", dict.fromkeys(expected, b""))
    )
    manifest_rows = collect_rows(inbox.manifest().drop("source_table"))
    assert {path: tuple(rest) for path, *rest in manifest_rows} == expected
    assert inbox.delivery_dates(TRANSACTIONS_FEED) == [
        date(2024, 1, 31),
        date(2024, 2, 1),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_folder_inbox_matches_landing_tables(
    spark, messy, messy_tables, tmp_path, feed
):
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    folder_inbox = FolderInbox(
        small_partition_session, write_files(tmp_path, inbox_files(messy_tables))
    )
    table_inbox = Bank(spark, messy.folder).inbox
    for dates in ([], [date(2024, 2, 29), date(2024, 3, 2)]):
        expected_df = table_inbox.read(feed, *dates).drop("modified_at")
        # The text reader consumes a byte-order mark, which can only precede the header.
        expected_df = expected_df.replace("\N{BYTE ORDER MARK}header", "header")
        assert_same_rows(folder_inbox.read(feed, *dates), expected_df)


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    text_paths = [
        f"{prefix}transactions_15012024.txt"
        for prefix in ("", "_b/", "a b/_", ".", "_k=v/")
    ]
    workbooks = {
        "terminals_no_transactions_15012024.xlsx": b"PK",
        "_terminals_15012024.xlsx": b"PK",
    }
    workbooks["_empty/terminals_15012024.xlsx"] = b""
    files = dict.fromkeys(text_paths, "h\r\né\r\rlast".encode()) | workbooks
    inbox = FolderInbox(spark, write_files(tmp_path / "in box", files))
    expected_lines = [
        (path, *line)
        for path in text_paths
        for line in enumerate(["h", "é", "", "last"], 1)
    ]
    assert_same_rows(inbox.read(TRANSACTIONS_FEED).drop("file_dt"), expected_lines)
    assert_same_rows(inbox.read(TERMINALS_FEED).drop("file_dt"), workbooks.items())


def test_empty_inbox_has_no_deliveries_and_missing_inbox_raises(spark, tmp_path):
    assert FolderInbox(spark, str(tmp_path)).delivery_dates(BLACKLIST_FEED) == []
    with pytest.raises(FileNotFoundError):
        FolderInbox(spark, str(tmp_path / "missing")).delivery_dates(BLACKLIST_FEED)


def test_transaction_fields_are_unquoted_trimmed_cast_and_validated(spark):
    timestamp = datetime(2024, 1, 1, 10)
    null_fields = (None,) * 7
    expected = {
        "007;2024-01-01 10:00:00;1046,40; C1 ;a;b;T": (
            ("007", timestamp, "C1", "a", Decimal("1046.40"), "b", "T", None)
        ),
        '" 1 ";"2024-01-01 09:59:59.5";"";"a;b";"""";x"y;"z': (
            ("1", timestamp, "a;b", '"', None, 'x"y', '"z', None)
        ),
        ";;;;;;": (*null_fields, None),
        ";;;;;": (*null_fields, "field_count"),
        "x;never;much;;;;;": (*null_fields, "field_count"),
        "x;never;much;;;;": (*null_fields, "bad_date"),
        f"{'x' * 21};;much;;;;": (*null_fields, "bad_amount"),
        ';;;;;;"' + 'x""' * 50_000 + '"': (*null_fields, "too_long"),
    }
    raw_lines = [*expected, "", " \t"]
    input_rows = [("f", 1, ";;;;;;")] + [
        ("f", n + 2, line) for n, line in enumerate(raw_lines)
    ]
    parsed_df = parse_transactions(table(spark, LINES, input_rows))
    rows = collect_rows(
        parsed_df.select("line_no", *TRANSACTION_COLUMNS, "reject_reason")
    )
    assert {raw_lines[line_no - 2]: tuple(rest) for line_no, *rest in rows} == expected


def make_workbooks_df(spark, *contents: bytes):
    rows = [(str(n), None, content) for n, content in enumerate(contents)]
    return table(spark, "feed_workbooks", rows).withColumn(
        "file_dt", lit(date(2024, 1, 1))
    )


def test_reads_string_numeric_formula_and_empty_cells(spark):
    shared_strings_xml = (
        "<si><r><t>ri</t></r><r><t>ch_x0009_</t></r><rPh><t>hint</t></rPh></si>"
    )
    sheet_xml = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3"/>'
        '<c r="C3"><v>1.2345678901234567E+18</v></c><c r="AA3"><v>1</v></c></row>'
        '<row><c><v>1.50</v></c><c t="str"><f>A1</f><v>formula</v></c>'
        '<c t="inlineStr"><is><t>007</t></is></c></row>'
    )
    cells_df = scan_first_sheets(
        make_workbooks_df(spark, make_xlsx_package(sheet_xml, shared_strings_xml)), 3
    )
    assert sorted(
        collect_rows(cells_df.select("row_no", "cells.text", "cells.is_number"))
    ) == [
        (3, ["rich\t", None, "1234567890123456700"], [False, None, True]),
        (4, ["1.50", "formula", "007"], [True, False, False]),
    ]


def test_corrupt_workbook_yields_only_one_reject_record(spark):
    valid_row = '<row r="2"><c r="B2"><v>1</v></c></row>'
    corrupt_workbooks = [
        b"",
        b"plain text",
        make_xlsx_package(valid_row)[:-30],
        make_xlsx_package(valid_row + "<row"),
        make_xlsx_package(valid_row + '<row r="3"><c r="A3" t="s"><v>5</v></c></row>'),
    ]
    parsed_df = parse_blacklist(make_workbooks_df(spark, *corrupt_workbooks)).drop(
        "file_dt"
    )
    assert_same_rows(
        parsed_df,
        [(str(n), 0, None, None, "unreadable") for n in range(len(corrupt_workbooks))],
    )


def test_only_numeric_cells_are_parsed_as_serial_dates(spark):
    rows = [
        (45351, 4500123456),
        ("45351", "P"),
        (" 2024-02-29 ", None),
        ("2023-02-29", None),
    ]
    parsed_df = parse_blacklist(
        make_workbooks_df(spark, make_workbook([*rows, (" ", None, "ignored")]))
    )
    leap_day = date(2024, 2, 29)
    assert_same_rows(
        parsed_df.drop("file_path", "file_dt"),
        [
            (2, "4500123456", leap_day, None),
            (3, "P", None, "bad_date"),
            (4, None, leap_day, None),
            (5, None, None, "bad_date"),
        ],
    )
