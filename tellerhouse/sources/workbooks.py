"""Parse and validate the spreadsheet feeds: terminal snapshots and the passport blacklist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tellerhouse.functions.columns import first_matching_label
from tellerhouse.functions.temporal import to_midnight, parse_date, excel_serial_to_date
from tellerhouse.functions.text import strip_to_null, too_long
from tellerhouse.model import TERMINALS
from tellerhouse.operators.validation import REJECT_REASON, validate_keyed
from tellerhouse.sources.xlsx import UNREADABLE_ROW, scan_first_sheets
from tellerhouse.storage import materialize

UNREADABLE = "unreadable"
LINEAGE_COLUMNS = ("file_path", "row_no", "file_dt")


def decode_terminals(workbooks: DataFrame) -> DataFrame:
    """Extract rows from terminal workbooks without validating them."""
    return _extract_data_rows(workbooks, list(TERMINALS.columns)).drop("cells")


def validate_terminals(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``, checking for key conflicts across all files in a delivery."""
    validated = validate_keyed(
        df, TERMINALS.key, TERMINALS.attributes, within=["file_dt"]
    )
    reason = when(is_unreadable(), UNREADABLE).otherwise(col(REJECT_REASON))
    return validated.withColumn(REJECT_REASON, reason)


def parse_terminals(workbooks: DataFrame) -> DataFrame:
    """Parse terminal workbooks into rows with lineage columns and a ``reject_reason``."""
    return validate_terminals(materialize(decode_terminals(workbooks), "terminals"))


def parse_blacklist(workbooks: DataFrame) -> DataFrame:
    """Parse blacklist workbooks into rows with lineage columns and a ``reject_reason``.

    Dates are Excel serial numbers or ``yyyy-MM-dd`` text. The date or passport cell may be empty.
    """
    df = _extract_data_rows(workbooks, ["listed", "passport_num"])
    is_serial = col("cells")[0]["is_number"]
    entry_dt = when(is_serial, excel_serial_to_date("listed")).otherwise(
        parse_date("listed")
    )
    reason = first_matching_label(
        {
            UNREADABLE: is_unreadable(),
            "bad_date": isnotnull("listed") & entry_dt.isNull(),
            "too_long": too_long("passport_num"),
        }
    )
    return df.select(
        *LINEAGE_COLUMNS,
        "passport_num",
        entry_dt.alias("entry_dt"),
        reason.alias(REJECT_REASON),
    )


def stamp_file_date(df: DataFrame) -> DataFrame:
    """Set ``update_dt`` to midnight on the file date, since workbook rows have no timestamp."""
    return df.withColumn("update_dt", to_midnight("file_dt"))


def is_unreadable() -> Column:
    """Return true for the placeholder row of a corrupt or empty file."""
    return col("row_no") == UNREADABLE_ROW


def unreadable_file_date() -> Column:
    """Return ``file_dt`` for the placeholder row of an unreadable file, otherwise null."""
    return when(is_unreadable(), col("file_dt"))


def _extract_data_rows(workbooks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map cells to columns by position, skipping the header and blank rows."""
    values = [
        strip_to_null(col("cells")[position]["text"]).alias(name)
        for position, name in enumerate(columns)
    ]
    df = scan_first_sheets(workbooks, len(columns)).select(
        *LINEAGE_COLUMNS, *values, "cells"
    )
    return df.filter(
        is_unreadable() | ((col("row_no") > 1) & coalesce(*columns).isNotNull())
    )
