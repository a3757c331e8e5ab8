"""Parse semicolon-delimited transaction files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    when,
)

from tellerhouse.functions.columns import with_pushdown_barrier, first_matching_label
from tellerhouse.functions.money import parse_decimal_comma
from tellerhouse.functions.temporal import parse_timestamp, round_to_second
from tellerhouse.functions.text import strip, strip_to_null, too_long
from tellerhouse.model import TRANSACTION_COLUMNS
from tellerhouse.operators.validation import REJECT_REASON

# Fields are mapped to columns by position; header names are ignored.
FILE_COLUMN_ORDER = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. A quoted field may contain the delimiter."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_QUOTED_FIELD_PATTERN}|[^;]*);")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ";"))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape any doubled quotes inside them."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return when(is_quoted, unquoted).otherwise(field)


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Add typed transaction columns and a ``reject_reason`` to each data line.

    ``lines`` must have ``line_no`` and ``raw_line``. Headers and blank lines are skipped. Empty
    fields are allowed and become null. A rejected line has null transaction columns and the first
    matching reason of ``field_count``, ``bad_date``, ``bad_amount`` and ``too_long``. ``raw_line``
    is kept only for rejected lines. No shuffle is required.
    """
    data_df = lines.filter((col("line_no") != 1) & (strip("raw_line") != ""))
    split_df = with_pushdown_barrier(data_df, "_fields", split_fields(col("raw_line")))
    string_columns = [
        strip_to_null(unquote(get("_fields", position))).alias(name)
        for position, name in enumerate(FILE_COLUMN_ORDER)
    ]
    cleaned_df = with_pushdown_barrier(
        split_df, "_texts", struct(*string_columns)
    ).select("*", "_texts.*")
    parsed_values = struct(
        parse_timestamp("trans_date").alias("time"),
        parse_decimal_comma("amt").alias("amount"),
    )
    reject_reason = first_matching_label(
        {
            "field_count": size("_fields") != len(FILE_COLUMN_ORDER),
            "bad_date": isnotnull("trans_date") & isnull("_values.time"),
            "bad_amount": isnotnull("amt") & isnull("_values.amount"),
            "too_long": too_long(*FILE_COLUMN_ORDER),
        }
    )
    validated_df = with_pushdown_barrier(
        cleaned_df, "_values", parsed_values
    ).withColumns(
        {
            REJECT_REASON: reject_reason,
            "trans_date": round_to_second("_values.time"),
            "amt": col("_values.amount"),
        }
    )
    is_valid = isnull(REJECT_REASON)
    transaction_columns = [
        when(is_valid, col(name)).alias(name) for name in TRANSACTION_COLUMNS
    ]
    parsed_df = validated_df.select(*lines.columns, *transaction_columns, REJECT_REASON)
    return parsed_df.withColumn("raw_line", when(~is_valid, col("raw_line")))
