"""Exact decimal parsing and aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when

from tellerhouse.functions.columns import ColumnLike, as_column
from tellerhouse.model import MONEY, MONEY_TOTAL

_AMOUNT_PATTERN = r"\A-?[0-9]+([.,][0-9]+)?\z"


def parse_decimal_comma(text: ColumnLike) -> Column:
    """Parse an amount such as ``1046,40`` or ``1046.40`` without an intermediate float.

    Extra decimal places are rounded half away from zero. Other formats and overflows return null.
    """
    text = as_column(text)
    return when(
        text.rlike(_AMOUNT_PATTERN), replace(text, lit(","), lit(".")).try_cast(MONEY)
    )


def total(amount: ColumnLike, condition: Column | None = None) -> Column:
    """Return the exact sum of non-null amounts matching ``condition``, or 0 if there are none."""
    amount = as_column(amount)
    filtered_amount = amount if condition is None else when(condition, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_TOTAL)
