"""Validate incoming rows before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tellerhouse.functions.columns import first_matching_label
from tellerhouse.functions.text import is_blank, too_long
from tellerhouse.operators.skew import join_summary

REJECT_REASON = "reject_reason"


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reject_reason`` column."""
    return df.filter(isnull(REJECT_REASON)).drop(REJECT_REASON)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reject_reason``."""
    return df.filter(isnotnull(REJECT_REASON))


def validate_keyed(
    df: DataFrame, key: str, value_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``reject_reason`` to rows that should have a single set of values per key.

    The reason is the first of ``no_key``, ``too_long`` and ``conflict`` that applies. Rows conflict
    if they match on the key and the ``within`` columns but differ on ``value_cols``; all
    conflicting rows are rejected.
    """
    group_keys = [*within, key]
    value_struct = struct(*value_cols)
    conflicts = (
        df.groupBy(group_keys)
        .agg((F.min(value_struct) != F.max(value_struct)).alias("_disputed"))
        .filter("_disputed")
    )
    reason = first_matching_label(
        {
            "no_key": is_blank(key),
            "too_long": too_long(key, *value_cols),
            "conflict": col("_disputed"),
        }
    )
    return join_summary(df, conflicts, group_keys, "left").select(
        *df.columns, reason.alias(REJECT_REASON)
    )
