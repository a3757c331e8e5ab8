"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnotnull,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return all_of(isnotnull(name) for name in columns)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def condition_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with one element per condition: its label if true, otherwise null."""
    return array(*[when(condition, label) for label, condition in conditions.items()])


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark puts them first by default."""
    return [asc_nulls_last(name) for name in columns]


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown through it.

    The optimizer would otherwise inline an expensive expression into every filter that uses it.
    """
    return df.withColumn(name, explode(array(expr)))
