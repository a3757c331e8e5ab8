"""Watermark-based change data capture (CDC) from the operational database."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tellerhouse.functions.temporal import moment, round_to_second
from tellerhouse.functions.text import normalize_key, strip_strings
from tellerhouse.model import Dimension
from tellerhouse.operators.validation import validate_keyed
from tellerhouse.sources.tables import Tables
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently


def change_time() -> Column:
    """Return a source row's update time, falling back to its creation time if never updated."""
    return coalesce("update_dt", "create_dt")


def filter_changed_since(source_df: DataFrame, watermark: datetime) -> DataFrame:
    """Return the rows changed strictly after the watermark.

    The two audit timestamps are replaced by a single ``changed_at`` column.
    """
    # Filter on each column separately: a predicate on their coalesce is not pushed down to the source.
    update_dt = col("update_dt")
    create_dt = col("create_dt")
    watermark = moment(watermark)
    return (
        source_df.filter(
            (update_dt > watermark) | (update_dt.isNull() & (create_dt > watermark))
        )
        .withColumn("changed_at", change_time())
        .drop("create_dt", "update_dt")
    )


def conform(
    source_df: DataFrame, dimension: Dimension, *extra_columns: Column
) -> DataFrame:
    """Rename and cast source columns to the warehouse schema, and trim string values."""
    columns = [
        col(dimension.source_name(name)).cast(data_type).alias(name)
        for name, data_type in dimension.columns.items()
    ]
    return strip_strings(source_df.select(*columns, *extra_columns))


def clean_changes(
    source_df: DataFrame, dimension: Dimension, watermark: datetime
) -> DataFrame:
    """Return the conformed rows changed after the watermark.

    ``update_dt`` is the change time rounded to the nearest second.
    """
    update_dt = round_to_second("changed_at").alias("update_dt")
    return conform(filter_changed_since(source_df, watermark), dimension, update_dt)


def stage_changes(
    source_df: DataFrame, dimension: Dimension, watermark: datetime
) -> DataFrame:
    """Deduplicate and validate the output of ``clean_changes``, adding a ``reject_reason``."""
    return _validate_dimension_rows(
        clean_changes(source_df, dimension, watermark), dimension
    )


def stage_snapshot(
    source_df: DataFrame, dimension: Dimension, snapshot_time: datetime
) -> DataFrame:
    """Stage all rows like ``stage_changes``, using ``snapshot_time`` instead of audit timestamps."""
    return _validate_dimension_rows(
        conform(source_df, dimension, moment(snapshot_time).alias("update_dt")),
        dimension,
    )


def live_keys(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the key of every source row. A key missing from the result has been deleted."""
    return source_df.select(
        normalize_key(dimension.source_name(dimension.key)).alias(dimension.key)
    )


class Extract(NamedTuple):
    """The changed rows and live keys extracted from the source database for one dimension."""

    changed: DataFrame
    keys: DataFrame


def extract(database: Tables, dimension: Dimension, watermark: datetime) -> Extract:
    """Materialize the raw ``filter_changed_since`` rows and the ``live_keys`` in the shared folder.

    The row filter and key projection are pushed down to the database, which is not queried again.
    """
    source_df = database.read(dimension.source_table)
    extract_dfs = (
        filter_changed_since(source_df, watermark),
        live_keys(source_df, dimension),
    )
    tasks = [partial(materialize, df, "extract") for df in extract_dfs]
    return Extract(*run_concurrently(source_df.sparkSession, tasks))


def _validate_dimension_rows(df: DataFrame, dimension: Dimension) -> DataFrame:
    # Materialize first: validation scans the rows twice, and a live database may change between scans.
    materialized_df = materialize(df.distinct(), "increment")
    return validate_keyed(
        materialized_df, dimension.key, [*dimension.attributes, "update_dt"]
    )
