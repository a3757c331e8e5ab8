"""Audit, diff, reconcile and repair SCD2 history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tellerhouse.functions.columns import (
    condition_labels,
    first_matching_label,
    all_not_null,
)
from tellerhouse.functions.temporal import SECOND, moment, shift_timestamp
from tellerhouse.functions.text import is_blank
from tellerhouse.model import INITIAL_WATERMARK, TEXT, Dimension
from tellerhouse.operators.asof import has_valid_bounds
from tellerhouse.operators.intervals import derive_effective_to
from tellerhouse.operators.ordered import (
    lag_column_name,
    running_column_name,
    with_running_aggregates,
    with_lag_columns,
)
from tellerhouse.operators.scd2 import is_distinct_from, is_open, get_open_versions
from tellerhouse.sources.changes import change_time, conform


def entity_columns(dimension: Dimension) -> list[Column]:
    """Return ``dimension`` and ``entity_key`` columns, which identify rows across dimensions."""
    return [
        lit(dimension.name).alias("dimension"),
        col(dimension.key).alias("entity_key"),
    ]


def audit(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Check SCD2 integrity and return one row per ``entity_key`` and ``fault``.

    The faults are a ``null_bound``, an ``inverted`` interval, a ``repeated`` row, an ``open_count``
    other than one, and an ``overlap`` or a ``gap`` between a key's distinct well-formed versions.
    All rows with a null key are reported as a single ``null_key`` fault. Valid keys are omitted.
    """
    key = dimension.key
    start = col("effective_from")
    versions_df = (
        history.groupBy(history.columns)
        .agg(count("*").alias("copies"))
        .withColumn("end", when(has_valid_bounds(), col("effective_to")))
        .select(key, "effective_from", "effective_to", "end", "copies")
    )
    running_max_end = col(running_column_name("end"))
    checks = {
        "null_bound": bool_or(~all_not_null("effective_from", "effective_to")),
        "inverted": bool_or(~has_valid_bounds()),
        "repeated": F.max("copies") > 1,
        "open_count": F.sum(when(is_open(), col("copies")).otherwise(0)) != 1,
        "overlap": bool_or(has_valid_bounds() & (start <= running_max_end)),
        "gap": bool_or(
            has_valid_bounds() & (start > shift_timestamp(running_max_end, SECOND))
        ),
    }
    faults = when(all_not_null(key), condition_labels(checks)).otherwise(
        array(lit("null_key"))
    )
    return (
        with_running_aggregates(
            versions_df,
            [key],
            ["effective_from"],
            {"end": F.max},
            key_sizes_from=history,
        )
        .groupBy(key)
        .agg(faults.alias("faults"))
        .select(*entity_columns(dimension), explode("faults").alias("fault"))
        .filter(all_not_null("fault"))
    )


def repair_history(
    history: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Rebuild a history so that each key's versions are contiguous and the last one is open.

    Consecutive identical versions are merged, and ``effective_to`` is recomputed from
    ``effective_from``, which defaults to ``run_time`` if null. Versions with the same start are
    deduplicated, keeping the one with the latest end. Rows with a null key are dropped.
    """
    key = dimension.key
    state = struct("deleted_flg", *dimension.attributes)
    start = coalesce("effective_from", moment(run_time)).alias("effective_from")
    deduplicated_df = (
        history.filter(all_not_null(key))
        .groupBy(key, start)
        .agg(
            F.max(struct("effective_to", state.alias("state")))["state"].alias("state")
        )
    )
    changed_df = (
        with_lag_columns(
            deduplicated_df,
            [key],
            ["effective_from"],
            ["state"],
            key_sizes_from=history,
        )
        .filter(is_distinct_from("state", lag_column_name("state")))
        .select(key, "effective_from", "state.*")
    )
    return derive_effective_to(changed_df, key, key_sizes_from=history).select(
        history.columns
    )


def get_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute change between versions, with old and new values as strings."""
    key = dimension.key
    tracked_columns = [*dimension.attributes, "deleted_flg"]
    versions_df = history.filter(all_not_null(key, "effective_from"))
    order_by = ["effective_from", "effective_to", *tracked_columns]
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col(lag_column_name(name)).cast(TEXT).alias("old_value"),
            col(name).cast(TEXT).alias("new_value"),
        )
        for name in tracked_columns
    ]
    return (
        with_lag_columns(
            versions_df, [key], order_by, ["effective_from", *tracked_columns]
        )
        .filter(all_not_null(lag_column_name("effective_from")))
        .select(
            key, col("effective_from").alias("changed_at"), inline(array(*comparisons))
        )
        .filter(is_distinct_from("new_value", "old_value"))
    )


def reconcile(
    source_df: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compare a source table with its history and return one row per mismatched key.

    The ``finding`` is ``not_loaded``, ``still_deleted``, ``gone`` or ``differs``. If ``after_mark``
    is false, no source row for the key is newer than the watermark, so the next load will miss it.
    """
    key = dimension.key
    attributes = struct(*dimension.attributes).alias("attributes")
    watermark = history.agg(
        coalesce(F.max("effective_from"), moment(INITIAL_WATERMARK))
    ).scalar()
    conformed_df = conform(
        source_df, dimension, (change_time() > watermark).alias("after_mark")
    ).select(key, attributes, "after_mark", lit(True).alias("sourced"))
    open_versions_df = get_open_versions(history).select(
        key, attributes, lit(True).alias("open"), (~col("deleted_flg")).alias("live")
    )
    flag_aggs = [
        coalesce(F.max(flag), lit(False)).alias(flag)
        for flag in ("after_mark", "sourced", "open", "live")
    ]
    in_source = col("sourced")
    is_live = col("live")
    finding = first_matching_label(
        {
            "not_loaded": in_source & ~col("open"),
            "still_deleted": in_source & ~is_live,
            "gone": is_live & ~in_source,
            "differs": col("one_sided"),
        }
    )
    return (
        conformed_df.unionByName(open_versions_df, allowMissingColumns=True)
        .filter(~is_blank(key))
        .groupBy(key, "attributes")
        .agg(*flag_aggs)
        .groupBy(key)
        .agg(*flag_aggs, F.max(in_source != is_live).alias("one_sided"))
        .select(*entity_columns(dimension), finding.alias("finding"), "after_mark")
        .filter(all_not_null("finding"))
    )
