"""Merge any number of full snapshots into an SCD2 history in one pass.

Equivalent to running ``scd2.merge`` on each snapshot in order, but the history is shuffled and
written once. Each key collects one entry per snapshot, regardless of how many rows it has.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tellerhouse.functions.columns import first_matching_label
from tellerhouse.functions.temporal import SECOND, moment, shift_timestamp
from tellerhouse.model import OPEN_END, TEXT, Dimension
from tellerhouse.operators.scd2 import (
    DELETE,
    INSERT,
    SKIP_REASON,
    UPDATE,
    close_versions,
    is_distinct_from,
    get_open_versions,
)
from tellerhouse.operators.validation import REJECT_REASON


def plan_snapshot_changes(
    history: DataFrame,
    validated: DataFrame,
    dimension: Dimension,
    is_complete: Mapping[datetime, bool],
) -> DataFrame:
    """Plan changes like ``scd2.plan_changes``, with one row for each snapshot that changes a key.

    ``is_complete`` is keyed by each snapshot's ``update_dt``. A complete snapshot deletes the keys
    missing from it; keys of rejected rows count as present. Each change also carries the key's
    ``first_change`` and ``next_change`` timestamps, which ignore skipped changes.
    """
    key = dimension.key
    attributes = struct(*dimension.attributes)
    snapshot_entry = struct(
        "update_dt", when(isnull(REJECT_REASON), attributes).alias("version")
    )
    key_summary = (
        get_open_versions(history)
        .select(key, attributes.alias("old"), "effective_from", "deleted_flg")
        .unionByName(
            validated.select(key, snapshot_entry.alias("sighting")),
            allowMissingColumns=True,
        )
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count("old").alias("open_count"),
            (F.min("old") != F.max("old")).alias("disputed"),
            _change_struct(
                F.max("old"),
                when(bool_and("deleted_flg"), DELETE),
                F.max("effective_from"),
            ).alias("opening"),
            collect_set("sighting").alias("sightings"),
        )
    )
    snapshots = array(
        *[
            struct(moment(ts), lit(complete))
            for ts, complete in sorted(is_complete.items())
        ]
    ).cast("array<struct<at timestamp_ntz, complete boolean>>")
    initial_state = _state_struct(col("opening"), array_repeat("opening", 0))
    changes = aggregate(snapshots, initial_state, _next_state)["changes"]
    change_times = F.filter("changes", lambda change: change[SKIP_REASON].isNull())[
        "changed_at"
    ]
    later_times = F.filter("effective", lambda ts: ts > col("changed_at"))
    return (
        key_summary.select(key, explode(array(changes)).alias("changes"))
        .select(key, change_times.alias("effective"), inline("changes"))
        .select(key, "version.*", "action", "changed_at", SKIP_REASON, "effective")
        .withColumns(
            {
                "first_change": array_min("effective"),
                "next_change": array_min(later_times),
            }
        )
        .drop("effective")
    )


def apply_snapshot_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply the changes from ``plan_snapshot_changes`` to the history, ignoring skipped ones."""
    changes = changes.filter(isnull(SKIP_REASON))
    new_versions = changes.select(
        *dimension.columns,
        col("changed_at").alias("effective_from"),
        coalesce(shift_timestamp("next_change", -SECOND), moment(OPEN_END)).alias(
            "effective_to"
        ),
        (col("action") == DELETE).alias("deleted_flg"),
    )
    first_changes = changes.filter(col("changed_at") == col("first_change"))
    return close_versions(history, first_changes, dimension.key).unionByName(
        new_versions
    )


def _change_struct(
    version: Column,
    action: Column,
    changed_at: Column,
    skip_reason: Column | None = None,
) -> Column:
    return struct(
        version.alias("version"),
        action.alias("action"),
        changed_at.alias("changed_at"),
        lit(skip_reason).cast(TEXT).alias(SKIP_REASON),
    )


def _state_struct(current: Column, changes: Column) -> Column:
    return struct(current.alias("current"), changes.alias("changes"))


def _next_state(state: Column, snapshot: Column) -> Column:
    """Return a key's open version and accumulated changes after applying the next snapshot."""
    current = state["current"]
    snapshot_ts = snapshot["at"]
    snapshot_entry = array_max(
        F.filter("sightings", lambda entry: entry["update_dt"] == snapshot_ts)
    )
    new = snapshot_entry["version"]
    old = current["version"]
    is_active = old.isNotNull() & is_distinct_from(current["action"], lit(DELETE))
    action = first_matching_label(
        {
            INSERT: new.isNotNull() & old.isNull(),
            UPDATE: new.isNotNull() & (is_distinct_from(new, old) | col("disputed")),
            DELETE: snapshot_entry.isNull() & snapshot["complete"] & is_active,
        }
    )
    skip_reason = first_matching_label(
        {
            "several_open": col("open_count") > 1,
            "not_later": snapshot_ts <= current["changed_at"],
        }
    )
    change = _change_struct(coalesce(new, old), action, snapshot_ts, skip_reason)
    open_version = when(skip_reason.isNull(), change).otherwise(current)
    updated_state = _state_struct(open_version, concat(state["changes"], array(change)))
    return when(action.isNull(), state).otherwise(updated_state)
