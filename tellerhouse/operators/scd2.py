"""Type 2 slowly changing dimensions (SCD2) with soft deletes.

A version is valid from ``effective_from`` to ``effective_to`` inclusive, and ends one second before
the next version starts. The open version ends at ``OPEN_END``. A deleted key keeps an open
tombstone: a copy of its last attributes with ``deleted_flg`` set.

A merge has two phases. ``plan_changes`` detects which keys changed, then ``apply_changes`` closes
and opens versions. A load can persist and inspect the plan in between.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tellerhouse.functions.columns import ColumnLike, first_matching_label
from tellerhouse.functions.temporal import SECOND, moment, shift_timestamp
from tellerhouse.model import OPEN_END, Dimension
from tellerhouse.operators.intervals import derive_effective_to
from tellerhouse.operators.ordered import lag_column_name, with_lag_columns
from tellerhouse.operators.skew import join_summary, will_be_broadcast

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
SKIP_REASON = "skip_reason"


def is_open() -> Column:
    return col("effective_to") == moment(OPEN_END)


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the current versions, including tombstones."""
    return history.filter(is_open())


def get_live_versions(history: DataFrame) -> DataFrame:
    """Return the current versions, excluding tombstones."""
    return history.filter(is_open() & ~col("deleted_flg"))


def is_distinct_from(new: ColumnLike, old: ColumnLike) -> Column:
    """Null-safe inequality of two values or structs, like SQL's ``IS DISTINCT FROM``."""
    return ~equal_null(new, old)


@dataclass(frozen=True)
class DeletionPolicy:
    """Delete detection for a merge: keys missing from ``live_keys`` are deleted as of ``at``.

    If the timestamp is ``estimated``, it is moved forward as needed to fall at least one second
    after the start of the version it closes.
    """

    live_keys: DataFrame
    at: datetime
    estimated: bool = False

    @classmethod
    def beside(
        cls,
        latest_change_time: datetime | None,
        live_keys: DataFrame,
        run_time: datetime,
    ) -> DeletionPolicy:
        """Build a policy for a source that does not provide deletion timestamps.

        Uses the batch's ``latest_change_time``, falling back to ``run_time`` as an estimate.
        """
        return cls(
            live_keys,
            latest_change_time or run_time,
            estimated=latest_change_time is None,
        )

    def time_for(self, version_start: Column) -> Column:
        """Return the deletion timestamp for a version that starts at ``version_start``."""
        if self.estimated:
            return greatest(moment(self.at), shift_timestamp(version_start, SECOND))
        return moment(self.at)


def plan_changes(
    history: DataFrame,
    staged: DataFrame,
    dimension: Dimension,
    deletion_policy: DeletionPolicy | None = None,
    restore_deleted: bool = False,
) -> DataFrame:
    """Return one row per key that a merge would insert, update or delete.

    ``staged`` must have at most one row per key, apart from exact duplicates, giving its state as
    of ``update_dt``. Staged keys count as live. A deleted key that reappears with the same
    attributes as its tombstone stays deleted unless ``restore_deleted`` is set.

    The result has the dimension's columns, ``action``, ``changed_at`` and ``skip_reason``. A change
    gets a skip reason if it would corrupt the history: ``several_open`` if the key has multiple
    open versions, or ``not_later`` if it is at or before the start of the version it would close.

    The three inputs are unioned into a single aggregation, so each is partially aggregated
    map-side and shuffled only once.
    """
    key = dimension.key
    attributes = struct(*dimension.attributes)
    combined = get_open_versions(history).select(
        key,
        attributes.alias("old"),
        "effective_from",
        (~col("deleted_flg")).alias("undeleted"),
    )
    combined = combined.unionByName(
        staged.select(
            key, attributes.alias("new"), "update_dt", lit(True).alias("live")
        ),
        allowMissingColumns=True,
    )
    if deletion_policy:
        live_keys = deletion_policy.live_keys.select(key, lit(True).alias("live"))
        combined = combined.unionByName(live_keys, allowMissingColumns=True)
    # A valid key has one row per input, which max selects. With multiple open versions, the min
    # and max are enough to detect whether any of them differs from the staged row.
    # Structs use sort-based aggregation, so a leading hash speeds it up as in window_by.
    per_key = (
        combined.filter(isnotnull(key))
        .groupBy(xxhash64(key), key)
        .agg(
            count("old").alias("open_count"),
            F.min("old").alias("other_old"),
            *[F.max(name).alias(name) for name in combined.columns if name != key],
        )
    )

    is_staged = isnotnull("new")
    is_active = col("undeleted")
    start = col("effective_from")
    has_changed = (
        is_distinct_from("new", "old")
        | is_distinct_from("new", "other_old")
        | (~is_active & restore_deleted)
    )
    actions = {INSERT: is_staged & isnull("old"), UPDATE: is_staged & has_changed}
    changed_at = col("update_dt")
    if deletion_policy:
        actions[DELETE] = isnull("live") & is_active
        changed_at = when(is_staged, changed_at).otherwise(
            deletion_policy.time_for(start)
        )
    skip_conditions = {
        "several_open": col("open_count") > 1,
        "not_later": changed_at <= start,
    }
    return (
        per_key.select(
            key,
            coalesce("new", "old").alias("version"),
            first_matching_label(actions).alias("action"),
            changed_at.alias("changed_at"),
            first_matching_label(skip_conditions).alias(SKIP_REASON),
        )
        .filter(isnotnull("action"))
        .select(key, "version.*", "action", "changed_at", SKIP_REASON)
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply the output of ``plan_changes`` to the history, ignoring changes with a skip reason."""
    changes = changes.filter(isnull(SKIP_REASON))
    new_versions = changes.select(
        *dimension.columns,
        col("changed_at").alias("effective_from"),
        moment(OPEN_END).alias("effective_to"),
        (col("action") == DELETE).alias("deleted_flg"),
    )
    updates_and_deletes = changes.filter(col("action") != INSERT)
    return close_versions(history, updates_and_deletes, dimension.key).unionByName(
        new_versions
    )


def close_versions(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Close each changed key's open version one second before its ``changed_at``.

    If the changes will be broadcast, they are joined to the full history in one scan. Otherwise,
    already closed versions are read separately to keep them out of the shuffle.
    """
    changes = changes.select(key, "changed_at")
    open_version_changes = changes.withColumn("effective_to", moment(OPEN_END))
    end = coalesce(shift_timestamp("changed_at", -SECOND), "effective_to")

    def close(versions: DataFrame) -> DataFrame:
        joined = join_summary(
            versions, open_version_changes, [key, "effective_to"], "left"
        )
        return joined.withColumn("effective_to", end).drop("changed_at")

    if will_be_broadcast(changes):
        return close(history)
    already_closed = history.filter(is_distinct_from("effective_to", moment(OPEN_END)))
    return already_closed.union(close(get_open_versions(history)))


def merge(
    history: DataFrame,
    staged: DataFrame,
    dimension: Dimension,
    deletion_policy: DeletionPolicy | None = None,
    restore_deleted: bool = False,
) -> DataFrame:
    """Plan and apply one incremental batch. The merge is idempotent."""
    changes = plan_changes(history, staged, dimension, deletion_policy, restore_deleted)
    return apply_changes(history, changes, dimension)


def merge_change_log(
    history: DataFrame, change_log: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge any number of changes per key, keeping every intermediate state.

    Equivalent to merging the rows of ``change_log`` one at a time in ``update_dt`` order.
    ``update_dt`` must be unique per key. Nothing is deleted.
    """
    key = dimension.key
    attributes = struct(*dimension.attributes)
    current = (
        get_open_versions(history)
        .groupBy(key)
        .agg(
            count("*").alias("open_count"),
            F.max(attributes).alias("old"),
            F.max("effective_from").alias("start"),
        )
    )
    should_skip = (col("open_count") > 1) | (col("update_dt") <= col("start"))
    candidates = join_summary(
        change_log.select(key, attributes.alias("new"), "update_dt"),
        current,
        key,
        "left",
    ).filter(~coalesce(should_skip, lit(False)))
    changes = (
        with_lag_columns(
            candidates, [key], ["update_dt"], ["new"], key_sizes_from=change_log
        )
        .filter(is_distinct_from("new", coalesce(lag_column_name("new"), "old")))
        .select(key, "new.*", col("update_dt").alias("effective_from"))
    )
    new_versions = derive_effective_to(
        changes, key, key_sizes_from=change_log
    ).withColumn("deleted_flg", lit(False))
    first_changes = changes.groupBy(key).agg(
        F.min("effective_from").alias("changed_at")
    )
    return close_versions(history, first_changes, key).unionByName(new_versions)
