"""Point-in-time (as-of) joins between events and versioned records."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tellerhouse.functions.columns import ColumnLike, as_column
from tellerhouse.functions.temporal import to_ordinal_seconds, moment, seconds_between
from tellerhouse.model import OPEN_END, INITIAL_WATERMARK
from tellerhouse.operators.skew import (
    KeyProfile,
    KeySizes,
    get_key_profile,
    will_be_broadcast,
)

# Overrides the version count above which a key's history is joined by time slot.
LONG_HISTORY_SETTING = "spark.tellerhouse.longHistoryVersions"

_LONG_HISTORY_VERSIONS = 256
_SAMPLES_PER_LONG_HISTORY = 32
_MAX_SLOTS = 100_000
_KEY_BUCKETS = 1 << 22


def is_valid_at(timestamp: ColumnLike) -> Column:
    """True if a version is valid at the timestamp. Bounds are inclusive; nulls never match."""
    return as_column(timestamp).between(col("effective_from"), col("effective_to"))


def has_valid_bounds() -> Column:
    """True if both bounds are non-null and ``effective_from <= effective_to``."""
    return col("effective_from") <= col("effective_to")


class Period(NamedTuple):
    """The inclusive time range from the first event to the last."""

    first: datetime
    last: datetime

    @classmethod
    def of(cls, events: DataFrame, time_col: str) -> Period:
        """Compute the events' time range. Both bounds default to ``INITIAL_WATERMARK``."""
        first, last = events.agg(F.min(time_col), F.max(time_col)).first()
        return cls(first or INITIAL_WATERMARK, last or INITIAL_WATERMARK)

    @classmethod
    def profiled(cls, profile: KeyProfile) -> Period:
        """Build the period from a key profile that recorded the min and max event time."""
        return cls(*[bound or INITIAL_WATERMARK for bound in profile.extent])


@dataclass(frozen=True)
class SlotGrid:
    """Fixed-width time slots for keys with long histories. All other keys use slot 0.

    Keys are tracked by their hash ``buckets``. The bucket count is fixed, which bounds the size of
    the list regardless of the number of keys.
    """

    buckets: list[int]
    start: int
    width: int
    slots: int

    @classmethod
    def of(cls, versions: DataFrame, key: str) -> SlotGrid | None:
        """Build a grid spanning the changes in long histories, or return None if there are none.

        A version is replicated to every slot it overlaps. Slots are at least as wide as the mean
        version duration, which limits replication to a few copies even if all versions overlap.
        Durations are estimated from a sample; the choice of grid never affects the join result.
        """
        conf = versions.sparkSession.conf
        threshold = int(conf.get(LONG_HISTORY_SETTING, str(_LONG_HISTORY_VERSIONS)))
        fraction = min(1.0, _SAMPLES_PER_LONG_HISTORY / threshold)
        is_closed = col("effective_to") < moment(OPEN_END)
        duration = when(
            is_closed, seconds_between("effective_from", "effective_to")
        ).otherwise(0.0)
        long_histories = (
            versions.sample(fraction, seed=0)
            .groupBy(xxhash64(key).alias("fingerprint"))
            .agg(
                count("*").alias("versions"),
                count_if(~is_closed).alias("open"),
                F.sum(duration).alias("closed_seconds"),
                to_ordinal_seconds(F.min("effective_from")).alias("first"),
                to_ordinal_seconds(F.max("effective_from")).alias("last"),
            )
            .filter(col("versions") > threshold * fraction)
        )
        buckets, start, last, n_versions, n_open, closed_seconds = long_histories.agg(
            collect_set(pmod("fingerprint", lit(_KEY_BUCKETS))),
            F.min("first"),
            F.max("last"),
            *map(F.sum, ("versions", "open", "closed_seconds")),
        ).first()
        if not buckets:
            return None
        span = last - start
        width = (
            int(max((closed_seconds + n_open * span) / n_versions, span / _MAX_SLOTS))
            + 1
        )
        return cls(buckets, start, width, span // width + 1)

    def slot(self, key: str, time_col: str) -> Column:
        """Return a row's slot index, clamping out-of-range times to the first or last slot."""
        index = floor((to_ordinal_seconds(time_col) - self.start) / self.width)
        clamped = least(greatest(index, lit(0)), lit(self.slots))
        buckets_sql = ", ".join(map(str, self.buckets))
        has_long_history = expr(
            f"pmod(xxhash64(`{key}`), {_KEY_BUCKETS}) IN ({buckets_sql})"
        )
        return when(has_long_history, clamped).otherwise(0)

    def each_slot(self, key: str) -> Column:
        """Explode a version into one row per slot it overlaps."""
        first, last = (
            self.slot(key, bound) for bound in ("effective_from", "effective_to")
        )
        return explode(sequence(first, last))


@dataclass(frozen=True)
class Lookup:
    """A versioned lookup table prepared for ``as_of_join``.

    ``versions`` contains the join key (named as in the events), ``effective_from``,
    ``effective_to`` and the columns to add.
    """

    versions: DataFrame
    key: str
    grid: SlotGrid | None
    is_broadcast: bool
    hot: Column | None = None

    @classmethod
    def of(cls, versions: DataFrame, key: str) -> Lookup:
        """Build a lookup from the valid versions, running a sampling job to find long histories."""
        valid_versions = versions.filter(has_valid_bounds() & isnotnull(key))
        return cls(
            valid_versions,
            key,
            SlotGrid.of(valid_versions, key),
            will_be_broadcast(valid_versions),
        )

    @classmethod
    def unprobed(cls, versions: DataFrame, key: str) -> Lookup:
        """Build a lookup without a slot grid, skipping the sampling job."""
        valid_versions = versions.filter(has_valid_bounds() & isnotnull(key))
        return cls(valid_versions, key, None, will_be_broadcast(valid_versions))

    def during(self, period: Period) -> Lookup:
        """Filter to versions that overlap the period and cap ``effective_to`` at its end."""
        first, last = map(moment, period)
        overlaps = (col("effective_to") >= first) & (col("effective_from") <= last)
        overlapping = self.versions.filter(overlaps)
        return self.with_versions(
            overlapping.withColumn("effective_to", least("effective_to", last))
        )

    def with_versions(self, versions: DataFrame) -> Lookup:
        """Return a copy of this lookup that uses a filtered or enriched set of its versions."""
        return replace(self, versions=versions)

    def spread_over(self, events: KeySizes) -> Lookup:
        """Return a lookup that salts the events' hot keys. Broadcast lookups are unchanged."""
        if self.is_broadcast:
            return self
        return replace(self, hot=get_key_profile(events, self.key).hottest(self.key))


def as_of_join(
    events: DataFrame, time_col: str, *lookups: Lookup, how: str = "left"
) -> DataFrame:
    """Join each event to the version of each lookup that was valid at ``time_col``.

    Lookups are applied in order, so one may join on a key added by an earlier one. Overlapping
    versions produce one row each.

    Every lookup is an equi-join on the key, so Spark broadcasts a small history. For keys with long
    histories, a time slot is added to the join key so that events are only compared with versions
    in the same slot.
    """
    for lookup in lookups:
        slot = lookup.grid and lookup.grid.slot(lookup.key, time_col)
        events = _join_versions(events, time_col, time_col, slot, lookup, how).drop(
            "_from", "_to"
        )
    return events


def overlap_join(periods: DataFrame, lookup: Lookup, how: str = "inner") -> DataFrame:
    """Join versions on key and overlapping validity, returning the intersection of each pair.

    Long histories are joined per time slot. To avoid duplicates, a pair is kept only in the slot
    where its overlap starts. For a left join, each key's lookup versions must cover all time.
    """
    grid, key = lookup.grid, lookup.key
    if grid:
        periods = periods.withColumn("_own_slot", grid.each_slot(key))
    bounds = {
        "effective_from": greatest("effective_from", "_from"),
        "effective_to": least("effective_to", "_to"),
    }
    joined = _join_versions(
        periods, *bounds, col("_own_slot"), lookup, how
    ).withColumns(bounds)
    if grid:
        joined = joined.filter(grid.slot(key, "effective_from") == col("_own_slot"))
    return joined.drop("_from", "_to", "_own_slot")


def _join_versions(
    df: DataFrame,
    start_col: str,
    end_col: str,
    slot: Column | None,
    lookup: Lookup,
    how: str,
) -> DataFrame:
    """Join versions overlapping ``[start_col, end_col]``, with bounds ``_from`` and ``_to``."""
    versions, key = lookup.versions, lookup.key
    condition = col(key) == col("_key")
    condition &= (col("_from") <= col(end_col)) & (col(start_col) <= col("_to"))
    if lookup.grid:
        versions = versions.withColumn("_slot", lookup.grid.each_slot(key))
        condition &= slot == col("_slot")
    if lookup.hot is not None:
        # Include the source partition ID in the salt so that identical rows are also spread out.
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = when(lookup.hot, num_salts).otherwise(1)
        df = df.withColumn(
            "_lot", pmod(xxhash64(start_col, spark_partition_id()), num_salts)
        )
        versions = versions.withColumn(
            "_tile", explode(sequence(lit(0), num_salts - 1))
        )
        condition &= col("_lot") == col("_tile")
    renames = {key: "_key", "effective_from": "_from", "effective_to": "_to"}
    joined = df.join(versions.withColumnsRenamed(renames), condition, how)
    return joined.drop("_key", "_slot", "_lot", "_tile")
