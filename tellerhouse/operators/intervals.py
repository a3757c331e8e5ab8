"""Operations on per-key validity intervals, which may overlap or have gaps in a corrupt history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.temporal import SECOND, moment, shift_timestamp
from tellerhouse.model import OPEN_END
from tellerhouse.operators.asof import Lookup, has_valid_bounds, overlap_join
from tellerhouse.operators.ordered import (
    lag_column_name,
    running_column_name,
    with_running_aggregates,
    with_lag_columns,
)
from tellerhouse.storage import materialize

_TICK = timedelta.resolution


def derive_effective_to(
    versions: DataFrame, key: str, key_sizes_from: DataFrame | None = None
) -> DataFrame:
    """End each version a second before the key's next ``effective_from``; leave the last open."""
    start_col = "effective_from"
    with_next_start = with_lag_columns(
        versions, [key], [desc(start_col)], [start_col], 1, key_sizes_from
    )
    end = coalesce(
        shift_timestamp(lag_column_name(start_col), -SECOND), moment(OPEN_END)
    )
    return with_next_start.withColumn("effective_to", end).drop(
        lag_column_name(start_col)
    )


def get_distinct_periods(history: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return non-overlapping validity periods for each key and non-null attribute value.

    An as-of join against the result matches each value once, even if several versions contain it.
    """
    versions = history.filter(all_not_null(key, attribute) & has_valid_bounds()).select(
        key, attribute, "effective_from", "effective_to"
    )
    aggregates = {"effective_to": F.max}
    with_max_end = with_running_aggregates(
        versions, [key, attribute], ["effective_from"], aggregates
    )
    start = greatest(
        "effective_from", shift_timestamp(running_column_name("effective_to"), _TICK)
    )
    return (
        with_max_end.withColumn("effective_from", start)
        .filter(has_valid_bounds())
        .select(versions.columns)
    )


def build_coverage_timeline(
    history: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Split each key's full timeline into periods with a constant count of valid ``versions``.

    Attributes come from the valid version that ends last, and are null where none is valid.
    An as-of join against the result matches exactly one row for every key in the history.
    """
    is_valid = has_valid_bounds()
    start = col("effective_from")
    timeline_end = shift_timestamp(moment(datetime.max), _TICK)

    def make_boundary(timestamp, delta, version=None):
        return struct(
            timestamp.alias("at"),
            lit(delta).alias("step"),
            lit(version).alias("version"),
        )

    sentinel = make_boundary(timeline_end, 0)
    bounds = array(
        make_boundary(start, 1, struct("effective_to", *attributes)),
        make_boundary(shift_timestamp("effective_to", _TICK), -1),
        sentinel,
    )
    boundaries = history.filter(all_not_null(key)).select(
        key, inline(when(is_valid, bounds).otherwise(array(sentinel)))
    )
    cumulative = with_running_aggregates(
        boundaries, [key], ["at"], {"at": F.max, "step": F.sum, "version": F.max}
    )
    version_count = zeroifnull(running_column_name("step"))
    return cumulative.select(
        key,
        version_count.alias("versions"),
        *[
            when(version_count > 0, col(running_column_name("version"))[name]).alias(
                name
            )
            for name in attributes
        ],
        coalesce(running_column_name("at"), moment(datetime.min)).alias(
            "effective_from"
        ),
        shift_timestamp("at", -_TICK).alias("effective_to"),
    ).filter(has_valid_bounds())


def composed(first: Lookup, *others: Lookup, how: str = "left") -> Lookup:
    """Combine lookups into one that is equivalent to as-of joining each of them in order.

    For a left join, gaps in a key's history are filled with versions whose attributes are null.
    """
    periods = first.versions
    for lookup in others:
        if how == "left":
            gaps = (
                build_coverage_timeline(lookup.versions, lookup.key)
                .filter("versions = 0")
                .drop("versions")
            )
            filled = lookup.versions.unionByName(gaps, allowMissingColumns=True)
            lookup = lookup.with_versions(filled)
        periods = overlap_join(periods, lookup, how)
    return Lookup.of(materialize(periods, "periods"), first.key)


def with_island_id(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a per-key ``island`` ID that increments after each gap longer than ``max_gap``.

    Events in the same time bucket of width ``max_gap`` always share an island. Pre-aggregating them
    into one interval keeps this window small even for hot keys. Keys are distributed over
    ``num_partitions`` partitions; by default Spark chooses the number.
    """
    partitioned = (
        intervals.repartition(num_partitions, key)
        if num_partitions
        else intervals.repartition(key)
    )
    # As in window_by, but with the hash as a column, so that both windows share one sort.
    hashed = partitioned.withColumn("_hash", xxhash64(key))
    window = Window.partitionBy("_hash", key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_island = col(start_col) > shift_timestamp(prev_max_end, max_gap)
    return hashed.withColumn("island", count_if(is_new_island).over(window)).drop(
        "_hash"
    )
