"""Skew-tolerant window functions that avoid processing a hot key in a single task.

Regular keys use a single window. Rows of hot keys are range-partitioned into consecutive ranges,
and each range is prefixed with a few carry-over rows that represent all earlier ranges. The same
window then runs per range and produces the same result.

In all functions, null keys form one group. Column names in ``order_by`` sort ascending with nulls
last, and sort expressions are used as given. ``key_sizes_from`` is used to detect hot keys: either
a cheaper DataFrame with the same keys, such as the input to a lookup, or a precomputed key profile.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tellerhouse.functions.temporal import to_ordinal_seconds
from tellerhouse.operators.skew import KeySizes, join_summary, hot_key_condition
from tellerhouse.storage import materialize

Order = Sequence[str | Column]

SLICE = "_slice"

_LOOKBACKS_PER_SLICE = 8
_IN_OWN_SLICE = "_in_own_slice"
_RANGE_ID = "_piece"
_IS_ORIGINAL = "_own"


def lag_column_name(column: str, offset: int = 1) -> str:
    """Return the name of the column that ``with_lag_columns`` adds for the given offset."""
    return f"prev_{column}" if offset == 1 else f"prev{offset}_{column}"


def running_column_name(column: str) -> str:
    """Return the name of the column that ``with_running_aggregates`` adds for ``column``."""
    return f"{column}_so_far"


def window_by(*keys: str) -> WindowSpec:
    """Build a window equivalent to ``Window.partitionBy`` that is faster to sort.

    Spark's sort compares an eight-byte prefix of the first key, and compares full rows only on a
    tie. Card numbers and IDs share common prefixes, so a hash of the keys is placed first.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def add_time_slices(df: DataFrame, time_col: str, lookback: timedelta) -> DataFrame:
    """Assign rows to time slices, copying in rows up to ``lookback`` before each slice starts.

    Rows with a null timestamp are dropped. A window that looks back no further can add ``SLICE`` to
    its partition key. This spreads hot keys at almost no cost, so only bursts within a single slice
    still need range partitioning.
    """
    lookback_seconds = ceil(lookback.total_seconds())
    width = max(lookback_seconds, 1) * _LOOKBACKS_PER_SLICE
    own_slice, last_slice = (
        floor((col("_second") + offset) / width) for offset in (0, lookback_seconds)
    )
    return (
        df.filter(isnotnull(time_col))
        .withColumn("_second", to_ordinal_seconds(time_col))
        .withColumn(SLICE, explode(sequence(own_slice, last_slice)))
        .withColumn(_IN_OWN_SLICE, col(SLICE) == own_slice)
        .drop("_second")
    )


def drop_slice_overlap(df: DataFrame) -> DataFrame:
    """Drop the duplicated rows and helper columns added by ``add_time_slices``."""
    return df.filter(_IN_OWN_SLICE).drop(SLICE, _IN_OWN_SLICE)


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    depth: int = 1,
    key_sizes_from: KeySizes | None = None,
) -> DataFrame:
    """Add lagged values of ``columns`` within each key, for offsets 1 through ``depth``."""
    sort_cols = _to_sort_columns(order_by)
    offsets = range(1, depth + 1)

    def build_carryover(ranges: DataFrame) -> DataFrame:
        """Copy each range's last rows into the later ranges whose lags depend on them."""
        range_window = Window.partitionBy(*keys, _RANGE_ID).orderBy(sort_cols)
        key_window = Window.partitionBy(*keys).orderBy(_RANGE_ID, *sort_cols)
        next_range_ids = array_distinct(
            array(*[lead(_RANGE_ID, n).over(key_window) for n in offsets])
        )
        return (
            ranges.withColumn("_followed", lead(_RANGE_ID, depth).over(range_window))
            .filter(isnull("_followed"))
            .withColumn("_followers", next_range_ids)
            .withColumn("_follower", explode("_followers"))
            .filter(col("_follower") > col(_RANGE_ID))
            .select(*df.columns, col("_follower").alias(_RANGE_ID))
        )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            lag_column_name(name, n): lag(name, n).over(window)
            for n in offsets
            for name in columns
        }

    return _scan(df, keys, sort_cols, key_sizes_from, build_carryover, build_columns)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, Callable[[str], Column]],
    key_sizes_from: KeySizes | None = None,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, excluding the current row.

    Each aggregate must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate(name).over(frame) for name, aggregate in aggregates.items()
        }

    def build_carryover(ranges: DataFrame) -> DataFrame:
        """Build one row per key and range that aggregates all earlier ranges."""
        totals = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
        preceding_totals = aggregate_preceding(
            Window.partitionBy(*keys).orderBy(_RANGE_ID)
        )
        return (
            ranges.groupBy(*keys, _RANGE_ID).agg(*totals).withColumns(preceding_totals)
        )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            running_column_name(name): value
            for name, value in aggregate_preceding(window).items()
        }

    return _scan(
        df,
        keys,
        _to_sort_columns(order_by),
        key_sizes_from,
        build_carryover,
        build_columns,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each key."""
    counted = with_running_aggregates(
        df.withColumn(output_col, lit(1)), keys, order_by, {output_col: F.sum}
    )
    return counted.withColumn(
        output_col, zeroifnull(running_column_name(output_col)) + 1
    ).drop(running_column_name(output_col))


def number_by_position(
    df: DataFrame, key: str, block_col: str, position_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key of a materialized DataFrame, without sorting it.

    Rows are ordered by ``block_col``. ``position_col`` must be consecutive within each block.
    """
    running_count = F.sum("rows").over(Window.partitionBy(key).orderBy(block_col))
    offsets = (
        df.groupBy(key, block_col)
        .agg(count("*").alias("rows"), F.max(position_col).alias("last"))
        .select(key, block_col, (running_count - col("last")).alias(output_col))
    )
    return join_summary(df, offsets, [key, block_col]).withColumn(
        output_col, col(position_col) + col(output_col)
    )


def _to_sort_columns(order_by: Order) -> list[Column]:
    return [
        asc_nulls_last(item) if isinstance(item, str) else item for item in order_by
    ]


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: list[Column],
    key_sizes_from: KeySizes | None,
    build_carryover: Callable[[DataFrame], DataFrame],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    is_hot = hot_key_condition(df if key_sizes_from is None else key_sizes_from, *keys)
    if is_hot is None:
        # Repartition by the keys alone so a downstream groupBy on them avoids another shuffle.
        return df.repartition(*keys).withColumns(
            build_columns(window_by(*keys).orderBy(sort_cols))
        )
    hot_ranges = _range_partition(df.filter(is_hot), keys, sort_cols)
    regular_rows = df.filter(~is_hot).withColumn(_RANGE_ID, lit(0))
    original_rows = regular_rows.unionByName(hot_ranges).withColumn(
        _IS_ORIGINAL, lit(True)
    )
    carryover_rows = build_carryover(hot_ranges).withColumn(_IS_ORIGINAL, lit(False))
    return (
        original_rows.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            build_columns(window_by(*keys, _RANGE_ID).orderBy(_IS_ORIGINAL, *sort_cols))
        )
        .filter(_IS_ORIGINAL)
        .drop(_RANGE_ID, _IS_ORIGINAL)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], sort_cols: list[Column]
) -> DataFrame:
    """Split the ordered rows into consecutive, evenly sized ranges and add a range ID.

    The source partition ID breaks ties, so large runs of identical rows are split too. The result
    is materialized because Spark would choose different range boundaries on recomputation.
    """
    tagged = df.withColumn(_RANGE_ID, spark_partition_id())
    partitioned = tagged.repartitionByRange(*keys, *sort_cols, _RANGE_ID)
    return materialize(
        partitioned.withColumn(_RANGE_ID, spark_partition_id()), "pieces"
    )
