"""Hot key detection and skew-aware joins and aggregations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tellerhouse.functions.columns import all_of

# Overrides the number of rows above which a key counts as hot.
HOT_KEY_ROWS_SETTING = "spark.tellerhouse.hotKeyRows"
# Overrides the target number of rows per task for aggregations and sorts.
ROWS_PER_TASK_SETTING = "spark.tellerhouse.rowsPerTask"

_ROWS_PER_TASK = 1_000_000
_MIN_HOT_ROWS = 5_000
_SAMPLES_PER_HOT_KEY = 50
_MAX_LISTED_KEYS = 10_000
_MEMBERS_PER_TILE = 32


@dataclass(frozen=True)
class KeyProfile:
    """Single-pass statistics: the hot values of several keys, and one column's min and max.

    A value is hot if it alone would exceed an average shuffle partition. Per-key row counts are
    estimated from a sample. They only select between two exact processing strategies, so a bad
    estimate affects performance but never results. The min and max (``extent``) and the ``total``
    row count are exact.
    """

    fingerprints: Mapping[tuple[str, ...], list[int]]
    extent: tuple
    total: int

    @classmethod
    def of(
        cls, rows: DataFrame, *keys: Sequence[str], extent_of: str | None = None
    ) -> KeyProfile:
        conf = rows.sparkSession.conf
        configured_threshold = int(conf.get(HOT_KEY_ROWS_SETTING, "0"))
        min_hot_rows = configured_threshold or _MIN_HOT_ROWS
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
        # Kind 0 counts every row; sampled rows also count towards one additional kind per key.
        sampled_entries = array(lit(0), *[xxhash64(*key) for key in keys])
        entries = when(rand(seed=0) < fraction, sampled_entries).otherwise(
            array(lit(0))
        )
        top_groups = (
            rows.select(extent_of or lit(0), entries)
            .toDF("value", "entries")
            .select("value", posexplode("entries").alias("kind", "fingerprint"))
            .groupBy("kind", "fingerprint")
            .agg(count("*").alias("rows"), F.min("value"), F.max("value"))
            .filter((col("kind") == 0) | (col("rows") > min_hot_rows * fraction))
            .orderBy(desc("rows"), "kind")
            .take(_MAX_LISTED_KEYS + 2)
        )
        _, _, total, *extent = top_groups[0] if top_groups else (0, 0, 0, None, None)
        threshold = configured_threshold or total / int(
            conf.get("spark.sql.shuffle.partitions")
        )
        hot_fingerprints = defaultdict(list)
        for kind, fingerprint, sample_count, *_ in top_groups[1:]:
            if sample_count / fraction > threshold:
                hot_fingerprints[kind].append(fingerprint)
        fingerprints = {
            tuple(key): hot_fingerprints[kind] for kind, key in enumerate(keys, 1)
        }
        return cls(fingerprints, tuple(extent), total)

    def hottest(self, *keys: str) -> Column | None:
        """Return a condition matching the key's recorded hot values, or None if there are none."""
        hot_fingerprints = self.fingerprints.get(keys)
        return xxhash64(*keys).isin(hot_fingerprints) if hot_fingerprints else None


KeySizes = DataFrame | KeyProfile


def get_key_profile(key_sizes: KeySizes, *keys: str) -> KeyProfile:
    return (
        key_sizes
        if isinstance(key_sizes, KeyProfile)
        else KeyProfile.of(key_sizes, keys)
    )


def hot_key_condition(key_sizes: KeySizes, *keys: str) -> Column | None:
    """Return a condition matching rows with a hot key, or None if no key is hot.

    If there are too many hot keys to list, the condition matches all rows.
    """
    profile = get_key_profile(key_sizes, *keys)
    if sum(map(len, profile.fingerprints.values())) > _MAX_LISTED_KEYS:
        return lit(True)
    return profile.hottest(*keys)


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to keep per-task memory bounded for ``row_count`` rows."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(row_count / rows_per_task),
    )


def partitioned_group_by(
    rows: DataFrame,
    keys: Sequence[str],
    *extra_keys: str,
    profile: KeyProfile | None = None,
) -> GroupedData:
    """Group by ``keys`` and ``extra_keys`` when there are nearly as many groups as rows.

    A plain ``groupBy`` would hold all groups of a file split, and then of a shuffle partition, in
    one hash table. This repartitions first to bound the rows per task. Hot keys are salted across
    partitions and yield partial groups, so the caller must aggregate the results again.
    """
    profile = profile or KeyProfile.of(rows, keys)
    is_hot = hot_key_condition(profile, *keys)
    if is_hot is not None:
        rows = rows.withColumn("_part", when(is_hot, spark_partition_id()))
        keys = [*keys, "_part"]
    num_partitions = get_task_count(rows.sparkSession, profile.total)
    return rows.repartition(num_partitions, *keys).groupBy(*keys, *extra_keys)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to ``rows``, using null-safe equality to match ``groupBy``.

    Adaptive query execution splits a skewed partition only if both sides of a join come directly
    from a shuffle. An aggregate is already partitioned by its keys, so a plain join would reuse
    that and leave the hot key in one task; the null-safe comparison forces a shuffle of the summary.
    """
    join_keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_summary_{key}" for key in join_keys}
    condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return rows.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def tile_for_pair_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], member_col: str
) -> list[DataFrame]:
    """Salt both sides of a pair-generating join with ``tile``, to be used as an extra join key.

    The skew is in the join's output, which adaptive query execution cannot predict. The
    ``member_col`` values of a large group in ``rows`` are hashed into tiles, and the matching rows
    of ``other`` are replicated to every tile, spreading the pairs across tasks. Small groups have
    one tile and are not replicated.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tiles = least(
        F.ceil(count_distinct(member_col) / _MEMBERS_PER_TILE), lit(num_partitions)
    )
    tile_counts = rows.groupBy(*keys).agg(num_tiles.alias("tile"))
    hashed_tile = pmod(xxhash64(member_col), "tile")
    all_tiles = explode(sequence(lit(0), col("tile") - 1))
    return [
        join_summary(df, tile_counts, keys)
        .withColumn("tile", tile)
        .repartition(num_partitions, *keys, "tile")
        for df, tile in ((rows, hashed_tile), (other, all_tiles))
    ]


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other``. Null keys never match."""
    return join_summary(rows, _distinct_keys(other, key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``other``."""
    return join_summary(rows, _distinct_keys(other, key), key, "left_anti")


def _distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return distinct non-null keys, as Spark never splits the right side of a semi or anti join."""
    return rows.select(key).filter(isnotnull(key)).distinct()
