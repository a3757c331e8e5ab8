"""Helpers for materialising intermediate tables, skew-safe joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tellerhouse.llm.arrays import MEGABYTE, release_memory
from tellerhouse.storage import new_temp_path, read_folders, temporary_folder

# Overrides the broadcast threshold, which applies to a materialised table's measured size.
BROADCAST_BYTES_SETTING = "spark.tellerhouse.broadcastBytes"
# Overrides how many bytes of text a task reads per batch.
BLOCK_BYTES_SETTING = "spark.tellerhouse.blockBytes"

_BROADCAST_BYTES = 32 * MEGABYTE
_BLOCK_BYTES = 4 * MEGABYTE
_BYTES_PER_FIELD = 16

# A row can be several megabytes, and by default Parquet checks buffer sizes only every 100 rows.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

Batches = Iterator[pa.RecordBatch]


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def get_block_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path and read it back, cleaning up its shuffle files."""
    spark = df.sparkSession
    conf_overrides = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(get_block_bytes(df)),
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return read_folders(spark, [path], df.schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in shared storage, so it is computed once and survives executor loss."""
    return materialize_at(df, new_temp_path(df.sparkSession, label))


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise a DataFrame like ``store``, but delete the table when the context exits."""
    with temporary_folder(df.sparkSession, label) as path:
        yield materialize_at(df, path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a flat, materialised table's uncompressed size is small enough to broadcast."""
    var_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    size = F.sum(
        sum((zeroifnull(octet_length(name)) for name in var_width_cols), fixed_bytes)
    )
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    return (df.agg(size).first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if is_broadcastable(df) else df


def salt_column(df: DataFrame, salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join a possibly skewed DataFrame to a materialised lookup table with unique keys.

    A lookup table too large to broadcast uses a salted join, with its rows replicated only for
    the salt values that occur.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")
    salted_df = df.withColumn("_salt", salt_column(df, salt_by))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
