"""Cluster file system helpers for file listings, small tables and intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The folder name that Spark reads as a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FILES_IN_MEMORY = 100_000

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the format Spark uses for file names."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's relative ``file_path`` and ``size``, including hidden files.

    Large listings are spilled to the shared folder in chunks.
    """
    file_system, root = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(root):
        raise FileNotFoundError(folder)

    def walk(hadoop_path, prefix: str) -> Iterator[tuple[str, int]]:
        for status in file_system.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                yield from walk(path, f"{prefix}{path.getName()}/")
            else:
                yield prefix + path.getName(), status.getLen()

    def to_dataframe(files: Sequence[tuple]) -> DataFrame:
        chunk = create_small_dataframe(
            spark, files, StructType.fromDDL("file_path string, size long")
        )
        return materialize(chunk, "files") if len(files) == _FILES_IN_MEMORY else chunk

    chunks = [
        to_dataframe(files) for files in batched(walk(root, ""), _FILES_IN_MEMORY)
    ]
    return reduce(DataFrame.union, chunks) if chunks else to_dataframe([])


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files from ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def write_partitioned(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite a job-owned table, partitioned by ``partition_col``, and write a success marker."""
    (
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy=partition_col)
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, values: Iterable
) -> None:
    """Overwrite partitions of a job-owned table, emptying any in ``values`` that get no rows."""
    observation = Observation()
    partition_name = coalesce(col(partition_col).cast("string"), lit(NULL_PARTITION))
    writer = rows.observe(observation, collect_set(partition_name).alias("names")).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )
    target_partitions = {
        NULL_PARTITION if value is None else str(value) for value in values
    }
    empty_df = create_small_dataframe(
        rows.sparkSession, [], rows.drop(partition_col).schema
    )
    for partition in target_partitions.difference(observation.get["names"]):
        empty_df.write.parquet(f"{path}/{partition_col}={partition}", mode="overwrite")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
        return spark.range(0).select(nulls).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tellerhouse-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{get_shared_folder(spark)}/tellerhouse/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, computing it only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    rows.write.parquet(path)
    temp_paths = _intermediates.get()
    if temp_paths is not None:
        temp_paths.append(path)
    return read_folders(spark, [path], rows.schema)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this context."""
    temp_paths: list[str] = []
    token = _intermediates.set(temp_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in temp_paths:
            _delete_folder(spark, path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_temp_path`` and delete it on exit."""
    path = new_temp_path(spark, label)
    try:
        yield path
    finally:
        _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, temp_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    file_system.delete(hadoop_path, True)
