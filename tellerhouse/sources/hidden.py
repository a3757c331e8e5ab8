"""Readers for hidden files, which Spark skips because a name starts with ``_`` or ``.``.

Tasks open them through ``pyarrow.fs``, one file at a time.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_LINES_PER_BATCH = 10_000

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_hidden() -> Column:
    return col("file_path").rlike(r"(\A|/)[._]")


def read_lines(files: DataFrame, root_uri: str) -> DataFrame:
    """Read text files under ``root_uri`` as ``file_path``, ``line_no`` and ``raw_line``."""

    def read_line_batches(file_system: FileSystem, path: str) -> Iterator[list]:
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", "replace"
        ) as file:
            numbered = enumerate((line.removesuffix("\n") for line in file), start=1)
            yield from (
                list(zip(*batch)) for batch in batched(numbered, _LINES_PER_BATCH)
            )

    return _read(
        files, root_uri, read_line_batches, {"line_no": "long", "raw_line": "string"}
    )


def read_bytes(files: DataFrame, root_uri: str) -> DataFrame:
    """Read files under ``root_uri`` as ``file_path`` and ``file_bytes``."""

    def read_whole_file(file_system: FileSystem, path: str) -> Iterator[list]:
        with file_system.open_input_file(path) as file:
            yield [[file.read()]]

    return _read(files, root_uri, read_whole_file, {"file_bytes": "binary"})


def _read(
    files: DataFrame, root_uri: str, read_file: Callable, types: dict[str, str]
) -> DataFrame:
    types = {"file_path": "string", **types}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(root_uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            for columns in read_file(file_system, f"{folder}/{path}"):
                yield pa.record_batch([[path] * len(columns[0]), *columns], list(types))

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select("file_path").repartition(num_partitions, "file_path")
    return repartitioned.mapInArrow(
        read_partition, ", ".join(map(" ".join, types.items()))
    )
