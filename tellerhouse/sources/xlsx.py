"""Read the first sheet of many XLSX workbooks in parallel.

Tasks only extract cell text. Cleaning, casting and validation are done with Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

# Sentinel row number for a file that cannot be read as a workbook.
UNREADABLE_ROW = 0

_ROWS_PER_BATCH = 10_000
_ESCAPE = re.compile("_x(00[0-9A-Fa-f]{2})_")
_CELL = StructType().add("text", StringType()).add("is_number", BooleanType())
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = tuple[str, bool] | None

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_first_sheets(workbooks: DataFrame, num_columns: int) -> DataFrame:
    """Return ``file_path``, ``file_dt``, ``row_no`` and the first ``num_columns`` cells per row.

    Each cell is a struct of ``text`` and ``is_number``, or null if missing. A corrupt file yields
    a single placeholder row numbered ``UNREADABLE_ROW``, never partial results.
    """
    schema = StructType([workbooks.schema["file_path"], workbooks.schema["file_dt"]])
    schema.add("row_no", IntegerType()).add("cells", ArrayType(_CELL))
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file["file_path"], file["file_dt"], row_no, cells)
            for batch in batches
            for file in batch.to_pylist()
            for row_no, cells in _read_rows_or_placeholder(
                file["file_bytes"], num_columns
            )
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    # Parsing costs far more per byte than reading, so repartition across all cores first.
    cores = workbooks.sparkSession.sparkContext.defaultParallelism
    files = workbooks.select("file_path", "file_dt", "file_bytes").repartition(
        cores, "file_path"
    )
    return files.mapInArrow(parse_partition, schema)


def _read_rows_or_placeholder(
    content: bytes, num_columns: int
) -> list[tuple[int, list[Cell]]]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return list(_iter_rows(archive, num_columns))
    except _CORRUPT_FILE_ERRORS:
        return [(UNREADABLE_ROW, [None] * num_columns)]


def _iter_rows(
    archive: zipfile.ZipFile, num_columns: int
) -> Iterator[tuple[int, list[Cell]]]:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    ns = workbook.tag.removesuffix("workbook")
    parts_by_id, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
        parts_by_id[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item, ns)
                for item in _iter_elements(archive, part, f"{ns}si")
            ]
    sheet_rel_ids = [
        sheet.get(key)
        for sheet in workbook.iter(f"{ns}sheet")
        for key in sheet.attrib
        if "}id" in key
    ]

    row_no = 0
    for row in _iter_elements(archive, parts_by_id[sheet_rel_ids[0]], f"{ns}row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column_no = [None] * num_columns, 0
        for cell in row.iter(f"{ns}c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if column_no <= num_columns:
                cells[column_no - 1] = _parse_cell(cell, shared_strings, ns)
        yield row_no, cells


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the ``tag`` elements of an XML part, clearing each after use to free memory."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    """Return the column number: 1 for ``A7``, 27 for ``AA7``, or 0 for an empty reference."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: Element, ns: str) -> str:
    """Concatenate text runs, skipping phonetic hints and decoding escapes such as ``_x0009_``."""
    runs = [
        run for child in item if child.tag != f"{ns}rPh" for run in child.iter(f"{ns}t")
    ]
    text = "".join([run.text or "" for run in runs])
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell(cell: Element, shared_strings: list[str], ns: str) -> Cell:
    cell_type = cell.get("t", "n")
    children = {child.tag.removeprefix(ns): child for child in cell}
    if "is" in children:
        return _parse_rich_text(children["is"], ns), False
    value = children["v"].text if "v" in children else None
    if not value:
        return None
    if cell_type != "n":
        return (shared_strings[int(value)] if cell_type == "s" else value), False
    return (str(int(Decimal(value))) if float(value).is_integer() else value), True
