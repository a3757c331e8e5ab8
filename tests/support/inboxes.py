"""Helpers for rebuilding inbox files from the line and workbook landing tables."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

from tellerhouse.model import LINES, WORKBOOKS


def inbox_files(tables: dict[str, list[tuple]]) -> dict[str, bytes]:
    files = {path: content for path, _, content in tables[WORKBOOKS]}
    for path, lines in groupby(sorted(tables[LINES]), key=lambda line: line[0]):
        files[path] = "".join(f"{text}\r\n" for _, _, text in lines).encode()
    return files


def write_files(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
