from __future__ import annotations

import gzip
import hashlib
import io
import json
import zipfile
from base64 import b32encode

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tellerhouse.llm import jobs, jobs_sql
from tellerhouse.llm.archives import (
    build_record_catalog,
    list_packages,
    locate_records,
    read_records,
    write_packages,
)
from tellerhouse.llm.warc import digest, format_record, parse_record
from tellerhouse.llm.zip_directory import content, members
from tests.llm.support import make_pages, sample_folder, query_sample_data
from tests.support.banks import assert_same_rows, collect_rows


def size_and_digest(html: str) -> tuple[int, str]:
    return len(html.encode()), b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    files = {"empty": b"", "été/a": b"stored" * 400_000, "b": b"packed" * 50}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, data in files.items():
            package.writestr(name, data, zipfile.ZIP_DEFLATED if name == "b" else None)
        package.comment = b"PK\x05\x06 a comment that looks like the end record"
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    reader = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(content(reader, member)) for member in members(reader)
    } == files
    for truncated in (b"", buffer.getvalue()[:-60]):
        with pytest.raises(ValueError):
            list(members(pa.BufferReader(truncated)))


def test_rejects_corrupt_records():
    record = format_record(
        {"WARC-Payload-Digest": digest(b"a\r\n\r\nb")}, b"a\r\n\r\nb", None
    )
    assert parse_record(record).payload == b"a\r\n\r\nb"
    # The record is corrupted on purpose.
    for corrupt_record in (record[1:], record[:-6], record.replace(b"\nb", b"\nc")):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_archive_job_matches_sql_on_sample_data(spark):
    catalog = jobs.archive_pages(spark, sample_folder()).drop("payload_digest")
    assert_same_rows(catalog, query_sample_data(jobs_sql.RECORD_TYPES_SQL))


def test_edge_case_pages_round_trip(cramped, tmp_path):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "<p>long</p>" * 500_000
    rows = [
        (1, None, None),
        (2, "http://a/\r\nX: é y", ""),
        (3, "u", nested_warc),
        (3, "u", nested_warc),
    ]
    rows += [
        (None, "", nested_warc),
        (4, "u", long_html),
        *[(n, "u", "same") for n in range(300, 4, -1)],
    ]
    folder = tmp_path / "with space"
    packages = write_packages(make_pages(cramped, rows), str(folder))
    records = read_records(locate_records(packages))
    expected = [
        (1, *size_and_digest(""), "response", None),
        (2, *size_and_digest(""), "revisit", 1),
        *[(3, *size_and_digest(nested_warc), "response", None)] * 2,
        (None, *size_and_digest(nested_warc), "revisit", 3),
        (4, *size_and_digest(long_html), "response", None),
        (5, *size_and_digest("same"), "response", None),
        *[(n, *size_and_digest("same"), "revisit", 5) for n in range(6, 301)],
    ]
    assert_same_rows(build_record_catalog(records), expected)
    payloads = {
        payload.decode() for (payload,) in collect_rows(records.select("payload"))
    }
    assert payloads == {"", nested_warc, long_html, "same"}
    assert all(zipfile.ZipFile(path).testzip() is None for path in folder.iterdir())
    assert locate_records(list_packages(cramped, str(folder))).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_packages(make_pages(cramped, rows), str(folder))


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    packages = write_packages(
        make_pages(spark, rows), str(tmp_path / "some"), min_revisit_bytes=3
    )
    mime_counts = collect_rows(locate_records(packages).groupBy("mime").count())
    assert sorted(mime_counts) == [("text/html", 3), ("warc/revisit", 1)]
    no_packages = write_packages(make_pages(spark, []), str(tmp_path / "none"))
    assert build_record_catalog(read_records(locate_records(no_packages))).isEmpty()


def test_parses_only_selected_byte_ranges_of_external_package(spark, tmp_path):
    record = format_record({}, b"wanted", None)
    # The second archive is deliberately not a WARC file.
    archives = {"a.warc": b"..." + record, "b.warc": b"..." + b"x" * len(record)}
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        index = [b'!meta 0 {"format": "cdxj"}\n']
        for name, data in archives.items():
            package.writestr(f"archive/{name}", data)
            entry = {
                "url": name,
                "filename": name,
                "offset": "3",
                "length": str(len(record)),
            }
            index.append(f"key 20240101000000 {json.dumps(entry)}\n".encode())
        compressed_index = b"".join(map(gzip.compress, index))
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)
    locations = locate_records(list_packages(spark, str(tmp_path)))
    selected = read_records(locations.filter("url = 'a.warc'"))
    assert collect_rows(selected.select("payload")) == [(b"wanted",)]
    with pytest.raises(PythonException, match="foreign.wacz at byte"):
        read_records(locations).collect()
