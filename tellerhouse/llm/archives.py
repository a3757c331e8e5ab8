"""Write WACZ web archive packages (ZIP files) and read them without extraction.

A package stores its WARC files without ZIP compression, with each record gzipped individually,
alongside CDXJ indexes. ``locate_records`` builds a DataFrame of byte ranges from the ZIP
directories and indexes. Filter it as needed; ``read_records`` fetches only the remaining ranges,
splitting large packages across tasks.

Tasks access packages through ``pyarrow.fs``, so they may be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)

from tellerhouse.llm.arrays import MEGABYTE, split_batches_by_size
from tellerhouse.llm.tables import (
    Batches,
    join_lookup,
    map_batches,
    get_shuffle_partitions,
    store,
)
from tellerhouse.llm.warc import RESPONSE, digest, format_record, parse_record
from tellerhouse.llm.zip_directory import GZIP, STORED, content, inflate, members
from tellerhouse.storage import exists, qualify_path

PAGE_ID_HEADER = "WARC-Page-ID"

_BYTES_PER_READ = 2 * MEGABYTE
_MAX_READ_GAP_BYTES = 64 << 10
_LOCATIONS_PER_BATCH = 10_000
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_PACKAGE_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_LOCATION_SCHEMA = pa.schema(
    dict.fromkeys(["path", "member", "url", "timestamp", "mime"], pa.string())
    | dict.fromkeys(["offset", "length"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(["headers", "http_headers"], pa.map_(pa.string(), pa.string()))
    | {"payload": pa.binary()}
)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new folder; return each package's ``path`` and ``records``.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets the response record and
    the others get revisit records. Duplicate rows produce duplicate records. Null ids sort last,
    and a missing ``url`` is replaced with a URN. Each package is written atomically, and a retried
    task overwrites its own output.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    df = pages.select(col("page_id").cast("long"), "url", payload)
    df = df.withColumn("content_key", sha2("payload", 256))
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(when(count("*") > 1, F.min("page_id")).alias("original"))
        .dropna()
    )
    df = join_lookup(df, store(originals, "originals"), "content_key", "page_id")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(_write_package, qualify_path(spark, folder), capture_time)
    return store(map_batches(df, write_partition, _PACKAGE_SCHEMA), "packages")


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``path`` of each package under ``folder``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("path"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``path``, ``member``, ``url``, ``timestamp`` and ``mime``,
    with its byte ``offset`` and ``length`` in the package.

    The job fails if a package is corrupt, has no index, or applies ZIP compression to a WARC file.
    """

    def read_indexes(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for locations in batched(_read_index_locations(path), _LOCATIONS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(locations, _LOCATION_SCHEMA)

    return map_batches(
        packages.select("path").repartition(get_shuffle_partitions(packages)),
        read_indexes,
        _LOCATION_SCHEMA,
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Read the records at ``locations``.

    Returns ``path``, ``offset``, ``headers``, ``http_headers`` and ``payload``. Header names are
    lowercased. The job fails on a corrupt record or a digest mismatch.
    """

    def read_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, file_locations in groupby(rows, lambda row: row["path"]):
            with _open_input_file(path) as file:
                for read_group in _coalesce_read_ranges(file_locations):
                    yield pa.RecordBatch.from_pylist(
                        list(_read_range_records(file, read_group)), _RECORD_SCHEMA
                    )

    block_id = floor(col("offset") / _BYTES_PER_READ)
    ranges = locations.select("path", "offset", "length")
    ranges = ranges.repartition(get_shuffle_partitions(locations), "path", block_id)
    return map_batches(
        ranges.sortWithinPartitions("path", "offset"), read_partition, _RECORD_SCHEMA
    )


def build_record_catalog(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type``.

    A revisit record takes its size and digest from the response it references, and ``refers_to``
    holds that response's page id.
    """
    get_header = col("headers").getItem
    entry = struct(
        get_header(PAGE_ID_HEADER.lower()).try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("bytes"),
        substring_index(get_header("warc-payload-digest"), ":", -1).alias("digest"),
    )
    entries = records.select(
        entry.alias("own"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-refers-to").alias("target"),
    )
    entries = store(entries, "records")
    responses = entries.filter(col("record_type") == RESPONSE).select(
        col("record_id").alias("target"), "own.*"
    )
    revisit_targets = responses.join(
        entries.select("target").dropna().distinct(), "target"
    )
    revisit_targets = store(revisit_targets.dropDuplicates(["target"]), "revisited")
    return join_lookup(entries, revisit_targets, "target", "record_id").select(
        "own.page_id",
        coalesce("bytes", "own.bytes").alias("payload_bytes"),
        coalesce("digest", "own.digest").alias("payload_digest"),
        "record_type",
        col("page_id").alias("refers_to"),
    )


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, fs_path = FileSystem.from_uri(path)
    return file_system.open_input_file(fs_path)


def _read_index_locations(path: str) -> Iterator[dict]:
    with _open_input_file(path) as file:
        zip_members = list(members(file))
        members_by_name = {basename(member.name): member for member in zip_members}
        indexes = [
            member for member in zip_members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ValueError(f"{path} has no index")
        for index in indexes:
            chunks = content(file, index)
            for line in _lines(
                inflate(chunks, GZIP) if index.name.endswith(".gz") else chunks
            ):
                if not line.strip() or line.startswith(b"!"):
                    continue
                _, timestamp, fields = line.decode().split(" ", 2)
                entry = json.loads(fields)
                archive = members_by_name[basename(entry["filename"])]
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    archive.method != STORED
                    or not 0 <= offset <= offset + length <= archive.size
                ):
                    raise ValueError(
                        f"{archive.name} in {path} cannot be read by its index"
                    )
                location = {
                    "path": path,
                    "offset": archive.offset + offset,
                    "length": length,
                }
                yield entry | location | {
                    "member": archive.name,
                    "timestamp": timestamp,
                }


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        yield from complete_lines
    yield remainder


def _coalesce_read_ranges(locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted locations that are close enough to fetch in a single read."""
    group: list[dict] = []
    for location in locations:
        if group and (
            location["offset"] > _end(group[-1]) + _MAX_READ_GAP_BYTES
            or _end(location) > group[0]["offset"] + _BYTES_PER_READ
        ):
            yield group
            group = []
        group.append(location)
    yield group


def _end(location: dict) -> int:
    return location["offset"] + location["length"]


def _read_range_records(file: pa.NativeFile, locations: list[dict]) -> Iterator[dict]:
    start = locations[0]["offset"]
    data = file.read_at(max(map(_end, locations)) - start, start)
    for location in locations:
        raw = data[location["offset"] - start : _end(location) - start]
        try:
            record = parse_record(
                zlib.decompress(raw, GZIP) if raw[:2] == b"\x1f\x8b" else raw
            )
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{location['path']} at byte {location['offset']}: {error}"
            ) from error
        yield location | record._asdict()


def _write_package(folder: str, capture_time: datetime, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches_by_size(batches, "payload")
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, output_dir = FileSystem.from_uri(folder)
    file_system.create_dir(output_dir)
    name = f"part-{TaskContext.get().partitionId():05}.wacz"
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, buffer_size=MEGABYTE) as file:
        with zipfile.ZipFile(file, "w") as package:
            num_records = _write_package_contents(
                package, chain([first_page], pages), capture_time
            )
    file_system.move(temp_path, f"{output_dir}/{name}")
    yield pa.record_batch([[f"{folder}/{name}"], [num_records]], _PACKAGE_SCHEMA)


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterable[dict], capture_time: datetime
) -> int:
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages"}]
    resources = []

    def write_member(path: str, chunks: Iterable[bytes]) -> None:
        hasher = hashlib.sha256()
        with package.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                hasher.update(chunk)
        size = package.getinfo(path).file_size
        checksum = f"sha256:{hasher.hexdigest()}"
        resources.append(
            {"name": basename(path), "path": path, "hash": checksum, "bytes": size}
        )

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            entry, record = _serialize_page(page, warc_date)
            entry |= {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_to_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            page_entries.append({"url": entry["url"], "ts": warc_date})
            offset += len(record)
            yield record

    write_member("archive/data.warc.gz", generate_records())
    write_member("indexes/index.cdxj", sorted(index_lines))
    write_member(
        "pages/pages.jsonl", (f"{json.dumps(line)}\n".encode() for line in page_entries)
    )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _serialize_page(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and gzipped WARC record."""

    def make_record_id(page_id: int | None) -> str:
        return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id} {page['content_key']}").urn

    record_id = make_record_id(page["page_id"])
    payload_digest = digest(page["payload"])
    url = quote(page["url"] or record_id, safe=string.punctuation)
    headers = {
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": payload_digest,
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    is_revisit = page["original"] not in (None, page["page_id"])
    revisit_of = f"<{make_record_id(page['original'])}>" if is_revisit else None
    record = zlib.compress(format_record(headers, page["payload"], revisit_of), 1, GZIP)
    mime = "warc/revisit" if is_revisit else "text/html"
    return {"url": url, "mime": mime, "status": 200, "digest": payload_digest}, record


def _to_surt_key(url: str) -> str:
    """Convert a URL to SURT form, e.g. ``org,example)/path``, so a site's URLs sort together."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return (
        quote(",".join(reversed(host.removeprefix("www.").split("."))), safe=",:")
        + ")/"
        + path
    )
