"""Discover and read the dated feed files in the inbox.

Files are named ``<anything containing the feed name>_DDMMYYYY.<extension>``. A delivery consists of
all files with the same feed and date, across all sender folders. Deliveries load oldest first.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substr,
    substring_index,
    url_decode,
    when,
)

from tellerhouse.functions.columns import (
    any_of,
    with_pushdown_barrier,
    first_matching_label,
    all_not_null,
)
from tellerhouse.functions.temporal import calendar_day, parse_date
from tellerhouse.model import FEEDS, LINES, TRANSACTIONS_FEED, WORKBOOKS, Feed
from tellerhouse.operators.ordered import number_by_position
from tellerhouse.operators.skew import join_summary
from tellerhouse.sources import hidden
from tellerhouse.sources.tables import Tables
from tellerhouse.storage import list_files, materialize, qualify_path


def file_stem() -> Column:
    """Return the file name in ``file_path`` without its last extension."""
    return regexp_replace(substring_index("file_path", "/", -1), r"\.[^.]*\z", "")


def sender_folder() -> Column:
    """Return the parent folder of ``file_path``."""
    return regexp_replace("file_path", r"/?[^/]*\z", "")


def infer_file_kind() -> Column:
    """Return ``LINES`` for transaction files without an Excel extension, else ``WORKBOOKS``."""
    is_workbook = col("file_path").rlike(r"(?i)\.xls[xm]?(\.[^/.]*)?\z")
    is_text = file_stem().contains(TRANSACTIONS_FEED.name) & ~is_workbook
    return when(is_text, LINES).otherwise(WORKBOOKS)


def classify(files: DataFrame, source_table: Column) -> DataFrame:
    """Add ``feed`` and ``file_dt`` columns parsed from ``file_path``.

    The feed is the first one that matches ``source_table`` and whose name appears in the stem. The
    date is the stem's suffix. One or both columns are null for unrecognized files.
    """
    stem = col("_stem")
    feeds = {
        f.name: source_table.isin(f.source_table) & stem.contains(f.name) for f in FEEDS
    }
    iso_date = concat_ws(
        "-", stem.substr(-4, 4), stem.substr(-6, 2), stem.substr(-8, 2)
    )
    with_feed = with_pushdown_barrier(files, "_stem", file_stem()).withColumn(
        "feed", first_matching_label(feeds)
    )
    with_date = with_pushdown_barrier(
        with_feed, "file_dt", when(stem.substr(-9, 1) == "_", parse_date(iso_date))
    )
    return with_date.drop("_stem")


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the lines or workbooks from a feed's dated files and add ``file_dt``."""
    classified = classify(df, lit(feed.source_table))
    return classified.filter((col("feed") == feed.name) & all_not_null("file_dt")).drop(
        "feed"
    )


def collect_file_dates(df: DataFrame) -> list[date]:
    """Return distinct ``file_dt`` values, oldest first. Safe to collect: at most one per day."""
    return sorted(file_dt for (file_dt,) in df.select("file_dt").distinct().collect())


class Inbox(ABC):
    """Base class for listing and reading the files delivered by senders."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file with its ``file_path`` and content type (``source_table``)."""

    @abstractmethod
    def _contents(self, feed: Feed, date_suffixes: Sequence[str]) -> DataFrame:
        """Read lines or workbooks matching the feed and any date suffix. May include other files."""

    def read(self, feed: Feed, *dates: date) -> DataFrame:
        """Read a feed's lines or workbooks for the given delivery dates (all by default)."""
        date_suffixes = [f"{day:%d%m}{day.year:04}" for day in dates]
        contents = filter_by_feed(self._contents(feed, date_suffixes or [""]), feed)
        matches_date = col("file_dt").isin(*map(calendar_day, dates))
        return contents.filter(matches_date) if dates else contents

    def feed_files(self, feed: Feed) -> DataFrame:
        """Return the ``file_path`` and ``file_dt`` of a feed's files."""
        candidate_files = self.files().filter(col("source_table") == feed.source_table)
        return filter_by_feed(candidate_files.select("file_path"), feed)

    def classified_files(self) -> DataFrame:
        """Return every file with its ``feed`` and ``file_dt``."""
        return classify(self.files(), col("source_table"))

    def queue(self) -> DataFrame:
        """Number deliveries in load order. The result is small: one row per feed and date."""
        oldest_first = Window.partitionBy("feed").orderBy("file_dt")
        return (
            self.classified_files()
            .filter(all_not_null("feed", "file_dt"))
            .select("feed", "file_dt")
            .distinct()
            .withColumn("delivery_no", row_number().over(oldest_first))
        )

    def delivery_dates(self, feed: Feed) -> list[date]:
        """Return a feed's delivery dates, oldest first."""
        return collect_file_dates(self.feed_files(feed))

    def manifest(self) -> DataFrame:
        """Return every file with its feed, date and delivery number."""
        return join_summary(
            self.classified_files(), self.queue(), ["feed", "file_dt"], "left"
        )


@dataclass(frozen=True)
class TableInbox(Inbox):
    """An inbox backed by two landing tables: one of text lines and one of whole workbooks."""

    tables: Tables

    def files(self) -> DataFrame:
        lines, workbooks = (
            self.tables.read(table).select(
                lit(table).alias("source_table"), "file_path"
            )
            for table in (LINES, WORKBOOKS)
        )
        # Block predicate pushdown so file name filters run once per file, not once per line.
        return with_pushdown_barrier(
            lines.distinct(), "file_path", col("file_path")
        ).union(workbooks)

    def _contents(self, feed: Feed, date_suffixes: Sequence[str]) -> DataFrame:
        return self.tables.read(feed.source_table).filter(
            _path_matches_feed(feed, date_suffixes)
        )


@dataclass(frozen=True)
class FolderInbox(Inbox):
    """An inbox backed by files at any depth under ``root``. Paths are relative to ``root``."""

    spark: SparkSession
    root: str

    def files(self) -> DataFrame:
        listing = list_files(self.spark, self.root)
        return listing.select(infer_file_kind().alias("source_table"), "file_path")

    def stream_lines(self) -> DataFrame:
        """Stream transaction file lines. Apply ``add_line_numbers`` to each micro-batch."""
        reader = self.spark.readStream.options(
            **_recursive_glob_options(f"*{TRANSACTIONS_FEED.name}*")
        )
        return self._located(reader.text(self.root)).filter(infer_file_kind() == LINES)

    def _contents(self, feed: Feed, date_suffixes: Sequence[str]) -> DataFrame:
        reader = self.spark.read.options(
            **_recursive_glob_options(f"*{feed.name}*_{{{','.join(date_suffixes)}}}*")
        )
        is_match = _path_matches_feed(feed, date_suffixes) & (
            infer_file_kind() == feed.source_table
        )
        is_visible_match = is_match & ~hidden.is_hidden()
        listing = list_files(self.spark, self.root).filter(is_match)
        if feed.source_table == LINES:
            read_hidden = hidden.read_lines
            contents = add_line_numbers(
                self._located(reader.text(self.root)).filter(is_visible_match)
            )
        else:
            read_hidden = hidden.read_bytes
            scan = reader.format("binaryFile").load(self.root)
            non_empty = scan.select(self._relative("_metadata.file_path"), "content")
            # Spark skips zero-byte files, but they must be reported as unreadable.
            empty = listing.filter(col("size") == 0).select("file_path", lit(b""))
            contents = (
                non_empty.union(empty)
                .toDF("file_path", "file_bytes")
                .filter(is_visible_match)
            )
        hidden_files = listing.filter(hidden.is_hidden())
        if hidden_files.isEmpty():
            return contents
        return contents.unionByName(
            read_hidden(hidden_files, qualify_path(self.spark, self.root))
        )

    def _located(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            self._relative("_metadata.file_path"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("raw_line"),
        )

    def _relative(self, uri_col: str) -> Column:
        root = unquote(urlsplit(qualify_path(self.spark, self.root)).path).rstrip("/")
        path = regexp_replace(uri_col, r"\A[^/]*:(//[^/]*)?", "")
        decoded = url_decode(replace(path, lit("+"), lit("%2B")))
        return substr(decoded, lit(len(root) + 2)).alias("file_path")


def _path_matches_feed(feed: Feed, date_suffixes: Sequence[str]) -> Column:
    path = col("file_path")
    return path.contains(feed.name) & any_of(
        path.contains(f"_{suffix}") for suffix in date_suffixes
    )


def _recursive_glob_options(pattern: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``block_start`` with a per-file ``line_no``. Lines must still be in scan order.

    Large files are split into blocks that are read in parallel. Lines are numbered within each
    block, then offset by the line count of the preceding blocks.
    """
    scanned = materialize(
        lines.withColumn("_scanned", monotonically_increasing_id()), "lines"
    )
    numbered = number_by_position(
        scanned, "file_path", "block_start", "_scanned", "line_no"
    )
    return numbered.select("file_path", "line_no", "raw_line")
