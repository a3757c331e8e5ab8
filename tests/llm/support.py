"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from hashlib import shake_128
from html import unescape
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tellerhouse.storage import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  words ",
    "tabs\tand\r\nline\x0bends\x0c",
    "no break and wide 　 space\u0085   \x1c x",
    "ÉCOLE École İstanbul straße",
    "日本語のテキスト 😀👍🏽 𠜎",
    "nul\x00inside",
    "12345 ... !!!",
]

# Column names that the operators use internally but that may also appear in their input.
_CONFLICTING_COLUMN_NAMES = "block content count digest ids kept label language lot payload salt score set _salt"


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return _make_dataframe(spark, rows, f"doc_id long, text string{extra_ddl}")


def make_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return _make_dataframe(spark, rows, "page_id long, url string, html string")


def make_rows_with_duplicates(texts: list[str | None]) -> list[tuple]:
    """Return (id, text) rows plus two duplicates of the last: one exact, one with a null id."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, texts[-1])]


def random_text(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_fingerprint(text: str | None, lanes: int = 8) -> list[int]:
    sums = [0] * lanes
    for paragraph in filter(None, (text or "").split("\n")):
        vector = struct.unpack(
            f"<{lanes}h", shake_128(paragraph.encode()).digest(2 * lanes)
        )
        sums = [
            (total + value + 2**31) % 2**32 - 2**31
            for total, value in zip(sums, vector)
        ]
    return sums


def extract_article_text(html: str) -> str:
    """Extract the main text of a sample page, relying on the layout all sample pages share."""
    article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    parts = [
        re.sub("</?b>", "", part) for part in re.split("</?(?:p|h1|br)>", article_html)
    ]
    return "\n\n".join(
        filter(None, (" ".join(unescape(part).split()) for part in parts))
    )


def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{sample_folder()}/{table}.parquet").to_pylist()


def query_sample_data(query: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{sample_folder()}/{table}.parquet").create_view(table)
    return connection.execute(query).fetchall()


def _make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    df = create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(3)
    return df.withColumns(
        dict.fromkeys(_CONFLICTING_COLUMN_NAMES.split(), lit("other"))
    )
