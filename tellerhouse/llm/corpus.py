"""Corpus table readers and helpers shared by corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, crc32, equal_null, lit

from tellerhouse.llm.tables import broadcast_if_small, store

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes deterministically to ``fold``. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return equal_null(checksum % num_folds, lit(fold))


def filter_documents(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Filter ``docs`` by ``doc_id``, dropping ids for which no decision is marked ``kept``.

    All columns are preserved. Rows with the same id, including null, are kept or dropped together.
    With ``once``, rows with the same id and text are deduplicated. Texts are shuffled only if
    there are too many ids to remove for a broadcast join.
    """
    by_id = decisions.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    flagged_ids = by_id.filter(~col("kept") | ((col("n") > 1) & once))
    flagged_ids = store(flagged_ids.select("doc_id", "kept"), "verdicts")

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unflagged_docs = join_on_doc_id(flagged_ids, "left_anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unflagged_docs
    return unflagged_docs.union(
        join_on_doc_id(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
