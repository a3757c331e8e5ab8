"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output documents, and the tables folder.
Filter stages return a subset of the input rows with all columns preserved. Null text is treated as
empty, and rows with the same ``doc_id`` (including null) are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null

from tellerhouse.llm.corpus import filter_documents, resolve_tokenizer_path
from tellerhouse.llm.dedup import find_exact_duplicates
from tellerhouse.llm.jaccard import JaccardJoin
from tellerhouse.llm.language import fit_language_id_model, identify_languages
from tellerhouse.llm.packing import pack_documents

BYTE_BPE = "byte_bpe_50k.json"


def keep_identified(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    min_score: float = 0.5,
    min_known: float = 0.2,
) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop documents it cannot confidently classify.

    Documents without letters are always dropped. If there are no labelled rows to train on, all
    other documents are kept.
    """
    model = fit_language_id_model(docs)
    if not len(model.features):
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("score") >= min_score) & (col("known") >= min_known)
    return filter_documents(
        docs, identify_languages(docs, model).withColumn("kept", is_confident)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return filter_documents(docs, find_exact_duplicates(docs), once=True)


def drop_near_copies(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Remove near-duplicates based on the Jaccard similarity of their shingle sets.

    Keeps one row with the smallest id from each connected component.
    """
    components = JaccardJoin.of(docs, words, threshold).components()
    keep_flags = components.withColumn("kept", equal_null("doc_id", "component_id"))
    return filter_documents(docs, keep_flags, once=True)


def pack(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenise and pack all rows without padding, returning each segment with its token ids."""
    segments = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE, tokenizers))
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
