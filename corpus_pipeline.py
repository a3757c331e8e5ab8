"""Pipeline from raw documents to packed training sequences, writing each stage to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.llm import stages
from tellerhouse.llm.corpus import read_documents
from tellerhouse.llm.tables import store

STAGES = [
    ("language_id", stages.keep_identified),
    ("exact_dedup", stages.drop_exact_copies),
    ("ngram_jaccard_join", stages.drop_near_copies),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
