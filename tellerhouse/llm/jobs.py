"""Jobs that run each corpus operator on the ``documents`` or ``pages`` table in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    length,
    lit,
    lower,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tellerhouse.llm.archives import (
    build_record_catalog,
    locate_records,
    read_records,
    write_packages,
)
from tellerhouse.llm.corpus import (
    in_fold,
    read_documents,
    read_pages,
    resolve_tokenizer_path,
)
from tellerhouse.llm.dedup import find_exact_duplicates
from tellerhouse.llm.jaccard import JaccardJoin
from tellerhouse.llm.katz import KatzModel
from tellerhouse.llm.language import fit_language_id_model, identify_languages
from tellerhouse.llm.licenses import CORE_NOTICES, find_notices
from tellerhouse.llm.pieces import encode_pieces
from tellerhouse.llm.stages import pack
from tellerhouse.storage import new_temp_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices in each document, with their spans.

    The base columns cover exact matches of the core phrases. ``labels`` covers all matches, and
    ``score`` is the normalized edit similarity of the best match.
    """
    core_phrases = [notice.phrase for notice in CORE_NOTICES]
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(core_phrases)
    )
    scores = transform("matches", lambda match: 1 - match.edits / length(match.phrase))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return find_notices(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max(scores)).alias("score"),
        "matches",
    )


def pack_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    return pack(spark, read_documents(spark, folder), folder, tokenizers).drop("ids")


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the minimum ID with the same whitespace-normalized text."""
    digest = lower(F.hex("digest")).alias("text_sha256")
    groups = find_exact_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_id_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def run_sentencepiece_tokenization(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded = encode_pieces(
        read_documents(spark, folder),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers),
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def run_near_dedup(
    spark: SparkSession, folder: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Map each document to the minimum ID in its connected component of near-duplicates."""
    return JaccardJoin.of(read_documents(spark, folder), words, threshold).components()


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages to shared storage, then read the records back and return their catalog."""
    packages = write_packages(
        read_pages(spark, folder), new_temp_path(spark, "archives")
    )
    return build_record_catalog(read_records(locate_records(packages)))


def score_with_language_model(
    spark: SparkSession, folder: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(2, 7)
    model = KatzModel.fit(docs.filter(~is_held_out), order)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        col("add_one_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
