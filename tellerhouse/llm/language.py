"""Word-based language identification with character n-gram backoff.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its known n-grams, using the largest n with a match. A text's score is the sum of its
word scores.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tellerhouse.llm.arrays import (
    MEGABYTE,
    split_batches_by_size,
    hash_strings,
    mix64,
    dictionary_encode_non_empty,
    offsets,
    run_ids_from_lengths,
    concat_ranges,
)
from tellerhouse.llm.tables import Batches, map_batches, stored_for_now, texts
from tellerhouse.storage import create_small_dataframe

UNDETERMINED = "und"

# Feature types are identified by n-gram size; this sentinel size denotes whole words.
_WHOLE_WORD_FEATURE = 0
_SAMPLING_BUCKETS = 1 << 40
_SCORES_PER_BATCH = 32 * MEGABYTE

_WORD_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "word": pa.string(), "count": pa.int64()}
)
_FEATURE_COUNT_SCHEMA = pa.schema(
    {
        "language": pa.int32(),
        "feature": pa.int64(),
        "count": pa.int64(),
        "size": pa.int32(),
    }
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "known": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A sparse table of (feature, language, gain) entries, sorted by feature hash.

    The gain is a feature's log frequency in a language minus that of an unseen feature.
    """

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    feature_languages: np.ndarray
    gains: np.ndarray

    def classify(self, text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the predicted language, confidence and vocabulary coverage of each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(text)), *np.zeros((2, len(text)))
        row_ids, word_ids, words = _tokenize_words(text)
        n_words = np.bincount(row_ids, minlength=len(text)).clip(1)
        gains, coverage = self._score(words)
        *sums, coverage = [
            np.bincount(row_ids, weights[word_ids], len(text))
            for weights in (*gains.T, coverage)
        ]
        # Words in a text are not independent, so divide by the square root of the word count.
        logits = np.array(sums) / np.sqrt(n_words)
        max_logit = logits.max(0)
        confidence = 1 / np.exp(logits - max_logit).sum(0)
        has_letters = pc.match_substring_regex(text, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.where(has_letters, logits.argmax(0), len(self.languages))
        return (
            labels.take(label_ids),
            np.where(has_letters & (max_logit > 0), confidence, 0.0),
            coverage / n_words,
        )

    def _score(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-language gains and vocabulary coverage of each word."""
        scores = np.zeros((len(words), len(self.languages)))
        coverage = np.zeros(len(words))
        pending = np.arange(len(words))
        for size in (_WHOLE_WORD_FEATURE, *range(self.longest_ngram, 0, -1)):
            word_ids, hashes = _hash_features(words.take(pending), size)
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            starts = np.searchsorted(self.features, unique_hashes)[inverse]
            n_entries = (
                np.searchsorted(self.features, unique_hashes, "right")[inverse] - starts
            )
            n_known = np.bincount(word_ids, n_entries > 0, len(pending))
            known_ratio = n_known / np.bincount(word_ids, minlength=len(pending)).clip(
                1
            )
            coverage[pending] = (
                known_ratio * (size / self.longest_ngram if size else 1) ** 2
            )
            word_ids = np.repeat(word_ids, n_entries)
            entry_ids = concat_ranges(starts, n_entries)
            flat_indices = (
                pending[word_ids] * len(self.languages)
                + self.feature_languages[entry_ids]
            )
            np.add.at(
                scores.ravel(), flat_indices, self.gains[entry_ids] / n_known[word_ids]
            )
            pending = pending[n_known == 0]
        return scores, coverage


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``known``.

    ``score`` is the confidence relative to the model's other languages. ``known`` is the fraction
    of in-vocabulary words, with partial credit for known n-grams; it is low for languages the model
    was not trained on. Both range from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties are broken by most labelled rows, then by language name; a text with only unseen
    letters is such a tie, with score 0. IDs may be null or duplicated.
    """
    max_batch_bytes = min(
        4 * MEGABYTE, _SCORES_PER_BATCH // max(len(model.languages), 1)
    )

    def classify_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", max_batch_bytes):
            yield pa.record_batch(
                [batch["doc_id"], *model.classify(batch["text"])], _PREDICTION_SCHEMA
            )

    return map_batches(texts(docs), classify_batches, _PREDICTION_SCHEMA)


def fit_language_id_model(
    labelled_df: DataFrame,
    rows_per_language: int = 10_000,
    longest_ngram: int = 5,
    max_features: int = 1_000_000,
) -> LanguageIdModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many by
    hashing the text. The model holds at most ``max_features`` 20-byte entries. This budget is split
    evenly across languages and feature sizes, keeping the most frequent words and n-grams.
    """
    spark = labelled_df.sparkSession
    train_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    row_counts = sorted(
        train_df.groupBy("lang").count().collect(), key=lambda row: (-row[1], row[0])
    )
    thresholds = [
        (lang, language_id, _SAMPLING_BUCKETS * rows_per_language // n_rows)
        for language_id, (lang, n_rows) in enumerate(row_counts)
    ]
    thresholds = create_small_dataframe(
        spark, thresholds, StructType.fromDDL("lang string, language int, lots long")
    )
    sample_df = train_df.join(broadcast(thresholds), "lang").filter(
        pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)) < col("lots")
    )
    words_df = _sum_counts(
        map_batches(
            sample_df.select("language", "text"), _count_words, _WORD_COUNT_SCHEMA
        )
    )
    counts_df = _sum_counts(
        map_batches(
            words_df, partial(_count_features, longest_ngram), _FEATURE_COUNT_SCHEMA
        )
    )
    with stored_for_now(counts_df, "language-features") as counts_df:
        max_per_group = max_features // max(len(row_counts) * (longest_ngram + 1), 1)
        entries = (
            counts_df.join(
                broadcast(_compute_feature_cutoffs(counts_df, max_per_group)),
                ["language", "size"],
            )
            .filter(col("count") > col("cutoff"))
            .select("feature", "language", F.log("count") + col("gain_of_one"))
            .toArrow()
            .sort_by([("feature", "ascending"), ("language", "ascending")])
        )
    arrays = [column.to_numpy() for column in entries.columns]
    return LanguageIdModel([lang for lang, _ in row_counts], longest_ngram, *arrays)


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(counts_df.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _compute_feature_cutoffs(counts_df: DataFrame, max_per_group: int) -> DataFrame:
    """Compute the exclusive count cutoff and single-occurrence gain per language and feature size.

    Unseen features are smoothed with a pseudocount of 0.1 in the language with the most text.
    """
    histograms = defaultdict(dict)
    histogram_df = counts_df.groupBy("language", "size", "count").agg(F.count("*"))
    for language, size, count, n_features in histogram_df.collect():
        histograms[language, size][count] = n_features
    totals = {
        key: sum(map(np.prod, histogram.items()))
        for key, histogram in histograms.items()
    }
    max_totals = {
        size: total
        for (_, size), total in sorted(totals.items(), key=lambda item: item[1])
    }
    rows = []
    for (language, size), histogram in histograms.items():
        counts_desc = sorted(histogram, reverse=True)
        within_limit = (
            np.cumsum([histogram[count] for count in counts_desc]) <= max_per_group
        )
        gain = log(10 * max_totals[size] / totals[language, size])
        rows.append((language, size, [*counts_desc, 0][within_limit.sum()], gain))
    schema = StructType.fromDDL(
        "language int, size int, cutoff long, gain_of_one double"
    )
    return create_small_dataframe(counts_df.sparkSession, rows, schema)


def _tokenize_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words, defined as lowercased runs of letters.

    Returns each occurrence's row index and vocabulary index, followed by the vocabulary. The
    expensive Unicode operations run only once per distinct whitespace-separated token.
    """
    n_tokens, token_ids, unique_tokens = dictionary_encode_non_empty(
        pc.ascii_split_whitespace(text)
    )
    letter_runs = pc.split_pattern_regex(pc.utf8_lower(unique_tokens), r"[^\pL\pM]+")
    n_words, word_ids, words = dictionary_encode_non_empty(letter_runs)
    words_per_token = n_words[token_ids]
    occurrences = word_ids[concat_ranges(offsets(n_words)[token_ids], words_per_token)]
    return (
        np.repeat(run_ids_from_lengths(n_tokens), words_per_token),
        occurrences,
        words,
    )


def _hash_features(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. For n > 1, words are space-padded on both sides."""
    if size == _WHOLE_WORD_FEATURE:
        return np.arange(len(words)), hash_strings(words)
    padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2
    margin = int(size == 1)
    counts = np.maximum(lengths - size + 1 - 2 * margin, 0)
    starts = concat_ranges(offsets(lengths)[:-1] + margin, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(size):
        hashes = mix64(hashes + code_points[starts + i])
    return run_ids_from_lengths(counts), hashes.view(np.int64)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        row_ids, word_ids, words = _tokenize_words(batch["text"])
        packed_keys = (
            batch["language"].to_numpy()[row_ids].astype(np.int64) << 32 | word_ids
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        yield pa.record_batch(
            [packed_keys >> 32, words.take(packed_keys & 0xFFFFFFFF), counts],
            _WORD_COUNT_SCHEMA,
        )


def _count_features(longest_ngram: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "word", MEGABYTE):
        for size in range(longest_ngram + 1):
            row_ids, hashes = _hash_features(batch["word"], size)
            occurrences = pa.table(batch.select(["language", "count"]).take(row_ids))
            grouped = occurrences.append_column("feature", [hashes]).group_by(
                ["language", "feature"]
            )
            sums = grouped.aggregate([("count", "sum")]).columns
            yield from pa.table(
                [*sums, np.full(len(sums[0]), size)], _FEATURE_COUNT_SCHEMA
            ).to_batches()
