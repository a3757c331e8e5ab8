"""Train a Katz backoff language model (Katz, 1987) on a corpus and score texts with it.

An n-gram seen c times after its context has probability d(c) * c / total, where d is the
Good-Turing discount. Unseen n-grams back off to the lower-order probability, scaled by a weight
that normalizes the context's distribution. The leftover unigram mass is split evenly among
out-of-vocabulary words, whose number is assumed to be the vocabulary size plus one; treating them
as a single class would make gibberish look likely. Rare n-grams are not pruned.

The vocabulary, counts and weights are stored as hash-sharded tables. Only a few count-of-counts
statistics are ever collected or broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tellerhouse.llm.arrays import iter_rows, offsets, run_ids_from_lengths
from tellerhouse.llm.exchange import (
    SHARD_SCHEMA,
    LookupResponses,
    aggregate_keys,
    distinct,
    lookup_keys,
    pack,
    pack_keys,
    receive,
    estimate_num_shards,
    sum_by_key,
    unpack,
    unpack_keys,
    build_word_blocks,
)
from tellerhouse.llm.tables import (
    Batches,
    map_batches,
    store,
    materialize_at,
    stored_for_now,
)
from tellerhouse.storage import new_temp_path, read_folders

_UNKNOWN, _START, _END, _FIRST_WORD = range(4)

# Table k holds the k-gram counts; table -k holds their context totals and backoff weights.
_VOCABULARY_TABLE_ID = 0

_ID_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "doc_ids": pa.list_(pa.int64())}
    | dict.fromkeys(["lengths", "indices", "ids"], pa.binary())
)
_MASSES_SCHEMA = pa.schema(
    {"block": pa.int64(), "contexts": pa.binary(), "masses": pa.binary()}
)
_COUNT_CLASS_SCHEMA = pa.schema(
    dict.fromkeys(["order", "count", "ngrams", "tokens"], pa.int64())
)
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "n_known"], pa.int64())
    | dict.fromkeys(["add_one_score", "score"], pa.float64())
)


@dataclass(frozen=True)
class ModelSummary:
    """Global model statistics needed by every task.

    ``discounts[k - 1][c]`` applies to a k-gram seen c times. The last entry also applies to all
    larger counts.
    """

    shards: int
    tokens: int
    distinct_tokens: int
    freed_by_words: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def probabilities(
        self, ids: np.ndarray, ngrams: np.ndarray, responses: LookupResponses
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last word given its context.

        ``ngrams`` holds indices into ``ids``, which is sorted in ascending order.
        """
        order = ngrams.shape[1]
        ngrams, inverse = _distinct_ngrams(ids, ngrams)
        keys = ids[ngrams]
        counts = responses.get(order, keys)[:, 0]
        if order == 1:
            totals, weights = _compute_backoff_weights(
                np.array([[self.tokens, self.freed_by_words, 0]])
            ).T
            lower_order_probs = 1 / (self.distinct_tokens + 1)
        else:
            totals, weights = responses.get(-order, keys[:, :-1], 2, float).T
            weights[totals == 0] = 1
            lower_order_probs = self.probabilities(ids, ngrams[:, 1:], responses)
        discounted_probs = self.discounted(order, counts) / totals.clip(1)
        return np.where(counts > 0, discounted_probs, weights * lower_order_probs).take(
            inverse
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model persisted in a folder.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text yields only the end token. Every row is used, even if its ID is null or duplicated.
    """

    folder: str
    summary: ModelSummary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        max_discounted: int = 5,
        folder: str | None = None,
    ) -> KatzModel:
        """Train on all documents and write the model to a new folder.

        Counts above ``max_discounted`` are not discounted.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        spark = docs.sparkSession
        folder = folder or new_temp_path(spark, "katz")

        def count_ngrams(block: dict) -> Iterator[tuple]:
            ids, ngrams = _extract_ngrams(block, order)
            counts = None
            for size in range(order, 0, -1):
                ngrams, inverse = _distinct_ngrams(ids, ngrams[:, -size:])
                counts = np.bincount(inverse, counts).astype(np.int64)
                observed = np.flatnonzero(counts)
                yield size, ids[ngrams.take(observed, axis=0)], counts[observed][
                    :, None
                ]

        with ExitStack() as stack:
            with stored_for_now(build_word_blocks(docs), "words") as word_blocks:
                shards = estimate_num_shards(word_blocks)
                vocabulary = sum_by_key(
                    word_blocks, _count_words, shards, partial(_assign_word_ids, shards)
                )
                vocabulary = materialize_at(vocabulary, f"{folder}/vocabulary")
                id_blocks_ctx = stored_for_now(
                    _build_id_blocks(word_blocks, vocabulary, shards), "word-ids"
                )
                blocks = stack.enter_context(id_blocks_ctx)
            counts = materialize_at(
                sum_by_key(blocks, count_ngrams, shards), f"{folder}/counts"
            )
        model = cls(folder, _build_model_summary(counts, order, max_discounted, shards))
        for size in range(2, order + 1):
            model._store_weights(spark, size)
        summary = lit(json.dumps(asdict(model.summary)))
        spark.range(1, numPartitions=1).select(summary).write.text(f"{folder}/summary")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        return cls(
            folder,
            ModelSummary(**json.loads(spark.read.text(f"{folder}/summary").first()[0])),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (log10 probability) per row.

        ``add_one_score`` is the baseline score from a unigram model with add-one smoothing.
        Scores are always finite. A model trained on an empty corpus scores every text as 0.
        """
        spark, summary = docs.sparkSession, self.summary
        vocabulary = self._read(spark, "vocabulary")
        with ExitStack() as stack:
            with stored_for_now(build_word_blocks(docs), "words") as word_blocks:
                id_blocks_ctx = stored_for_now(
                    _build_id_blocks(word_blocks, vocabulary, summary.shards),
                    "word-ids",
                )
                blocks = stack.enter_context(id_blocks_ctx)
            responses = lookup_keys(
                blocks,
                lambda block: _iter_lookup_keys(*_extract_ngrams(block, summary.order)),
                summary.shards,
                self._tables(spark, summary.order),
            )
            scores = receive(
                blocks,
                responses,
                summary.shards,
                partial(_score, summary),
                _SCORE_SCHEMA,
            )
            return store(scores, "scores")

    def _store_weights(self, spark: SparkSession, order: int) -> None:
        """Compute and persist the backoff weights for one order.

        Evaluates the lower-order model on every n-gram and sums the masses by context.
        """
        summary = self.summary
        counts = self._read(spark, "counts").where(col("table") == order)
        blocks = counts.select(col("shard").alias("block"), "keys", "values")
        responses = lookup_keys(
            blocks,
            lambda block: _iter_lookup_keys(
                *_to_backoff_ngrams(unpack_keys(block["keys"]))
            ),
            summary.shards,
            self._tables(spark, order - 1),
        )
        masses = receive(
            blocks,
            responses,
            summary.shards,
            partial(_compute_context_masses, summary),
            _MASSES_SCHEMA,
        )
        with stored_for_now(masses, "masses") as masses:
            weights = sum_by_key(
                masses,
                lambda block: [
                    (-order, unpack(block["contexts"]), unpack(block["masses"]))
                ],
                summary.shards,
                lambda _, sums: _compute_backoff_weights(sums),
            )
            materialize_at(weights, f"{self.folder}/weights-{order}")

    def _tables(self, spark: SparkSession, order: int) -> DataFrame:
        weight_tables = [f"weights-{size}" for size in range(2, order + 1)]
        return self._read(spark, "counts", *weight_tables).where(col("table") <= order)

    def _read(self, spark: SparkSession, *names: str) -> DataFrame:
        folders = [f"{self.folder}/{name}" for name in names]
        return read_folders(spark, folders, from_arrow_schema(SHARD_SCHEMA))


def compute_good_turing_discounts(ngrams_by_count: list[int]) -> list[float]:
    """Compute the Katz discount for each count from 0, given the number of n-grams per count.

    The last count is the first one left undiscounted. Counts whose estimated discount is not
    between 0 and 1, as happens on small or very repetitive corpora, are also left undiscounted.
    """
    n = ngrams_by_count
    cutoff = len(ngrams_by_count) - 1
    discounts = [1.0] * len(n)
    cutoff_ratio = cutoff * n[cutoff] / n[1] if n[1] else 1
    for count in range(1, cutoff):
        if n[count] and cutoff_ratio < 1:
            turing_ratio = (count + 1) * n[count + 1] / (count * n[count])
            if cutoff_ratio < turing_ratio < 1:
                discounts[count] = (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)
    return discounts


def _count_words(block: dict) -> list[tuple]:
    counts = np.bincount(unpack(block["indices"])[:, 0])
    observed = np.flatnonzero(counts)
    return [
        (
            _VOCABULARY_TABLE_ID,
            unpack(block["hashes"])[observed],
            counts[observed, None],
        )
    ]


def _assign_word_ids(shards: int, shard: int, counts: np.ndarray) -> np.ndarray:
    """Assign IDs unique across shards. Frequent words get small IDs, which compress well."""
    ranks = np.argsort(np.argsort(-counts[:, 0], kind="stable"))
    return _FIRST_WORD + shard + shards * ranks


def _build_id_blocks(
    word_blocks: DataFrame, vocabulary: DataFrame, shards: int
) -> DataFrame:
    """Dictionary-encode each block's text as ``indices`` into its sorted word ``ids``.

    Indices preserve ID order but stay small regardless of vocabulary size. Every block includes
    the reserved IDs, so each reserved ID equals its index.
    """

    def encode_block(block: dict, responses: LookupResponses) -> pa.Table:
        word_ids = responses.get(_VOCABULARY_TABLE_ID, unpack(block["hashes"]))
        ids, inverse = distinct(
            np.concatenate([word_ids, np.arange(_FIRST_WORD)[:, None]])
        )
        block |= {
            "ids": pack_keys(ids),
            "indices": pack(inverse[unpack(block["indices"])[:, 0]]),
        }
        return pa.Table.from_pylist([block], _ID_BLOCK_SCHEMA)

    vocab_responses = lookup_keys(
        word_blocks,
        lambda block: [(_VOCABULARY_TABLE_ID, unpack(block["hashes"]))],
        shards,
        vocabulary,
    )
    return receive(word_blocks, vocab_responses, shards, encode_block, _ID_BLOCK_SCHEMA)


def _extract_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word IDs and the n-gram ending at each token, as indices into the IDs."""
    lengths = unpack(block["lengths"])[:, 0]
    columns = [np.insert(unpack(block["indices"])[:, 0], offsets(lengths)[1:], _END)]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][offsets(lengths + 1)[:-1]] = _START
    return unpack_keys(block["ids"])[:, 0], np.column_stack(columns[::-1])


def _to_backoff_ngrams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop each n-gram's first word ID and return the rest in the ``_extract_ngrams`` format."""
    ids, inverse = distinct(keys[:, 1:].reshape(-1, 1))
    return ids[:, 0], inverse.astype(np.int64).reshape(len(keys), -1)


def _distinct_ngrams(
    ids: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams like ``distinct``.

    For unigrams, skip the sort and return every index, including unused ones.
    """
    if ngrams.shape[1] == 1:
        return np.arange(len(ids))[:, None], ngrams[:, 0]
    return distinct(ngrams)


def _iter_lookup_keys(
    ids: np.ndarray, ngrams: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the table IDs and keys that ``ModelSummary.probabilities`` needs for the n-grams."""
    for size in range(ngrams.shape[1], 0, -1):
        ngrams, _ = _distinct_ngrams(ids, ngrams[:, -size:])
        keys = ids[ngrams]
        yield size, keys
        if size > 1:
            yield -size, keys[:, :-1]


def _build_model_summary(
    counts: DataFrame, order: int, max_discounted: int, shards: int
) -> ModelSummary:
    # The estimates need a separate bin for max_discounted + 1; the last bin holds larger counts.
    bins = np.arange(max_discounted + 3)

    def build_histograms(batches: Batches) -> Batches:
        for shard in iter_rows(batches):
            values = unpack(shard["values"])[:, 0]
            capped = values.clip(max=bins[-1])
            sums = [
                np.bincount(capped, weights, len(bins)) for weights in (None, values)
            ]
            yield pa.record_batch(
                [[shard["table"]] * len(bins), bins, *sums], _COUNT_CLASS_SCHEMA
            )

    ngrams, tokens = np.zeros((2, order, len(bins)), np.int64)
    histogram = map_batches(
        counts.select("table", "values"), build_histograms, _COUNT_CLASS_SCHEMA
    )
    for size, count, *sums in (
        histogram.groupBy("order", "count").sum("ngrams", "tokens").collect()
    ):
        ngrams[size - 1, count], tokens[size - 1, count] = sums
    discounts = [compute_good_turing_discounts(row) for row in ngrams[:, :-1].tolist()]
    leftover_mass = float(tokens[0, :-1] @ (1 - np.array(discounts[0])))
    return ModelSummary(
        shards, int(tokens[0].sum()), int(ngrams[0].sum()), leftover_mass, discounts
    )


def _compute_context_masses(
    summary: ModelSummary, block: dict, responses: LookupResponses
) -> pa.Table:
    ngrams = unpack_keys(block["keys"])
    counts = unpack(block["values"])[:, 0]
    leftover_mass = counts - summary.discounted(ngrams.shape[1], counts)
    lower_order_probs = summary.probabilities(*_to_backoff_ngrams(ngrams), responses)
    contexts, masses, _ = aggregate_keys(
        ngrams[:, :-1], np.column_stack([counts, leftover_mass, lower_order_probs])
    )
    return pa.table(
        [[block["block"]], [pack(contexts)], [pack(masses)]], _MASSES_SCHEMA
    )


def _compute_backoff_weights(masses: np.ndarray) -> np.ndarray:
    """Compute each context's total count and backoff weight.

    Each row of ``masses`` holds the context count, the count mass left over by discounting, and
    the lower-order probability mass of the observed words. Contexts with no leftover mass get a
    pseudocount of one for unseen words.
    """
    counts, leftover_mass, lower_order_mass = masses.T
    pseudocounts = leftover_mass == 0
    totals = counts + pseudocounts
    return np.column_stack(
        [totals, (leftover_mass + pseudocounts) / totals / (1 - lower_order_mass)]
    )


def _score(summary: ModelSummary, block: dict, responses: LookupResponses) -> pa.Table:
    ids, ngrams = _extract_ngrams(block, summary.order)
    n_tokens = unpack(block["lengths"])[:, 0] + 1
    sum_by_document = partial(np.bincount, run_ids_from_lengths(n_tokens))
    counts = responses.get(1, ids[:, None])[:, 0]
    add_one_probs = (counts + 1) / (summary.tokens + summary.distinct_tokens + 1)
    token_metrics = [
        word_metric[ngrams[:, -1]]
        for word_metric in (counts > 0, np.log10(add_one_probs))
    ]
    token_metrics.append(np.log10(summary.probabilities(ids, ngrams, responses)))
    return pa.table(
        [block["doc_ids"], n_tokens, *map(sum_by_document, token_metrics)],
        _SCORE_SCHEMA,
    )
