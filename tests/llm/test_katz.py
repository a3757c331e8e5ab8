from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import isfinite, log10
from random import Random
from unittest.mock import Mock

import pytest

from tellerhouse.llm import exchange, jobs, katz
from tellerhouse.llm.katz import KatzModel, compute_good_turing_discounts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents,
    make_rows_with_duplicates,
    random_text,
    sample_folder,
    read_sample_rows,
)
from tests.support.banks import assert_same_rows, collect_rows

START, END = 0, 1
RANDOM = Random(9)
TRAINING_TEXTS = [
    random_text(RANDOM, RANDOM.randint(0, 60), 3000) for _ in range(400)
] + ["always this"] * 9


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + ascii_words(text) + [END]
    return list(zip(*[tokens[offset:] for offset in range(order)]))


def reference_katz(texts: list[str], order: int):
    """Return an n-gram probability function using textbook Katz backoff over dictionaries."""
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for size in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, size))
        counts_of_counts = Counter(counts.values())
        discounts[size] = compute_good_turing_discounts(
            [counts_of_counts[count] for count in range(7)]
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def distribution(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        discount = discounts[len(context) + 1]
        discounted = {
            word: count * discount[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: mass / total for word, mass in discounted.items()}
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts_by_context[()]) + 1)
        seen_probs, backoff_weight = distribution(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff_weight * probability(ngram[1:])

    return probability


def test_discounts_reserve_good_turing_mass_for_unseen_ngrams():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = compute_good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79) and discounts[6] == 1
    reserved_mass = sum(
        n * count * (1 - d)
        for count, (n, d) in enumerate(zip(counts_of_counts, discounts))
    )
    assert reserved_mass == pytest.approx(counts_of_counts[1])
    assert (
        compute_good_turing_discounts([0, 0, 5, 0])
        == compute_good_turing_discounts([0, 1, 9, 9])
        == [1] * 4
    )


def test_reference_probabilities_sum_to_one():
    probability = reference_katz(TRAINING_TEXTS, 3)
    vocabulary = {word for text in TRAINING_TEXTS for word in text.split()} | {END}
    vocabulary |= {f"unknown{i}" for i in range(len(vocabulary) + 1)}
    for context in [
        (),
        ("w1",),
        (START, START),
        ("w1", "w2"),
        (START, "always"),
        ("new", "w3"),
    ]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1, 1e-12)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_after_reload(cramped, tmp_path, order):
    rng = Random(order)
    probability = reference_katz(TRAINING_TEXTS, order)
    unseen_texts = [random_text(rng, size, 5000) for size in (5, 50, 20_000)]
    rows = make_rows_with_duplicates(
        [
            *EDGE_CASE_TEXTS,
            *unseen_texts,
            *TRAINING_TEXTS[:20],
            "ALWAYS this",
            "always that",
        ]
    )
    KatzModel.fit(
        make_documents(cramped, enumerate(TRAINING_TEXTS)), order, folder=str(tmp_path)
    )
    scored = KatzModel.load(cramped, str(tmp_path)).score(make_documents(cramped, rows))
    expected = [
        (doc_id, sum(log10(probability(ngram)) for ngram in ngrams(text, order)))
        for doc_id, text in rows
    ]
    assert_same_rows(scored.select("doc_id", "score"), expected)


def test_scoring_job_matches_reference_on_sample_data(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    training_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    counts = Counter(token for text in training_texts for token in ngrams(text, 1))
    probability = reference_katz(training_texts, 2)
    total = counts.total()
    expected = []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in ngrams(text, 1)]
        baseline = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        score = sum(log10(probability(ngram)) for ngram in ngrams(text, 2))
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
            )
        )
        expected[-1] += (pytest.approx(baseline), pytest.approx(score))
    scored = jobs.score_with_language_model(spark, sample_folder()).drop("perplexity")
    assert sorted(collect_rows(scored)) == sorted(expected)


def test_scoring_a_block_sorts_its_tokens_only_once(spark, monkeypatch):
    def receive_on_driver(blocks, replies, shards, handler, schema):
        if "score" not in schema.names:
            return exchange.receive(blocks, replies, shards, handler, schema)
        (block,), (hop,) = blocks.toArrow().to_pylist(), exchange._plan_hops(
            blocks, shards
        )
        responses = exchange.LookupResponses(replies.toArrow(), hop, block["block"])
        monkeypatch.setattr(exchange, "stable_sort", sort_spy)
        return spark.createDataFrame(handler(block, responses))

    text = " ".join(TRAINING_TEXTS)
    sort_spy = Mock(wraps=exchange.stable_sort)
    docs = make_documents(spark, [(1, text)])
    probability = reference_katz([text], 2)
    model = KatzModel.fit(docs)
    monkeypatch.setattr(katz, "receive", receive_on_driver)
    (row,) = model.score(docs).collect()
    assert row.score == pytest.approx(
        sum(log10(probability(ngram)) for ngram in ngrams(text, 2))
    )
    assert [len(call.args[0]) for call in sort_spy.call_args_list].count(
        row.n_tokens
    ) == 1


@pytest.mark.parametrize("lessons", [[], [None], ["a a a"] * 10])
def test_scores_are_finite_with_minimal_training_data(spark, lessons):
    model = KatzModel.fit(make_documents(spark, enumerate(lessons)))
    scores = collect_rows(
        model.score(make_documents(spark, enumerate([None, "a b"]))).select("score")
    )
    assert len(scores) == 2 and all(
        isfinite(score) and score <= 0 for (score,) in scores
    )
    assert lessons or model.score(make_documents(spark, [])).isEmpty()
