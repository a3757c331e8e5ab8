from __future__ import annotations

import zlib
from collections import Counter
from math import exp, log, sqrt

import pytest
import regex

from tellerhouse.llm import jobs
from tellerhouse.llm.language import fit_language_id_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_rows_with_duplicates,
    sample_folder,
    read_sample_rows,
)
from tests.support.banks import collect_rows

TRAINING_EXAMPLES = [
    ("en", "the cat and the other cats think that nothing is worth it"),
    ("en", "Thinking, they say, is a thing in which we die."),
    ("de", "die Katze schläft, und die schönen Mäuse tanzen in der Küche"),
    ("ru", "кошка спит, а мыши танцуют"),
]


def make_training_documents(spark, rows=TRAINING_EXAMPLES):
    return make_documents(
        spark, [(None, text, lang) for lang, text in rows], ", lang string"
    )


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\pL\pM]+", (text or "").lower())


def extract_features(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return (
        [padded[i : i + size] for i in range(len(padded) + 1 - size)]
        if size
        else [word]
    )


def reference_prediction(text: str) -> tuple[str, float]:
    languages = ["en", "de", "ru"]
    sizes = [0, 3, 2, 1]
    counts = {(lang, size): Counter() for lang in languages for size in sizes}
    for lang, training_text in TRAINING_EXAMPLES:
        for size in sizes:
            for word in tokenize_words(training_text):
                counts[lang, size].update(extract_features(word, size))

    def log_frequency(lang: str, size: int, feature: str) -> float:
        unseen_frequency = 0.1 / max(counts[other, size].total() for other in languages)
        return log(
            counts[lang, size][feature] / counts[lang, size].total() or unseen_frequency
        )

    def score_word(lang: str, word: str) -> float:
        for size in sizes:
            global_counts = sum((counts[other, size] for other in languages), Counter())
            if known := [
                feature
                for feature in extract_features(word, size)
                if global_counts[feature]
            ]:
                return sum(
                    log_frequency(lang, size, feature) for feature in known
                ) / len(known)

    words = tokenize_words(text)
    scores = {
        lang: sum(score_word(lang, word) for word in words) / sqrt(len(words))
        for lang in languages
    }
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        exp(value - scores[best_lang]) for value in scores.values()
    )


def test_predictions_match_reference(cramped):
    texts = [
        "the cat",
        "DIE Küche",
        "die",
        "schöner tanzt",
        "worthy things",
        "мышка спит in",
        "ä",
    ]
    model = fit_language_id_model(
        make_training_documents(
            cramped, [*TRAINING_EXAMPLES, (None, "xx"), ("fr", None)]
        ),
        longest_ngram=3,
    )
    predictions = collect_rows(
        identify_languages(make_documents(cramped, enumerate(texts)), model)
    )
    for doc_id, lang, score, _ in predictions:
        expected_lang, expected_score = reference_prediction(texts[doc_id])
        assert (lang, score) == (expected_lang, pytest.approx(expected_score))
    assert [lang for _, lang, *_ in predictions] == [
        "en",
        "de",
        "de",
        "de",
        "en",
        "ru",
        "de",
    ]


def test_held_out_accuracy(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows("documents")}
    predictions = collect_rows(jobs.languages(spark, sample_folder()))
    assert len(predictions) == len(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_small_model_respects_max_features(spark):
    rows = [(doc["lang"], doc["text"]) for doc in read_sample_rows("documents")]
    model = fit_language_id_model(
        make_training_documents(spark, rows[:800]),
        rows_per_language=20,
        max_features=2000,
    )
    assert 0 < len(model.features) <= 2000
    predictions = collect_rows(
        identify_languages(make_training_documents(spark, rows[800:]), model)
    )
    assert sum(row[1] == lang for row, (lang, _) in zip(predictions, rows[800:])) > 190


def test_handles_edge_cases_and_empty_input(spark):
    model = fit_language_id_model(make_training_documents(spark))
    docs = make_documents(
        spark,
        make_rows_with_duplicates(
            [*EDGE_CASE_TEXTS, "z" * 300_000 + " die Katze" * 50_000]
        ),
    )
    predictions = collect_rows(identify_languages(docs, model))
    undetermined = [
        doc_id for doc_id, *prediction in predictions if prediction == ["und", 0, 0]
    ]
    assert undetermined == [0, 1, 2, 3, 11]
    assert predictions[9] == (9, "en", 0, 0) and predictions[-1][:3] == (None, "de", 1)
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    empty_model_predictions = identify_languages(
        docs, fit_language_id_model(make_training_documents(spark, []))
    )
    assert set(collect_rows(empty_model_predictions.drop("doc_id"))) == {("und", 0, 0)}
