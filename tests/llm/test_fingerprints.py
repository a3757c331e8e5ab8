from __future__ import annotations

import pytest

from tellerhouse.llm.fingerprints import (
    aggregate_fingerprints,
    subtract_fingerprint,
    fingerprint,
    add_fingerprint,
    cosine_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_rows_with_duplicates,
    reference_fingerprint,
)
from tests.support.banks import collect_rows


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_reference_including_integer_overflow(spark):
    rows = make_rows_with_duplicates(
        [*EDGE_CASE_TEXTS, "again\n" * 300_000, "a\nb\n\na"]
    )
    actual = make_documents(spark, rows).select("doc_id", fingerprint("text", 8))
    assert collect_rows(actual) == [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    assert make_documents(spark, []).select(fingerprint("text")).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    docs = make_documents(
        spark, enumerate(["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC"])
    )
    original, reordered, repeated, changed = collect_rows(
        docs.select(fingerprint("text"))
    )
    assert original == reordered and original not in (repeated, changed)


def test_fingerprint_updates_incrementally_from_changed_paragraphs(spark):
    repeated_text = "again\n" * 100_000
    docs = make_documents(
        spark,
        [(1, repeated_text + "a\nb", "a", repeated_text + "c")],
        ", old string, new string",
    )
    original, removed, added = (fingerprint(name, 8) for name in ("text", "old", "new"))
    updated = docs.select(
        add_fingerprint(subtract_fingerprint(original, removed), added)
    ).first()[0]
    assert updated == reference_fingerprint(2 * repeated_text + "b\nc")


def test_aggregated_fingerprint_covers_all_paragraphs_in_group(spark):
    docs = make_documents(spark, [(1, "a\nb"), (1, "a"), (1, None), (None, "c")])
    aggregated = aggregate_fingerprints(
        docs.withColumn("fingerprint", fingerprint("text", 8)), ["doc_id"]
    )
    expected = {1: reference_fingerprint("a\na\nb"), None: reference_fingerprint("c")}
    assert dict(collect_rows(aggregated)) == expected


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (make_paragraphs(range(100)), make_paragraphs(range(shift, shift + 100)))
        for shift in (0, 10, 50, 100)
    ]
    rows = [(0, *pair) for pair in [*pairs, (None, ""), ("", "a")]]
    docs = make_documents(spark, rows, ", other string")
    similarity = cosine_similarity(fingerprint("text"), fingerprint("other"))
    identical, *shifted, both_empty, one_empty = [
        value for (value,) in collect_rows(docs.select(similarity))
    ]
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert shifted == pytest.approx([0.9, 0.5, 0], abs=0.13)
