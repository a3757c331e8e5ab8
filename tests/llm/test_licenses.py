from __future__ import annotations

from random import Random

import pytest

from tellerhouse.llm import jobs, jobs_sql
from tellerhouse.llm.licenses import LicenseNotice, find_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_rows_with_duplicates,
    random_text,
    sample_folder,
    query_sample_data,
)
from tests.support.banks import assert_same_rows, collect_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_exact_match_positions_agree_with_reference_sql(spark):
    scanned_df = jobs.scan_licenses(spark, sample_folder())
    assert_same_rows(
        scanned_df.select(scanned_df.columns[:6]),
        query_sample_data(jobs_sql.EXACT_NOTICES_SQL),
    )
    labels = {
        label
        for (doc_labels,) in collect_rows(scanned_df.select("labels"))
        for label in doc_labels.split(",")
    }
    assert {"apache", "cc-by", "cc-by-nc", "gpl", "mit", "reserved"} <= labels


def test_min_edit_distance_matches_brute_force(spark):
    rng = Random(1)
    notice = LicenseNotice("reserved", "all rights reserved", 2)

    def make_corrupted_text() -> str:
        # The phrase is corrupted on purpose, with up to four random edits.
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "l", "é", " "])
        return f"{random_text(rng, rng.randint(0, 2))} {''.join(chars)} {random_text(rng, 1)}"

    texts = [make_corrupted_text() for _ in range(500)]
    for doc_id, _, matches in collect_rows(
        find_notices(make_documents(spark, enumerate(texts)), [notice])
    ):
        words = texts[doc_id].split()
        ngrams = [" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j)]
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [match["edits"] for match in matches] == [min_distance] * (
            min_distance <= 2
        ), texts[doc_id]


def test_match_offsets_refer_to_original_text(spark):
    text = (
        "😀 "
        + "filler " * 200_000
        + "(GNU  General\nPublic-Licence) CC BY cc_by; abcc by"
    )
    [(_, n_words, matches)] = collect_rows(
        find_notices(make_documents(spark, [(1, text)]))
    )
    assert n_words == 200_011
    assert [(m["word"], m["label"], m["edits"], m["excerpt"]) for m in matches] == [
        (200_002, "gpl", 1, "General\nPublic-Licence"),
        (200_005, "cc-by", 0, "CC BY"),
        (200_007, "cc-by", 0, "cc_by"),
    ]
    assert all(text[m["start"] : m["end"]] == m["excerpt"] for m in matches)


def test_finds_all_overlapping_exact_matches(spark):
    notices_df = find_notices(
        make_documents(spark, [(1, "la la la la")]), [LicenseNotice("song", "la la", 1)]
    )
    assert [match["word"] for match in notices_df.first()["matches"]] == [0, 1, 2]


def test_handles_edge_cases_and_empty_input(spark):
    results = collect_rows(
        find_notices(make_documents(spark, make_rows_with_duplicates(EDGE_CASE_TEXTS)))
    )
    assert [n_words for _, n_words, _ in results[:6]] == [0, 0, 0, 0, 1, 2]
    assert len(results) == len(EDGE_CASE_TEXTS) + 2 and not any(
        matches for *_, matches in results
    )
    assert find_notices(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_notices(make_documents(spark, []), [LicenseNotice("anything", "ab", 2)])
