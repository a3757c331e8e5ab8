from __future__ import annotations

from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from tellerhouse.llm import jobs, jobs_sql
from tellerhouse.llm.jaccard import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents,
    make_rows_with_duplicates,
    random_text,
    sample_folder,
    query_sample_data,
)
from tests.support.banks import assert_same_rows, collect_rows


def reference_jaccard_join(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> tuple[list, list, list]:
    """Compute members, links and connected components by brute-force pairwise comparison."""

    def build_shingles(text: str | None) -> frozenset:
        words = ascii_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return frozenset(tuple(words[start : start + shingle_size]) for start in starts)

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    canonical_ids = {}
    for doc_id, shingles in shingle_sets:
        if shingles:
            canonical_ids.setdefault(shingles, doc_id)
    links = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in links:
        low, high = sorted([roots[a], roots[b]])
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    members = [
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets
    ]
    return (
        members,
        links,
        [(doc_id, n, roots[canonical_id]) for doc_id, n, canonical_id in members],
    )


def apply_random_edits(
    rng: Random, text: str, num_edits: int, vocab_size: int = 10**9
) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        replacement = random_text(rng, rng.randint(0, 1), vocab_size).split()
        words[pos : pos + rng.randint(0, 1)] = replacement
    return " ".join(words)


@pytest.mark.parametrize(("size", "threshold"), [(4, "0.85"), (1, "0.6")])
def test_near_duplicate_chains_match_brute_force(spark, cramped, size, threshold):
    rng = Random(size)
    shared_prefix = random_text(rng, 60)
    texts = [random_text(rng, rng.randint(1, 90), 40) for _ in range(12)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(0, 12))}" for _ in range(30)
    ]
    # These two share 17 of 20 four-word shingles, which is exactly the threshold.
    texts += [" ".join(map(str, range(length))) for length in (20, 23)]
    for _ in range(400):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2), 40))
    long_text = random_text(rng, 30_000)
    rows = make_rows_with_duplicates(
        [
            *EDGE_CASE_TEXTS,
            "X",
            "TWO words",
            "two words two",
            long_text,
            long_text + " end",
            *texts,
        ]
    )
    members, links, components = reference_jaccard_join(rows, size, Fraction(threshold))
    assert len(links) > 200 and any(link[2] == float(threshold) for link in links)
    join = JaccardJoin.of(
        make_documents(cramped if size > 1 else spark, rows), size, float(threshold)
    )
    assert_same_rows(join.members(), members)
    assert_same_rows(join.links(), links)
    assert_same_rows(join.components(), components)


def test_verification_count_is_linear_for_matching_and_non_matching_groups(
    spark, monkeypatch
):
    rng = Random(7)
    verified_pairs = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        results = original_verify(join, pairs)
        verified_pairs.extend(frozenset(row[:2]) for row in collect_rows(results))
        return results

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    original = random_text(rng, 300)
    near_duplicates = [apply_random_edits(rng, original, 3) for _ in range(1500)]
    # Any two of these differ in at least eight positions, putting them just below the threshold.
    template = [f"t{i}" for i in range(300)]
    near_misses = []
    for first, step in product(range(11), repeat=2):
        positions = {
            60 * part + 5 + 5 * ((first + step * part) % 11) for part in range(5)
        }
        words = [
            f"{first}.{step}" if pos in positions else word
            for pos, word in enumerate(template)
        ]
        near_misses.append(" ".join(words))
    components = JaccardJoin.of(
        make_documents(spark, enumerate(near_misses + near_duplicates))
    ).components()
    assert all(
        root == min(doc_id, len(near_misses))
        for doc_id, _, root in collect_rows(components)
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * len(near_duplicates)


def test_near_dedup_matches_sql_on_sample_data(spark):
    assert_same_rows(
        jobs.run_near_dedup(spark, sample_folder()),
        query_sample_data(jobs_sql.NEAR_DEDUP_SQL),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    components = JaccardJoin.of(make_documents(spark, rows)).components()
    assert_same_rows(components, [(doc_id, 0, doc_id) for doc_id, _ in rows])
