from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length

from tellerhouse.llm import jobs, jobs_sql
from tellerhouse.llm.cuckoo import CuckooFilter, FilterOverflowError, probe_and_insert
from tellerhouse.llm.dedup import DigestIndex, find_exact_duplicates, sha256
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_rows_with_duplicates,
    random_text,
    sample_folder,
    query_sample_data,
)
from tests.support.banks import assert_same_rows, collect_rows


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    groups = [
        (ids, min(set(ids) - {None}, default=None)) for ids in ids_by_text.values()
    ]
    return [
        (member_id, min_id, len(ids), member_id == min_id)
        for ids, min_id in groups
        for member_id in ids
    ]


def count_filled_slots(index: DigestIndex) -> int:
    filters = [
        CuckooFilter.from_bytes(content) for _, content in collect_rows(index.filters)
    ]
    return sum(np.count_nonzero(cuckoo.table) for cuckoo in filters)


def test_filter_contains_remaining_keys_with_few_false_positives():
    keys = np.arange(200_000)
    cuckoo = CuckooFilter.holding(keys[:100_000])
    cuckoo.delete(keys[:50_000])
    hits = CuckooFilter.from_bytes(cuckoo.to_bytes()).contains(keys)
    assert hits[50_000:100_000].all() and hits.sum() < 50_030
    with pytest.raises(FilterOverflowError):
        CuckooFilter(16).insert(keys[:65])
    with pytest.raises(KeyError):
        CuckooFilter().delete(keys[:1])


def test_probe_and_insert_detects_every_duplicate():
    keys = np.random.default_rng(3).integers(30_000, size=50_000)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    hits = probe_and_insert(keys)
    assert hits[is_duplicate].all() and hits[~is_duplicate].sum() < 30


def test_exact_dedup_matches_sql_on_sample_data(spark):
    assert_same_rows(
        jobs.run_exact_dedup(spark, sample_folder()),
        query_sample_data(jobs_sql.EXACT_DEDUP_SQL),
    )


def test_groups_edge_cases_and_many_duplicates_despite_hash_collisions(cramped):
    long_text = random_text(Random(4), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n "),
        long_text + ".",
        "a b",
        "a  b",
        " a b",
        "a c",
    ]
    rows = make_rows_with_duplicates([*texts, *["popular"] * 200, "last"])
    length_index = DigestIndex.empty(
        cramped, 2, lambda text: sha256(length(text).cast("string"))
    )
    groups = length_index.insert(make_documents(cramped, rows)).groups()
    assert_same_rows(groups.drop("digest"), reference_duplicate_groups(rows))


def test_index_supports_inserts_and_deletes_after_reload(spark, tmp_path):
    first_batch = [(i, f"text {i % 15}") for i in range(100, 120)]
    second_batch = [(i, f"text  {i % 1000}") for i in (3, 4, *range(1010, 1500))]
    index = DigestIndex.empty(spark, shards=2).insert(
        make_documents(spark, first_batch)
    )
    index.save(str(tmp_path))
    after_insert = DigestIndex.load(spark, str(tmp_path)).insert(
        make_documents(spark, second_batch)
    )
    assert_same_rows(
        after_insert.groups().drop("digest"),
        reference_duplicate_groups(first_batch + second_batch),
    )
    assert (count_filled_slots(index), count_filled_slots(after_insert)) == (15, 500)

    deleted_ids = {3, 107, 9999, *range(1400, 1500)}
    after_delete = after_insert.delete(
        make_documents(spark, [(doc_id, None) for doc_id in deleted_ids])
    )
    remaining_rows = [
        row for row in first_batch + second_batch if row[0] not in deleted_ids
    ]
    assert_same_rows(
        after_delete.groups().drop("digest"), reference_duplicate_groups(remaining_rows)
    )
    assert count_filled_slots(after_delete) == 399


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
