from __future__ import annotations

import subprocess
import sys
from collections import Counter
from random import Random
from textwrap import dedent
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tellerhouse.llm import exchange
from tellerhouse.llm.arrays import offsets, stable_argsort, stable_sort
from tellerhouse.llm.exchange import (
    count_keys,
    distinct,
    pack,
    receive,
    unpack,
    build_word_blocks,
)
from tellerhouse.llm.tables import store
from tests.llm.support import make_documents, random_text
from tests.support.banks import assert_same_rows
from tests.support.plans import physical_plan


def test_wide_keys_round_trip_through_pack_and_distinct():
    rng = np.random.default_rng(10)
    keys = rng.choice(rng.integers(1 << 40, size=6), (500, 4))
    unique, inverse = distinct(unpack(pack(keys)))
    assert (unique == np.unique(keys, axis=0)).all() and (unique[inverse] == keys).all()


@pytest.mark.parametrize("repeats", [1, 3])
def test_distinct_skips_sort_for_presorted_keys(monkeypatch, repeats):
    sort_spy = Mock(wraps=stable_sort)
    keys = np.array([[0, 7], [2, 0], [2, 5], [9, 1]])
    monkeypatch.setattr(exchange, "stable_sort", sort_spy)
    unique, inverse = distinct(keys.repeat(repeats, axis=0))
    assert np.array_equal(unique, keys) and np.array_equal(
        inverse, np.arange(4).repeat(repeats)
    )
    sort_spy.assert_not_called()


@pytest.mark.parametrize("bits", [3, 16, 17, 53, 54, 63])
def test_sort_is_stable_for_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    high_bits = rng.choice([0, 1 << bits - 1, (1 << bits) - 4], 1000)
    values = high_bits + rng.integers(4, size=1000)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert np.array_equal(
        stable_sort(values), [np.sort(values), stable_argsort(values)]
    )


def test_worker_gc_skips_loaded_modules_but_collects_new_garbage():
    script = """
        import gc, weakref
        from tellerhouse.llm.arrays import settle_worker

        tracked = len(gc.get_objects())
        settle_worker()
        assert len(gc.get_objects()) < tracked / 100

        def cycle(): ...
        cycle.itself, alive = cycle, weakref.ref(cycle)
        settle_worker()
        del cycle
        gc.collect()
        assert alive() is None
    """
    subprocess.run([sys.executable, "-c", dedent(script)], check=True, timeout=120)


def test_batched_and_per_part_key_packing_are_compatible():
    int64_max = (1 << 63) - 1
    rows = [
        [],
        [[5, 1], [int64_max, 0]],
        [[int64_max - 1, 300], [int64_max, 2]],
        [],
        [[0, 0], [0, 4]],
        [],
    ]
    parts = [np.array(part, np.int64).reshape(-1, 2) for part in rows]
    keys = np.concatenate(parts)
    bounds = offsets([len(part) for part in parts])
    packed = exchange._pack_key_parts(keys, bounds)
    assert [exchange.unpack_keys(part).tolist() for part in packed] == rows
    actual_keys, actual_bounds = exchange._unpack_key_parts(
        map(exchange.pack_keys, parts)
    )
    assert np.array_equal(actual_keys, keys) and np.array_equal(actual_bounds, bounds)


def test_multi_hop_exchange_returns_counts_with_bounded_fan_out(cramped):
    def get_word_keys(block: dict) -> list[tuple]:
        return [(0, unpack(block["hashes"])[unpack(block["indices"])[:, 0]])]

    def look_up_counts(block: dict, responses) -> pa.Table:
        return pa.table({"count": responses.get(*get_word_keys(block)[0])[:, 0]})

    rng, shards = Random(12), 50
    texts = [random_text(rng, 100) for _ in range(200)]
    blocks = store(
        build_word_blocks(make_documents(cramped, enumerate(texts))), "words"
    )
    replies = count_keys(blocks, get_word_keys, shards)
    counts = receive(
        blocks, replies, shards, look_up_counts, pa.schema({"count": pa.int64()})
    )
    expected = Counter(" ".join(texts).split())
    assert_same_rows(
        counts.collect(), [(expected[word],) for word in expected.elements()]
    )
    assert "ReusedExchange" in physical_plan(counts)

    messages_by_hop = exchange._route_messages(
        blocks, exchange._counted(get_word_keys), exchange._plan_hops(blocks, shards)
    )
    fan_outs = [
        hop.groupBy("block").count().agg({"count": "max"}).first()[0]
        for hop in messages_by_hop
    ]
    assert fan_outs == [4, 4, 4]
