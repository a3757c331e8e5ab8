"""Distributed counts and lookups for one key per corpus word, using a few bytes per key.

Stored as Spark rows, n-grams are many times the size of their corpus. Here each row is instead a
*block* holding a few megabytes of documents. A block deduplicates its keys and sends one compressed
message to each hash *shard*, so even a hot key reaches its shard only once per block. Responses
preserve request order, so they omit the keys. Blocks and shards are bounded in size; only their
number grows with the corpus.

With very many shards, these messages would be nearly empty, so they are routed through relays.
Each relay merges the messages from a subset of senders for a range of shards and repartitions them
into narrower ranges. This limits each sender and receiver to roughly fan-out messages, and the hop
count grows logarithmically with corpus size: one up to 300 million words, three for 80 trillion.

Keys are rows of a non-negative integer matrix, and values are rows of any numeric matrix.
One exchange can serve multiple tables, identified by integer IDs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellerhouse.llm.arrays import (
    split_batches_by_size,
    iter_rows,
    hash_strings,
    mix64,
    dictionary_encode_non_empty,
    offsets,
    run_ids_from_lengths,
    find_run_starts,
    settle_worker,
    stable_argsort,
    stable_sort,
)
from tellerhouse.llm.tables import Batches, get_block_bytes, map_batches, texts

# Larger shards, like larger blocks, produce fewer, larger rows but need more memory per task.
KEYS_PER_SHARD_SETTING = "spark.tellerhouse.shardKeys"
FAN_OUT_SETTING = "spark.tellerhouse.fanOut"

_DEFAULT_KEYS_PER_SHARD = 600_000
_DEFAULT_FAN_OUT = 512

_WORD_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "n_keys": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "indices": pa.binary(),
        "hashes": pa.binary(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "table": pa.int32(),
        "shard": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_ROUTING_COLUMNS = ["table", "shard"]
SHARD_SCHEMA = _MESSAGE_SCHEMA.remove(_MESSAGE_SCHEMA.get_field_index("block"))

# Yields a block's entries per table: table ID, keys, and values to sum (or None to count).
EntryExtractor = Callable[[dict], Iterable[tuple[int, np.ndarray, np.ndarray | None]]]
# Yields the keys that a block looks up in each table.
KeyExtractor = Callable[[dict], Iterable[tuple[int, np.ndarray]]]


def pack(matrix: np.ndarray) -> bytes:
    """Serialize a vector or matrix in the narrowest dtype that fits, compressed by byte plane."""
    return _pack_parts(matrix, offsets([len(matrix)]))[0]


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack`` into a matrix, widening integers to 64 bits."""
    return _unpack_parts([packed])[0]


def pack_keys(keys: np.ndarray) -> bytes:
    """Serialize sorted keys, delta-encoding the first column."""
    return _pack_key_parts(keys, offsets([len(keys)]))[0]


def unpack_keys(packed: bytes) -> np.ndarray:
    return _unpack_key_parts([packed])[0]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and each input key's index into them.

    The sort is skipped if the keys are already in order.
    """
    codes = keys[:, 0]
    for column in keys.T[1:]:
        base = int(column.max(initial=0)) + 1
        if int(codes.max(initial=0)) * base >= 1 << 62:
            codes = distinct(codes[:, None])[1].astype(np.int64)
        codes = codes * base + column
    if (codes[1:] >= codes[:-1]).all():
        if (codes[1:] != codes[:-1]).all():
            return keys, np.arange(len(keys), dtype=np.int32)
        order = np.arange(len(keys))
    else:
        codes, order = stable_sort(codes)
    starts = find_run_starts(codes)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = run_ids_from_lengths(np.diff(starts, append=len(keys)))
    return keys.take(order[starts], axis=0), inverse


def aggregate_keys(
    keys: np.ndarray, values: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, their sums (counts if ``values`` is None), and inverse indices."""
    keys, inverse = distinct(keys)
    if values is None:
        return keys, np.bincount(inverse)[:, None], inverse
    sums = np.column_stack([np.bincount(inverse, column) for column in values.T])
    return keys, sums.astype(values.dtype), inverse


def build_word_blocks(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into blocks, lowercasing ASCII letters and splitting on ASCII whitespace.

    Each block holds the ``hashes`` of its distinct words, its text as ``indices`` into them, and
    each document's word count. Materialize the result before use to keep block IDs stable.
    """
    max_block_bytes = get_block_bytes(docs_df)

    def tokenize_batches(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            split_batches_by_size(batches, "text", max_block_bytes), first_block_id
        ):
            tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            lengths, indices, vocabulary = dictionary_encode_non_empty(tokens)
            packed = [
                pack(array) for array in (lengths, indices, hash_strings(vocabulary))
            ]
            row = [
                block_id,
                len(indices) + len(lengths),
                batch["doc_id"].to_pylist(),
                *packed,
            ]
            yield pa.record_batch([[value] for value in row], _WORD_BLOCK_SCHEMA)

    return map_batches(texts(docs_df), tokenize_batches, _WORD_BLOCK_SCHEMA)


def estimate_num_shards(blocks_df: DataFrame) -> int:
    """Estimate the shard count for materialized word blocks, at one key per word and document."""
    keys_per_shard = int(
        blocks_df.sparkSession.conf.get(
            KEYS_PER_SHARD_SETTING, str(_DEFAULT_KEYS_PER_SHARD)
        )
    )
    return (blocks_df.agg(F.sum("n_keys")).first()[0] or 0) // keys_per_shard + 1


class _ShuffleHop(NamedTuple):
    """One shuffle step, which routes each key to the range of ``stride`` shards that owns it.

    Senders are spread over ``stride`` relays per range. With a stride of 1, the shard itself receives.
    """

    shards: int
    stride: int

    def deal(
        self, sender_id: int, keys: np.ndarray
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Hash-partition keys. Return receiver IDs, key indices by receiver, and partition bounds."""
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = mix64(hashes + column.astype(np.uint64))
        range_ids = (hashes % self.shards).astype(np.int32) // self.stride
        relay_offset = int(mix64(np.array([sender_id]))[0]) % self.stride
        sizes = np.bincount(range_ids)
        non_empty = np.flatnonzero(sizes)
        return (
            (non_empty * self.stride + relay_offset).tolist(),
            stable_argsort(range_ids),
            offsets(sizes[non_empty]),
        )


class LookupResponses:
    """Lookup responses addressed to a single block or relay."""

    def __init__(self, responses: pa.Table, hop: _ShuffleHop, requester_id: int):
        routing_keys = zip(*(responses[name].to_pylist() for name in _ROUTING_COLUMNS))
        self._replies = dict(zip(routing_keys, responses["values"].to_pylist()))
        self._deal = partial(hop.deal, requester_id)

    def get(
        self, table: int, keys: np.ndarray, width: int = 1, kind: type = int
    ) -> np.ndarray:
        """Return each key's values, or zeros if missing. ``keys`` must exactly match the request."""
        keys, inverse = distinct(keys)
        shard_ids, order, bounds = self._deal(keys)
        responses = [self._replies.get((table, shard_id)) for shard_id in shard_ids]
        values = np.zeros((len(keys), width), kind)
        if any(responses):
            has_response = np.repeat(
                [response is not None for response in responses], np.diff(bounds)
            )
            values[order[has_response]] = _unpack_parts(filter(None, responses))[0]
        return values.take(inverse, axis=0)


def sum_by_key(
    blocks_df: DataFrame,
    entries: EntryExtractor,
    shards: int,
    finalize: Callable[[int, np.ndarray], np.ndarray] = lambda shard_id, sums: sums,
) -> DataFrame:
    """Sum values by key and apply ``finalize`` to the sums, returning one row per table and shard."""

    def reduce_shard(messages: pa.Table) -> pa.Table:
        table, shard_id = _address(messages)
        keys, sums, *_ = _merge_messages(messages)
        return pa.table(
            [[table], [shard_id], [pack_keys(keys)], [pack(finalize(shard_id, sums))]],
            SHARD_SCHEMA,
        )

    messages_df = _route_messages(blocks_df, entries, _plan_hops(blocks_df, shards))[-1]
    return messages_df.groupBy(_ROUTING_COLUMNS).applyInArrow(
        reduce_shard, from_arrow_schema(SHARD_SCHEMA)
    )


def count_keys(
    blocks_df: DataFrame, extract_keys: KeyExtractor, shards: int
) -> DataFrame:
    """Return responses that give each block the counts of its keys across all blocks."""

    def count_in_shard(requests: pa.Table) -> pa.Table:
        _, counts, inverse, bounds = _merge_messages(requests)
        return _replies(requests, counts.take(inverse, axis=0), bounds)

    hops = _plan_hops(blocks_df, shards)
    *relay_dfs, requests_df = _route_messages(blocks_df, _counted(extract_keys), hops)
    responses_df = requests_df.groupBy(_ROUTING_COLUMNS).applyInArrow(
        count_in_shard, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return _route_responses(responses_df, relay_dfs, hops)


def lookup_keys(
    blocks_df: DataFrame, extract_keys: KeyExtractor, shards: int, tables_df: DataFrame
) -> DataFrame:
    """Look up each block's keys in tables built by ``sum_by_key`` and return the responses."""

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(requests) or not len(shard):
            return _MESSAGE_SCHEMA.empty_table()
        shard_values = unpack(shard["values"][0].as_py())
        requested_keys, bounds = _unpack_key_parts(requests["keys"].to_pylist())
        keys, inverse = distinct(
            np.concatenate([unpack_keys(shard["keys"][0].as_py()), requested_keys])
        )
        values = np.zeros((len(keys), shard_values.shape[1]), shard_values.dtype)
        values[inverse[: len(shard_values)]] = shard_values
        return _replies(
            requests, values.take(inverse[len(shard_values) :], axis=0), bounds
        )

    hops = _plan_hops(blocks_df, shards)
    *relay_dfs, requests_df = _route_messages(
        blocks_df, _counted(extract_keys), hops, with_values=False
    )
    cogrouped = requests_df.groupBy(_ROUTING_COLUMNS).cogroup(
        _realias_columns(tables_df).groupBy(_ROUTING_COLUMNS)
    )
    return _route_responses(
        cogrouped.applyInArrow(lookup_in_shard, from_arrow_schema(_MESSAGE_SCHEMA)),
        relay_dfs,
        hops,
    )


def receive(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    shards: int,
    process_block: Callable[[dict, LookupResponses], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup each block with its responses and return the rows produced by ``process_block``."""
    first_hop = _plan_hops(blocks_df, shards)[0]

    def process_group(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        return process_block(
            block, LookupResponses(responses, first_hop, block["block"])
        )

    cogrouped = (
        _realias_columns(blocks_df)
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(process_group, from_arrow_schema(schema))


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references when cogrouping with a derived DataFrame."""
    return rows.toDF(*rows.columns)


def _counted(extract_keys: KeyExtractor) -> EntryExtractor:
    return lambda block: ((table, keys, None) for table, keys in extract_keys(block))


def _plan_hops(blocks_df: DataFrame, shards: int) -> list[_ShuffleHop]:
    """Plan the fewest hops that the fan-out limit allows, using the same fan-out for each."""
    max_fan_out = max(
        int(blocks_df.sparkSession.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT))), 2
    )
    num_hops = next(n for n in count(1) if max_fan_out**n >= shards)
    fan_out = next(n for n in count(1) if n**num_hops >= shards)
    return [_ShuffleHop(shards, fan_out**power) for power in reversed(range(num_hops))]


def _route_messages(
    blocks_df: DataFrame,
    entries: EntryExtractor,
    hops: list[_ShuffleHop],
    with_values: bool = True,
) -> list[DataFrame]:
    """Return the messages for each hop, where ``shard`` is the receiver and ``block`` the sender."""

    def build_messages(
        hop: _ShuffleHop, table: int, sender_id: int, keys: np.ndarray, sums: np.ndarray
    ) -> pa.Table:
        receiver_ids, order, bounds = hop.deal(sender_id, keys)
        n = len(receiver_ids)
        packed_keys = _pack_key_parts(keys.take(order, axis=0), bounds)
        packed_values = (
            _pack_parts(sums.take(order, axis=0), bounds) if with_values else [None] * n
        )
        return pa.table(
            [[table] * n, receiver_ids, [sender_id] * n, packed_keys, packed_values],
            _MESSAGE_SCHEMA,
        )

    def emit_messages(batches: Batches) -> Batches:
        settle_worker()
        for block in iter_rows(batches):
            for table, keys, values in entries(block):
                keys, sums, _ = aggregate_keys(keys, values)
                yield from build_messages(
                    hops[0], table, block["block"], keys, sums
                ).to_batches()

    def make_relay(hop: _ShuffleHop) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: build_messages(
            hop, *_address(messages), *_merge_messages(messages)[:2]
        )

    hop_dfs = [map_batches(blocks_df, emit_messages, _MESSAGE_SCHEMA)]
    for hop in hops[1:]:
        # Response routing reads these messages again and reuses this shuffle.
        hop_dfs[-1] = hop_dfs[-1].repartition(*_ROUTING_COLUMNS)
        hop_dfs.append(
            hop_dfs[-1]
            .groupBy(_ROUTING_COLUMNS)
            .applyInArrow(make_relay(hop), from_arrow_schema(_MESSAGE_SCHEMA))
        )
    return hop_dfs


def _route_responses(
    responses_df: DataFrame, relay_dfs: list[DataFrame], hops: list[_ShuffleHop]
) -> DataFrame:
    """Route shard responses back through the relays, each of which responds to its own senders."""
    if not relay_dfs:
        return responses_df

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return _MESSAGE_SCHEMA.empty_table()
        (table, relay_id), sample_values = _address(requests), unpack(
            responses["values"][0].as_py()
        )
        keys, _, inverse, bounds = _merge_messages(requests)
        values = LookupResponses(responses, hops[-1], relay_id).get(
            table, keys, sample_values.shape[1], sample_values.dtype
        )
        return _replies(requests, values.take(inverse, axis=0), bounds)

    cogrouped = (
        _realias_columns(relay_dfs[-1])
        .groupBy(_ROUTING_COLUMNS)
        .cogroup(responses_df.groupBy("table", "block"))
    )
    forwarded_df = cogrouped.applyInArrow(
        forward_responses, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return _route_responses(forwarded_df, relay_dfs[:-1], hops[:-1])


def _address(messages: pa.Table) -> list[int]:
    return [messages[name][0].as_py() for name in _ROUTING_COLUMNS]


def _merge_messages(messages: pa.Table) -> tuple[np.ndarray, ...]:
    """Merge messages, returning distinct keys, their sums, inverse indices and message bounds."""
    keys, bounds = _unpack_key_parts(messages["keys"].to_pylist())
    packed_values = messages["values"].drop_null().to_pylist()
    return (
        *aggregate_keys(
            keys, _unpack_parts(packed_values)[0] if packed_values else None
        ),
        bounds,
    )


def _replies(requests: pa.Table, values: np.ndarray, bounds: np.ndarray) -> pa.Table:
    routing_arrays = [requests[name] for name in (*_ROUTING_COLUMNS, "block")]
    return pa.table(
        [*routing_arrays, [None] * len(requests), _pack_parts(values, bounds)],
        _MESSAGE_SCHEMA,
    )


def _pack_parts(matrix: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialize each row slice. There are many small slices, so they share a dtype and compressor."""
    matrix = matrix[:, None] if matrix.ndim == 1 else matrix
    if matrix.dtype.kind != "f":
        matrix = matrix.astype(np.min_scalar_type(matrix.max(initial=0)))
    planes = np.ascontiguousarray(matrix).view(np.uint8).T
    header = bytes([ord(matrix.dtype.char), matrix.shape[1]])
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        header + compress(np.ascontiguousarray(planes[:, start:end]).tobytes())
        for start, end in pairwise(bounds.tolist())
    ]


def _unpack_parts(parts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one or more parts, returning the concatenated rows and each part's bounds."""
    decompress = zstandard.ZstdDecompressor().decompress
    matrices = []
    for packed in parts:
        dtype, width = np.dtype(chr(packed[0])), packed[1]
        planes = np.frombuffer(decompress(packed[2:]), np.uint8).reshape(
            width * dtype.itemsize, -1
        )
        matrices.append(np.ascontiguousarray(planes.T).view(dtype))
    matrix = np.concatenate(matrices)
    bounds = offsets([len(part) for part in matrices])
    return (matrix if matrix.dtype.kind == "f" else matrix.astype(np.int64)), bounds


def _pack_key_parts(keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    previous = np.concatenate(([0], keys[:, 0]))
    previous[bounds] = 0
    return _pack_parts(
        np.column_stack([keys[:, 0] - previous[:-1], keys[:, 1:]]), bounds
    )


def _unpack_key_parts(parts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    keys, bounds = _unpack_parts(parts)
    # The prefix sum over all parts may overflow, but the subtraction cancels the wraparound.
    prefix_sums = offsets(keys[:, 0])
    keys[:, 0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return keys, bounds
