"""Ragged array and hashing utilities for NumPy and Arrow code that runs on executors."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

MEGABYTE = 1 << 20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 4 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``column``. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = find_run_starts(offsets(sizes)[:-1] // target_bytes)
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


@cache
def settle_worker() -> None:
    """Exclude existing objects, mostly modules, from garbage collection. Runs once per process.

    Spark runs the collector after every task and would otherwise rescan them each time. Frozen
    objects are still freed by reference counting, and newer objects are collected as usual.
    """
    gc.collect()
    gc.freeze()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because each may be large."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers and return the sorted values and their stable argsort.

    Each value is packed with its index so that NumPy's faster default sort can be used. Values too
    wide to pack are presorted by their high bits, which usually leaves little work for the slower
    stable sort.
    """
    index_bits = len(values).bit_length()
    overflow_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 63, 0)
    packed = (values >> overflow_bits).astype(np.int64, copy=False)
    packed <<= index_bits
    packed |= np.arange(len(values))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    if not overflow_bits:
        packed >>= index_bits
        return packed, order
    values = values[order]
    refined_order = np.argsort(values, kind="stable")
    return values[refined_order], order[refined_order]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Uses NumPy's stable sort for values up to 16 bits, where it runs in linear time.
    """
    if int(values.max(initial=0)) < 1 << 16:
        return np.argsort(values.astype(np.uint16), kind="stable")
    return stable_sort(values)[1]


def groups(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct non-negative integer, in ascending order of value."""
    order = stable_argsort(values)
    return np.split(order, find_run_starts(values[order]))[1:]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ values >> 31


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a non-negative 63-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))
    return (hashes >> 1).astype(np.int64)


def dictionary_encode_non_empty(
    string_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode string lists, returning list lengths, indices and the dictionary.

    Empty strings are excluded from the lengths and indices.
    """
    flat = string_lists.flatten()
    encoded = flat.dictionary_encode()
    is_non_empty = pc.binary_length(flat).to_numpy() > 0
    lengths = np.diff(offsets(is_non_empty)[offsets(list_lengths(string_lists))])
    return lengths, encoded.indices.to_numpy()[is_non_empty], encoded.dictionary


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and ``offsets`` of non-null strings."""
    strings = strings.cast(pa.large_string())
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)


class ChunkEncoder:
    """Converts non-null texts to token ids, encoding each distinct chunk only once.

    ``find_split_points`` takes the texts' UTF-8 bytes and returns positions where splitting does
    not change the tokenization. The first chunks seen, which include the frequent ones, are cached
    across batches.
    """

    _REMEMBERED_BYTES = 12 * MEGABYTE

    def __init__(
        self,
        find_split_points: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
    ):
        self._find_cuts = find_split_points
        self._encode = encode
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = to_utf8_buffers(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[bounds] = is_split_point[self._find_cuts(data)] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = to_string_array(data, split_points).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(split_points, bounds)]
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[pc.index_in(self._chunks, chunks).fill_null(-1)] = np.arange(
            len(self._chunks)
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode(chunks.take(misses))])
        if self._chunks.nbytes + self._ids.nbytes < self._REMEMBERED_BYTES:
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, chunks.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])
