"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenizes each document and stores it with its token offset within its partition. A
prefix sum over the partition totals converts these to global offsets, and the second pass splits
the token stream at multiples of the sequence length. No tokens are shuffled, and only the last
sequence can be short.
"""

from __future__ import annotations

import json
import os
import sys
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct, transform
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tellerhouse.llm.arrays import (
    MEGABYTE,
    ChunkEncoder,
    to_list_array,
    to_string_array,
    split_batches_by_size,
    list_lengths,
    offsets,
    run_ids_from_lengths,
    concat_ranges,
    find_run_starts,
    to_utf8_buffers,
)
from tellerhouse.llm.tables import Batches, map_batches, store, texts

SEQUENCE_LENGTH = 1024

_WORDS_PER_CALL = 256
# One sample from each of the four character classes that byte-level BPE pre-tokenizes by.
_CHAR_CLASS_SAMPLES = "\ta1!"
_SPACE, _UNKNOWN = 0, len(_CHAR_CLASS_SAMPLES)
_CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
# This byte never occurs in UTF-8 and maps to itself in a byte-level vocabulary.
_SEPARATOR = "\xff"

_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "partition", "before", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document within a sequence.

    Each document is encoded with the given ``tokenizers`` file and terminated with ``eos_id``, for
    a total of ``doc_tokens`` tokens. A piece holds ``length`` tokens from position ``start`` in the
    document and is placed at ``offset`` in ``sequence_id``. Its ``ids`` are little-endian 32-bit
    integers. Input order is preserved.

    A null or empty text produces only the EOS token. Every row is packed, even if its ID is null or
    duplicated, and long texts span as many sequences as needed.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    tokenize = partial(_tokenize_batches, tokenizer_json, eos_id, id_dtype)
    tokenized_df = store(map_batches(texts(docs), tokenize, _DOCUMENT_SCHEMA), "tokens")
    partition_totals = dict(
        sorted(tokenized_df.groupBy("partition").sum("doc_tokens").collect())
    )
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    return map_batches(
        tokenized_df,
        partial(_split_into_sequences, partition_offsets, length, id_dtype),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Group pieces by ``sequence_id`` into an ``ids`` array and the piece ``boundaries``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """

    @arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        def pad(parts: list[bytes]) -> np.ndarray:
            ids = np.frombuffer(b"".join(parts), "<i4")
            pad_length = 0 if len(ids).bit_count() == 1 else length - len(ids)
            return np.pad(ids, (0, pad_length), constant_values=pad_id)

        return pa.array(
            [pad(parts) for parts in sequences.to_pylist()], pa.list_(pa.int32())
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("pieces.ids").alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize_batches(
    tokenizer_json: str, eos_id: int, id_dtype: np.dtype, batches: Batches
) -> Batches:
    # Each task has one core, and every extra thread would allocate its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode, tokenizer)
    if _can_split_at_word_boundaries(tokenizer):
        word_encoder = _WordEncoder(tokenizer)
        encode = ChunkEncoder(word_encoder.ends, word_encoder.encode)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in split_batches_by_size(batches, "text", 2 * MEGABYTE):
        ids = encode(batch["text"])
        doc_lengths = list_lengths(ids)
        stream = np.insert(
            ids.flatten().to_numpy().astype(id_dtype), offsets(doc_lengths)[1:], eos_id
        )
        bounds = offsets(doc_lengths + 1)
        position_columns = [
            [partition_id] * len(batch),
            token_offset + bounds[:-1],
            np.diff(bounds),
        ]
        yield pa.record_batch(
            [batch["doc_id"], *position_columns, _as_binary(stream, bounds)],
            _DOCUMENT_SCHEMA,
        )
        token_offset += bounds[-1]


def _can_split_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether text can safely be split at word boundaries, as in standard byte-level BPE."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and required_config.items() <= config.items()
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class _WordEncoder:
    """Encodes text word by word, producing the same token IDs as encoding the whole text."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._widths = _widths(tokenizer)
        self._model = (
            Tokenizer(tokenizer.model)
            if _separator_prevents_merges(tokenizer)
            else None
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._inseparable = np.zeros((256, 256), bool)
        for token in _CONTRACTIONS + self._added:
            for pair in pairwise(token.encode()):
                self._inseparable[pair] = True
        self._ascii_kinds = bytes(map(self._kind, range(128))).ljust(256)
        self._wide_kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def ends(self, data: np.ndarray) -> np.ndarray:
        """Return the end offsets of letter, digit or symbol runs and of single newlines after them."""
        char_classes = self._kinds(data)
        may_end = char_classes != _SPACE
        may_end[1:] |= may_end[:-1] & (data[1:] == ord("\n"))
        ends = (
            np.flatnonzero(may_end[:-1] & (char_classes[:-1] != char_classes[1:])) + 1
        )
        return ends[~self._inseparable[data[ends - 1], data[ends]]]

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words, skipping pre-tokenization where possible.

        Pre-tokenization costs more than the BPE merges, and few words need it.
        """
        if self._model is None:
            return self._split_and_merge(words)
        needs_split = self._needs_splitting(words)
        unsplit_ids = _encode_words(self._model, words.filter(~needs_split))
        indices = (
            np.where(
                needs_split,
                len(unsplit_ids) + np.cumsum(needs_split),
                np.cumsum(~needs_split),
            )
            - 1
        )
        return pa.concat_arrays(
            [unsplit_ids, self._split_and_merge(words.filter(needs_split))]
        ).take(indices)

    def _needs_splitting(self, words: pa.Array) -> np.ndarray:
        """Flag words with an added token or mixed character classes, ignoring a leading space."""
        data, bounds = to_utf8_buffers(words)
        starts = bounds[:-1]
        class_changes = np.zeros(len(data) + 1, bool)
        class_changes[find_run_starts(self._kinds(data))] = True
        class_changes[starts] = class_changes[starts + (data[starts] == ord(" "))] = (
            False
        )
        needs_split = np.logical_or.reduceat(class_changes, starts)
        for token in self._added:
            needs_split |= np.asarray(pc.match_substring(words, token))
        return needs_split

    def _split_and_merge(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words at safe boundaries, encode them in bulk, and regroup the IDs by word."""
        data, bounds = to_utf8_buffers(words)
        is_chunk_boundary = ~np.isin(bounds, self.ends(data))
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids = _encode(
            self._tokenizer, to_string_array(data, bounds[is_chunk_boundary])
        ).values
        return to_list_array(ids, np.searchsorted(offsets(self._widths[ids]), bounds))

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of a UTF-8 buffer."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = data > 0x7F
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._wide_kinds[code_points] == _UNKNOWN]
        ):
            self._wide_kinds[code_point] = self._kind(code_point)
        char_classes[non_ascii] = np.repeat(
            self._wide_kinds[code_points],
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point using the tokenizer, whose Unicode version may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return next(
            i
            for i, char in enumerate(_CHAR_CLASS_SAMPLES)
            if len(pre_tokenize(char + chr(code_point))) == 1
        )


def _separator_prevents_merges(tokenizer: Tokenizer) -> bool:
    """Check whether separator-delimited words encode the same as they do individually."""
    model = tokenizer.model
    return (
        isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and [token for token in tokenizer.get_vocab() if _SEPARATOR in token]
        == [_SEPARATOR]
    )


def _widths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level tokenizer, indexed by token ID."""
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    byte_lengths = np.array([len(token or "") for token in tokens])
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    def encode_text(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    return pa.array(list(map(encode_text, strings.to_pylist())), pa.list_(pa.int32()))


def _encode_words(model: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in bulk using only the byte-level model, with a separator after each word."""
    data, bounds = to_utf8_buffers(words)
    alphabet = np.array(sorted(map(ord, ByteLevel.alphabet())))
    byte_to_unicode = np.arange(256, dtype="<u2")
    byte_to_unicode[~np.isin(byte_to_unicode, alphabet)] = alphabet[alphabet > 0xFF]
    text = (
        byte_to_unicode[np.insert(data, bounds[1:], ord(_SEPARATOR))]
        .tobytes()
        .decode("utf-16-le")
    )
    starts = (bounds[:-1] + np.arange(len(words)))[::_WORDS_PER_CALL]
    chunks = pa.array(
        [text[start:end] for start, end in pairwise([*starts, len(text)])]
    )
    ids = _encode(model, chunks).values.to_numpy()
    ends = np.flatnonzero(ids == model.token_to_id(_SEPARATOR))
    return to_list_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    )


def _split_into_sequences(
    partition_offsets: dict, length: int, id_dtype: np.dtype, batches: Batches
) -> Batches:
    for batch in split_batches_by_size(batches, "ids"):
        doc_lengths = batch["doc_tokens"].to_numpy()
        base_offsets = [
            partition_offsets[partition_id]
            for partition_id in batch["partition"].to_pylist()
        ]
        doc_starts = base_offsets + batch["before"].to_numpy()
        doc_ends = doc_starts + doc_lengths
        first_sequence_ids = doc_starts // length
        n_pieces = (doc_ends - 1) // length - first_sequence_ids + 1
        row_ids = run_ids_from_lengths(n_pieces)
        sequence_ids = concat_ranges(first_sequence_ids, n_pieces)
        piece_starts = np.maximum(doc_starts[row_ids], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[row_ids], (sequence_ids + 1) * length) - piece_starts
        )
        stream = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype).astype(
            "<u4"
        )
        pieces = {
            "doc_id": batch["doc_id"].take(row_ids),
            "start": piece_starts - doc_starts[row_ids],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[row_ids],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "ids": _as_binary(stream, offsets(piece_lengths)),
        }
        yield pa.record_batch(pieces, schema=_PIECE_SCHEMA)


def _as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
