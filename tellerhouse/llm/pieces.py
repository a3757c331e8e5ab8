"""SentencePiece encoding via suffix array matching, and the corresponding decoding.

The distinct words in a batch are concatenated and indexed. A binary search finds the occurrences
of each piece, which form the edges of a lattice. The edges are sorted by position and relaxed for
all words at once.

For a unigram model, the edge weight is the piece's log probability. A BPE model has no such
weights, but its encoding is the only path on which no adjacent pieces would merge across their
boundary (Berglund and van der Merwe, 2023), so each edge is either allowed or disallowed. In both
cases the ids match those of the ``sentencepiece`` library, which is used here only to load the
model and normalise text.
"""

from __future__ import annotations

from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from tellerhouse.llm.arrays import (
    ChunkEncoder,
    to_list_array,
    split_batches_by_size,
    groups,
    list_lengths,
    offsets,
    find_run_starts,
    stable_argsort,
)
from tellerhouse.llm.suffix_array import SuffixArray
from tellerhouse.llm.tables import Batches, map_batches, texts

# SentencePiece's whitespace marker.
_SPACE = "▁"
_IDS_PER_DECODE = 1 << 21
_VECTORIZED_STEPS = 64

_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "lossless": pa.bool_()}
)
_DECODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenise each document, returning ``doc_id``, ``ids`` and a ``lossless`` round-trip flag.

    The round trip is lossy if normalisation changes the text or the text contains U+2581. Null or
    empty text produces no token ids. Document ids may be null or duplicated. The model must be a
    BPE or unigram model without user-defined symbols.
    """
    codec = Codec(Path(model_file).read_bytes())

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            ids = codec.encode(batch["text"])
            lossless = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch([batch["doc_id"], ids, lossless], _ENCODED_SCHEMA)

    return map_batches(texts(docs), encode_batches, _ENCODED_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Control ids and nulls are skipped, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id fails the job.
    """
    codec = Codec(Path(model_file).read_bytes())

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            splits = find_run_starts(
                offsets(list_lengths(batch["ids"]))[:-1] // _IDS_PER_DECODE
            )
            for start, end in pairwise([*splits, len(batch)]):
                doc_ids, ids = batch[start:end].columns
                yield pa.record_batch([doc_ids, codec.decode(ids)], _DECODED_SCHEMA)

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), array_compact("ids").alias("ids")
    )
    return map_batches(ids_df, decode_batches, _DECODED_SCHEMA)


class Codec:
    """Encodes and decodes Arrow arrays using a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(len(model)))
        pieces = model.id_to_piece(all_ids)
        scores = model.get_score(all_ids)
        is_byte = np.array(model.is_byte(all_ids))
        is_control = model.is_control(all_ids)
        is_special = (
            is_byte | is_control | model.is_unknown(all_ids) | model.is_unused(all_ids)
        )
        normal_ids = sorted(
            np.flatnonzero(~is_special).tolist(), key=lambda id_: len(pieces[id_])
        )
        self._lattice = _Lattice({pieces[id_]: scores[id_] for id_ in normal_ids})
        self._ids = np.array([*normal_ids, model.unk_id()], np.int32)
        self._byte_ids = np.flatnonzero(is_byte).astype(np.int32)
        self._by_words = not any(
            _SPACE in pieces[id_].lstrip(_SPACE) for id_ in normal_ids
        )
        self._encode_normal = ChunkEncoder(self._word_starts, self._encode_words)

        surfaces = [piece.replace(_SPACE, " ").encode() for piece in pieces]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for id_ in np.flatnonzero(is_control):
            surfaces[id_] = b""
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._silent = np.array(is_control)
        adds_space = model.normalize("a").startswith(_SPACE)
        self._has_added_space = np.array(
            [adds_space and piece[0] == _SPACE for piece in pieces]
        )

    def encode(self, text: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            [self._model.normalize(doc) for doc in text.to_pylist()], pa.string()
        )
        return self._encode_normal(normalised)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        lengths = list_lengths(ids)
        non_control = ~self._silent[flat_ids]
        flat_ids = flat_ids[non_control]
        bounds = offsets(non_control)[offsets(lengths)]
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), bounds), pa.scalar(b"")
        )
        prefix_lengths = np.append(self._has_added_space[flat_ids], False)[
            bounds[:-1]
        ].tolist()
        decoded = [
            content[prefix_length:].decode(errors="replace")
            for content, prefix_length in zip(joined.to_pylist(), prefix_lengths)
        ]
        return pa.array(decoded, pa.string())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start of each run of spaces, or no offsets if a piece can span words."""
        first, second, third = _SPACE.encode()
        spaces = np.flatnonzero((data == first) & self._by_words)
        spaces = spaces[(data[spaces + 1] == second) & (data[spaces + 2] == third)]
        return spaces[np.diff(spaces, prepend=0) != 3]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        joined = "".join(word + " " for word in words.to_numpy(zero_copy_only=False))
        bounds = offsets(pc.utf8_length(words).to_numpy() + 1)
        symbols = _text_to_symbols(joined)
        symbols[bounds[1:] - 1] = 0
        starts, pieces = self._lattice.best_path(symbols)
        ids = self._ids[pieces]
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        repeats = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            fallback_bytes = [
                joined[start].encode() for start in starts[unk_indices].tolist()
            ]
            repeats[unk_indices] = [len(char_bytes) for char_bytes in fallback_bytes]
            ids = np.repeat(ids, repeats)
            ids[ids == self._model.unk_id()] = self._byte_ids[
                list(b"".join(fallback_bytes))
            ]
        else:
            repeats[unk_indices[1:][np.diff(starts[unk_indices]) == 1]] = 0
            ids = np.repeat(ids, repeats)
        return to_list_array(ids, offsets(repeats)[np.searchsorted(starts, bounds)])


def _text_to_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4") + 1


class _Lattice:
    """Segments text into pieces, given a piece-to-score mapping ordered shortest piece first.

    The index after the last piece is a sentinel for both an unknown character and no piece.
    """

    def __init__(self, scores: dict[str, float]):
        self._none = len(scores)
        self._lengths = np.array([*map(len, scores), 1], np.int32)
        width = self._lengths.max()
        self._patterns = np.zeros((len(scores), width), np.int32)
        self._patterns[np.arange(width) < self._lengths[:-1, None]] = _text_to_symbols(
            "".join(scores)
        )
        self._scores = np.array([*scores.values(), min(scores.values()) - 10])
        # A BPE model scores its pieces by negated rank, and a unigram model by log probability.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._merges = _MergeCache(scores) if is_bpe else None

    def best_path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and index of each piece on the Viterbi path of zero-terminated words."""
        pieces, starts = self._edges(symbols)
        ends = starts + self._lengths[pieces]
        # Every path visits positions that no edge spans, so segments between them are independent.
        positions = np.arange(len(symbols) + 1, dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        segment_starts = np.maximum.accumulate(np.where(is_boundary, positions, 0))

        best_score = np.full(len(positions), -inf)
        last_piece = np.full(len(positions), self._none, np.int32)
        max_depth = self._patterns.shape[1] + _VECTORIZED_STEPS
        depths = (ends - segment_starts[starts]).clip(max=max_depth)
        for edge_indices in groups(depths):
            start = starts[edge_indices]
            end = ends[edge_indices]
            piece = pieces[edge_indices]
            if depths[edge_indices[0]] == max_depth:
                self._relax_in_turn(start, end, piece, best_score, last_piece)
                break
            is_first = is_boundary[start]
            weights = self._weights(
                np.where(is_first, self._none, last_piece[start]), piece
            )
            path_scores = np.where(is_first, 0, best_score[start]) + weights
            np.maximum.at(best_score, end, path_scores)
            is_best = path_scores == best_score[end]
            last_piece[end[is_best]] = piece[is_best]

        on_path = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary[1:] & (symbols > 0)) + 1
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._lengths[last_piece[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        ends = np.flatnonzero(on_path)
        return ends - self._lengths[last_piece[ends]], last_piece[ends]

    def _relax_in_turn(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        best_score: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        """Relax the remaining edges sequentially; very long words are too rare to vectorise."""
        order = stable_argsort(ends)
        best_score = memoryview(best_score)
        last_piece = memoryview(last_piece)
        scores = memoryview(self._scores)
        for start, end, piece in zip(
            *[memoryview(arr[order]) for arr in (starts, ends, pieces)]
        ):
            if self._merges is None:
                score = best_score[start] + scores[piece]
            else:
                score = (
                    best_score[start]
                    if self._merges[last_piece[start] << 32 | piece]
                    else -inf
                )
            if score >= best_score[end]:
                best_score[end], last_piece[end] = score, piece

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces, starts = SuffixArray(symbols, self._patterns.shape[1]).find(
            self._patterns
        )
        is_unknown = symbols > 0
        is_unknown[starts[self._lengths[pieces] == 1]] = False
        unk_starts = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(np.full_like(unk_starts, self._none), pieces), np.append(
            unk_starts, starts
        )

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merges is None:
            return self._scores[pieces]
        pairs = pa.array(
            prev_pieces.astype(np.int64) << 32 | pieces
        ).dictionary_encode()
        allowed = [self._merges[pair] for pair in pairs.dictionary.to_numpy().tolist()]
        return np.where(allowed, 0, -inf)[pairs.indices.to_numpy()]


class _MergeCache(dict):
    """Caches whether two pieces can be adjacent in BPE output, keyed by ``left << 32 | right``."""

    _MAX_REMEMBERED = 1 << 20

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores, self._names = scores, list(scores)
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    def __missing__(self, pair: int) -> bool:
        if len(self) > self._MAX_REMEMBERED:
            self.clear()
        left, right = divmod(pair, 1 << 32)
        self[pair] = right == len(self._names) or (
            self._history(right)[-1][1] == self._names[right]
            and (left == len(self._names) or self._stay_apart(left, right))
        )
        return self[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between the two pieces.

        Replays both pieces' merges, highest score first and leftmost on ties.
        """
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_score, _, tail), (right_score, head, _) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_states)
            else:
                right_score, head, _ = next(right_states)

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge states as (next merge score, first symbol, last symbol)."""
        if piece not in self._histories:
            symbols, states = list(self._names[piece]), []
            while not states or states[-1][0] > -inf:
                scores = [
                    self._scores.get(a + b, -inf) for a, b in pairwise(symbols)
                ] or [-inf]
                best_idx = scores.index(max(scores))
                states.append((scores[best_idx], symbols[0], symbols[-1]))
                symbols[best_idx : best_idx + 2] = [
                    "".join(symbols[best_idx : best_idx + 2])
                ]
            self._histories[piece] = states
        return self._histories[piece]
