from __future__ import annotations

import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import from_json
from sentencepiece import SentencePieceProcessor

from tellerhouse.llm import jobs
from tellerhouse.llm.corpus import resolve_tokenizer_path
from tellerhouse.llm.pieces import Codec, decode_pieces, encode_pieces
from tellerhouse.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_rows_with_duplicates,
    sample_folder,
    read_sample_rows,
)
from tests.support.banks import assert_same_rows, collect_rows

UNIGRAM, BPE = 1, 2


def toy_model(scores: dict[str, float], model_type: int) -> bytes:
    """Build a synthetic SentencePiece model in protobuf format, without byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    pieces = [
        serialize_piece("<unk>", 0, piece_type=2),
        *map(serialize_piece, scores, scores.values()),
    ]
    return b"".join(pieces) + encode_field(2, bytes([24, model_type]))


def test_suffix_array_finds_all_occurrences():
    rng = np.random.default_rng(5)
    text = rng.choice([0, 1, 1, 1, 1, 70_000], 3000)
    patterns = [
        list(rng.choice([1, 1, 1, 70_000], size % 20 + 1)) for size in range(100)
    ]
    padded_patterns = np.array(
        [pattern + [0] * (20 - len(pattern)) for pattern in patterns]
    )
    symbols = list(text)
    assert set(zip(*SuffixArray(text, 20).find(padded_patterns))) == {
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if symbols[start : start + len(pattern)] == pattern
    }


def test_sample_token_ids_match_sentencepiece(spark):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    expected = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_sample_rows("documents")
    }
    encoded = collect_rows(jobs.run_sentencepiece_tokenization(spark, sample_folder()))
    assert sorted(encoded) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected.items()
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(cramped):
    rng = Random(6)
    model_path = resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    reference = SentencePieceProcessor(model_file=model_path)
    vocab = [
        reference.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(reference))
    ]
    fuzz_texts = ["".join(rng.choices(vocab, k=12)) for _ in range(1500)]
    char_runs = [char * size + "x" for char in " -=a\n" for size in range(1, 40)]
    long_texts = [
        "ab" * 100_000,
        "-" * 1001,
        "international" * 99,
        "long text " * 100_000,
    ]
    rows = make_rows_with_duplicates(
        [*EDGE_CASE_TEXTS, *fuzz_texts, *char_runs, *long_texts, "<s> <0x41>"]
    )
    encoded_df = encode_pieces(make_documents(cramped, rows), model_path)
    assert collect_rows(encoded_df) == [
        (doc_id, reference.encode(text or ""), True) for doc_id, text in rows
    ]
    assert_same_rows(
        decode_pieces(encoded_df, model_path),
        [(doc_id, text or "") for doc_id, text in rows],
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(5))
def test_codec_matches_sentencepiece_on_synthetic_models(kind, seed):
    rng = Random(seed)
    subwords = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    vocab = [
        "▁",
        "a",
        "b",
        "c",
        *[rng.choice(["", "", "▁"]) + subword for subword in subwords],
    ]
    random_score = (
        (lambda: -rng.randint(1, 25)) if kind == BPE else (lambda: -rng.uniform(1, 9))
    )
    model = toy_model(
        {piece: random_score() for piece in [*vocab, "a▁b"][: len(vocab) + seed % 2]},
        kind,
    )
    reference = SentencePieceProcessor(model_proto=model)
    codec = Codec(model)
    texts = ["".join(rng.choices("aaabbbccc  z", k=size % 25)) for size in range(500)]
    texts += [subword * 100 for subword in subwords[:10]]
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        # Unigram scores permutations of the same pieces equally, so rounding breaks the tie.
        normalize = sorted if kind == UNIGRAM else list
        assert normalize(ids) == normalize(reference.encode(text)), text


def test_handles_decoding_and_encoding_edge_cases(spark):
    model_path = resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    word_id, lead_byte_id = SentencePieceProcessor(model_file=model_path).piece_to_id(
        ["▁the", "<0xC3>"]
    )
    docs_df = make_documents(
        spark,
        enumerate([None, f"[1, {word_id}, null, {word_id}, 2]", f"[{lead_byte_id}]"]),
    )
    decoded_df = decode_pieces(
        docs_df.withColumn("ids", from_json("text", "array<long>")), model_path
    )
    assert collect_rows(decoded_df) == [(0, ""), (1, "the the"), (2, "�")]
    assert not encode_pieces(make_documents(spark, [(1, "a▁b")]), model_path).first()[
        "lossless"
    ]
    assert collect_rows(
        encode_pieces(make_documents(spark, [(1, None)]), model_path)
    ) == [(1, [], True)]
    assert decode_pieces(
        encode_pieces(make_documents(spark, []), model_path), model_path
    ).isEmpty()
