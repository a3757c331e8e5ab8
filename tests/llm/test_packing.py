from __future__ import annotations

import json
import zlib
from collections import Counter
from pathlib import Path
from random import Random
from string import ascii_lowercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tellerhouse.llm import jobs, packing
from tellerhouse.llm.corpus import resolve_tokenizer_path
from tellerhouse.llm.packing import assemble_sequences, pack_documents
from tellerhouse.llm.stages import BYTE_BPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_rows_with_duplicates,
    random_text,
    sample_folder,
    read_sample_rows,
)
from tests.support.banks import collect_rows
from tests.support.plans import physical_plan


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def sort_and_assert_contiguous(pieces_df, seq_length: int) -> list[dict]:
    """Return the pieces sorted by position, asserting that they are contiguous."""
    rows = sorted(
        pieces_df.toArrow().to_pylist(),
        key=lambda row: (row["sequence_id"], row["offset"]),
    )
    position = 0
    for row in rows:
        assert (row["sequence_id"], row["offset"]) == divmod(position, seq_length)
        assert 0 < row["length"] <= seq_length - row["offset"]
        position += row["length"]
    return rows


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_reassembled_pieces_match_reference_encoding(cramped, name):
    rng = Random(2)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "'s",
        "é",
        "à",
        "7",
        "!",
        " ",
        " ",
        "<|endoftext|>",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = make_rows_with_duplicates(
        [*EDGE_CASE_TEXTS, random_text(rng, 30_000), *fuzz_texts]
    )
    pieces_df = pack_documents(
        make_documents(cramped, rows), resolve_tokenizer_path(name), length=50
    )
    reassembled = []
    for piece in sort_and_assert_contiguous(pieces_df, 50):
        if not piece["start"]:
            reassembled.append([piece["doc_id"]])
        assert piece["start"] == len(reassembled[-1]) - 1
        reassembled[-1] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = zip(rows, reference_token_ids(name, [text for _, text in rows]))
    assert Counter(map(tuple, reassembled)) == Counter(
        (row[0], *ids) for row, ids in expected
    )
    assert "Exchange" not in physical_plan(pieces_df)


def test_sample_checksums_match_reference_encoding(spark):
    docs = read_sample_rows("documents")
    ids = reference_token_ids(BYTE_BPE, [doc["text"] for doc in docs])
    tokens_by_doc_id = {
        doc["doc_id"]: np.array(token_ids, "<u4") for doc, token_ids in zip(docs, ids)
    }
    pieces = sort_and_assert_contiguous(
        jobs.pack_sequences(spark, sample_folder()), 1024
    )
    assert sum(piece["length"] for piece in pieces) == sum(map(len, ids))
    for piece in pieces:
        doc_tokens = tokens_by_doc_id[piece["doc_id"]]
        assert piece["doc_tokens"] == len(doc_tokens)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_tokens[piece["start"] :][: piece["length"]]
        )


@pytest.mark.parametrize(
    ("n_docs", "last"), [(5, [64, 0, 64, 0]), (9, [64, 0] * 3 + [9] * 6)]
)
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, n_docs, last
):
    seq_length = 6 if n_docs == 5 else 12
    docs_df = make_documents(spark, enumerate(["a"] * n_docs))
    sequences_df = assemble_sequences(
        pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE), seq_length),
        seq_length,
        pad_id=9,
    )
    (_, first_ids, boundaries), (_, last_ids, _) = sorted(collect_rows(sequences_df))
    assert (first_ids, last_ids) == ([64, 0] * (seq_length // 2), last)
    assert [boundary["offset"] for boundary in boundaries] == list(
        range(0, seq_length, 2)
    )


def test_handles_empty_input(spark):
    assert pack_documents(
        make_documents(spark, []), resolve_tokenizer_path(BYTE_BPE)
    ).isEmpty()


@pytest.fixture
def definition() -> dict:
    return json.loads(
        Path(resolve_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8")
    )


def assert_task_matches_reference_encoding(
    monkeypatch, definition: dict, *batches: list[str]
) -> None:
    monkeypatch.setattr(
        packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    record_batches = [
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in batches
    ]
    encoded = packing._tokenize_batches(
        json.dumps(definition), 0, np.dtype("<u4"), iter(record_batches)
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for batch in encoded
        for ids in batch["ids"].to_pylist()
    ]
    encode = Tokenizer.from_str(json.dumps(definition)).encode
    texts = [text for batch in batches for text in batch]
    assert actual == [
        [*encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_each_word_is_encoded_once_regardless_of_trailing_punctuation(
    monkeypatch, definition
):
    # The words are synthetic test data.
    rng = Random(3)
    words = ["".join(rng.choices(ascii_lowercase + "ñж語", k=20)) for _ in range(500)]
    texts = [
        "".join(f" {word}{punctuation}" for word in words)
        for punctuation in ",.;:!?»。"
    ]
    original_encode = packing._encode
    char_counts = Counter()

    def encode_spy(tokenizer, strings):
        step = "split" if tokenizer.pre_tokenizer else "merged"
        char_counts[step] += sum(map(len, strings.to_pylist()))
        return original_encode(tokenizer, strings)

    monkeypatch.setattr(packing, "_encode", encode_spy)
    assert_task_matches_reference_encoding(
        monkeypatch, definition, texts[:4], texts[4:]
    )
    assert char_counts.total() < 1.1 * len(" ".join(words).encode())
    assert char_counts["split"] == 0


@pytest.mark.parametrize(
    "variant", ["plain", "added", "single_word", "ignore_merges", "byte_ff"]
)
def test_word_splitting_preserves_token_ids(monkeypatch, definition, variant):
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if variant in ("added", "single_word"):
        token = added_tokens[0] | {"single_word": variant == "single_word"}
        added_tokens += [
            token | {"id": 50257 + n, "content": c}
            for n, c in enumerate(["ll", "7語!"])
        ]
    elif variant == "ignore_merges":
        model.update(ignore_merges=True, merges=model["merges"][:3])
    elif variant == "byte_ff":
        model["vocab"]["a\xff"], added_tokens[0]["id"] = 50256, 50257
        model["merges"].insert(0, ["a", "\xff"])
    # Build synthetic texts from characters and fragments that hit pre-tokenization edge cases.
    fragments = [
        *"   \n\n\t\r\x00\x1c\x85\xa0\u3000'''astmdéÿж語𠜎7²٣!.。\u0301😀",
        "re",
        "ve",
        "ll",
    ]
    fragments += ["<|", "endoftext", "|>", "<|endoftext|>"]
    rng = Random(4)
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    assert_task_matches_reference_encoding(
        monkeypatch, definition, [""], ["'s"], edge_cases, edge_cases, fuzz_texts
    )
