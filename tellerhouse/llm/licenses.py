"""Fuzzy matching of short license notices.

A phrase allowing k edits is split into k + 1 seeds, at least one of which must match exactly. A
single Aho-Corasick pass finds all seeds, so the much slower fuzzy matcher of the ``regex`` library
only runs on a small window around each hit. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tellerhouse.llm.arrays import split_batches_by_size
from tellerhouse.llm.tables import Batches, map_batches, texts


class LicenseNotice(NamedTuple):
    """A labelled phrase and the maximum Levenshtein distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


CORE_NOTICES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)
NOTICES = (
    *CORE_NOTICES,
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "public domain", 1),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# UTF-8 byte translation table that lowercases A-Z and replaces word separators with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "excerpt": pa.string(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license notice ``matches`` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters. Phrases match whole words,
    ignoring ASCII case and differences in separators. Each match contains the index of its first
    ``word``, its ``label``, ``phrase`` and ``edits``, and the ``excerpt`` between the code point
    offsets ``start`` and ``end``. All exact matches are returned; overlapping fuzzy matches are
    deduplicated to the one with the fewest edits.

    Null or empty texts have no words and no matches. IDs may be null or duplicated.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalize_text(notice.phrase).strip()):
            raise ValueError(f"{notice} needs more characters than edits")

    def scan_batches(batches: Batches) -> Batches:
        scanner = _NoticeScanner(notices)
        for batch in split_batches_by_size(batches, "text"):
            word_counts, matches = zip(*map(scanner.scan, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], word_counts, matches], _RESULT_SCHEMA
            )

    return map_batches(texts(docs), scan_batches, _RESULT_SCHEMA)


class _MatchSpan(NamedTuple):
    start: int
    end: int
    edits: int


def _normalize_text(text: str) -> str:
    """Lowercase ASCII letters and join the words with single spaces, adding one at each end."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class _NoticeScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._phrases = {
            notice: _normalize_text(notice.phrase)[1:-1] for notice in notices
        }
        self._patterns = {
            notice: [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in self._phrases.items()
        }
        self._seeds = ahocorasick.Automaton()
        for notice, phrase in self._phrases.items():
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, end - 1)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        candidates = defaultdict(set)
        for position, seeds in self._seeds.iter(normalized) if self._phrases else ():
            for notice, position_in_phrase in seeds:
                candidates[notice].add(position - position_in_phrase)
        matches = sorted(
            (span, notice)
            for notice, starts in candidates.items()
            for span in _select_best_spans(
                span
                for start in starts
                for span in self._verify(normalized, notice, start)
            )
        )
        return normalized.count(" ") - 1, (
            list(_map_to_original_offsets(text, normalized, matches)) if matches else []
        )

    def _verify(
        self, normalized: str, notice: LicenseNotice, start: int
    ) -> list[_MatchSpan]:
        """Return the matches with the fewest edits near a candidate start offset."""
        margin = notice.max_edits + 1
        window = max(start - margin, 0), start + len(self._phrases[notice]) + margin
        for edits, pattern in enumerate(self._patterns[notice]):
            matches = list(pattern.finditer(normalized, *window, overlapped=True))
            if matches:
                return [
                    _MatchSpan(match.start() + 1, match.end() - 1, edits)
                    for match in matches
                ]
        return []


def _select_best_spans(spans: Iterable[_MatchSpan]) -> list[_MatchSpan]:
    selected: list[_MatchSpan] = []
    for span in sorted(set(spans)):
        if (
            not selected
            or span.start >= selected[-1].end
            or span.edits == selected[-1].edits == 0
        ):
            selected.append(span)
        elif span.edits < selected[-1].edits:
            selected[-1] = span
    return selected


def _map_to_original_offsets(
    text: str, normalized: str, matches: list[tuple[_MatchSpan, LicenseNotice]]
) -> Iterator[tuple]:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    word_index, prev_start = -1, 0
    for span, notice in matches:
        word_index = word_index + normalized.count(" ", prev_start, span.start)
        prev_start = span.start
        start = word_spans[word_index][0]
        end = word_spans[word_index + normalized.count(" ", span.start, span.end)][1]
        yield word_index, notice.label, notice.phrase, span.edits, start, end, text[
            start:end
        ]
