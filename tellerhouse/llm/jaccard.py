"""Exact Jaccard similarity join on word shingles, based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008).

Shingles are counted across the corpus and sorted by ascending frequency. Two similar sets must
share a shingle in their short prefixes, so documents whose prefix shingles are all unique are
pruned early. The rest are deduplicated by shingle set and joined on prefix shingles using the
length and positional filters. Each candidate pair then goes through the suffix filter and is
verified once. The join also applies a bitmap filter (Sandes, Teodoro and Melo, 2020) so that large
clusters of texts just below the threshold do not inflate the number of candidate pairs.

Each shingle is encoded as an integer *token*, with its log frequency in the high bits and its
56-bit hash in the low bits, so sorting tokens puts the rarest shingles first.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tellerhouse.llm.arrays import (
    split_batches_by_size,
    mix64,
    offsets,
    concat_ranges,
    find_run_starts,
)
from tellerhouse.llm.exchange import (
    LookupResponses,
    count_keys,
    receive,
    estimate_num_shards,
    unpack,
    build_word_blocks,
)
from tellerhouse.llm.tables import (
    Batches,
    broadcast_if_small,
    join_lookup,
    map_batches,
    get_shuffle_partitions,
    salt_column,
    store,
    stored_for_now,
)
from tellerhouse.operators.graph import connected_components

_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 4
_TOP_CLASS = 127
# Counter collisions only overestimate shingle frequencies, so they never cause a missed match.
_COUNTERS_PER_SHARD = 1 << 28
_SUFFIX_FILTER_DEPTH = 2
_BITMAP_WORDS = 8
_POSTINGS_PER_TILE = 128
_PAIRS_PER_POSTING = 4

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
        "bitmap": pa.list_(pa.int64()),
    }
)
_PAIR_SIMILARITY_SCHEMA = pa.schema(
    {"a": pa.binary(), "b": pa.binary(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join where documents *match* if their similarity is at least the threshold.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size
    produces one shingle. A null text or one without words produces none and never matches. Each
    row is processed independently, even if its ID is null or duplicated.
    """

    rows: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, words: int = 5, threshold: float = 0.8) -> JaccardJoin:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        with stored_for_now(build_word_blocks(docs), "words") as blocks:
            shards = estimate_num_shards(blocks)
            responses = count_keys(
                blocks,
                lambda block: [
                    (0, _to_counter_keys(_hash_shingles(block, words), shards))
                ],
                shards,
            )
            build_sets = partial(_order_rarest_first, words, exact_threshold, shards)
            rows = store(
                receive(blocks, responses, shards, build_sets, _SHINGLE_SET_SCHEMA),
                "shingles",
            )
        agg_exprs = [
            first(name, True).alias(name) for name in rows.drop("doc_id", "set").columns
        ]
        sets = rows.filter(isnotnull("set")).groupBy("set")
        sets = store(sets.agg(F.min("doc_id").alias("first_id"), *agg_exprs), "sets")
        return cls(
            rows.select("doc_id", col("size").alias("n_shingles"), "set"),
            sets,
            exact_threshold,
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (its set's minimum ID)."""
        return self._per_row(self.sets.select("set", "first_id"), "class_id")

    def links(self) -> DataFrame:
        """Return ``class_a``, ``class_b`` and ``similarity`` for all matches of distinct sets."""
        postings = self._postings(self._own_labels())
        indexed = postings.filter(col("reach") >= col("size"))
        matches = self._verify(
            _generate_candidate_pairs(indexed, postings, self.threshold)
        ).dropna()
        for side, other_side in ("ab", "ba"):
            ids = self.sets.select(
                col("set").alias(side), col("first_id").alias(f"id_{side}")
            )
            matches = join_lookup(matches, ids, side, other_side)
        sorted_ids = array_sort(array("id_a", "id_b"))
        return matches.select(
            sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b"), "similarity"
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ID in its
        connected component.

        Pairs already known to be connected are skipped, so a cluster of near-duplicates costs
        about one comparison per member. Sets share a label only if they are connected. For each
        token, one pivot is compared with the sets that have other labels, and this repeats while
        it prunes enough pairs. A final pass probes with every set outside the token's most common
        label, so no match is missed.
        """
        labels = self._own_labels()
        verdicts = []
        prev_num_pairs = inf
        for iteration in count():
            postings = self._postings(labels)
            tokens = store(_find_cross_label_tokens(postings, iteration), "tokens")
            num_pairs, num_postings = tokens.agg(
                F.sum("pairs"), F.sum("postings")
            ).first()
            if not num_pairs:
                break
            is_last = (
                iteration > 0
                and not _PAIRS_PER_POSTING * num_postings
                < num_pairs
                < prev_num_pairs / 2
            )
            probes = (
                _filter_non_max_label_postings(postings, tokens)
                if is_last
                else tokens.select("token", "pivot.*")
            )
            candidates = _generate_candidate_pairs(probes, postings, self.threshold)
            verdicts.append(
                self._verify(reduce(_filter_unverified_pairs, verdicts, candidates))
            )
            labels = _propagate_min_labels(labels, verdicts[-1])
            prev_num_pairs = num_pairs
            if is_last:
                break
        if verdicts:
            cross_label_edges = store(
                _get_cross_label_edges(labels, reduce(DataFrame.union, verdicts)),
                "bridges",
            )
            if not cross_label_edges.isEmpty():
                labels = _relabel(labels, connected_components(cross_label_edges))
        members = self.sets.select("set", "first_id").join(
            broadcast_if_small(labels), "set"
        )
        min_ids = store(
            members.groupBy("label").agg(F.min("first_id").alias("first_id")), "firsts"
        )
        min_ids = store(
            join_lookup(labels, min_ids, "label", "set").drop("label"), "components"
        )
        return self._per_row(min_ids, "component_id")

    def _own_labels(self) -> DataFrame:
        return self.sets.select("set", col("set").alias("label"))

    def _per_row(self, min_ids: DataFrame, output_col: str) -> DataFrame:
        rows = join_lookup(self.rows, min_ids, "set", "doc_id")
        return rows.select(
            "doc_id", "n_shingles", coalesce("first_id", "doc_id").alias(output_col)
        )

    def _postings(self, labels: DataFrame) -> DataFrame:
        """Build the inverted index, with one row per set and prefix token.

        ``reach`` is the maximum size of a set that can match using only this and later tokens.
        Two sets pass the length and positional filters if neither size exceeds the other's reach.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        shared = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator} + size(prefix) - 1"
        )
        max_match_size = expr(
            f"(shared - place) * {numerator + denominator} div {numerator} - size"
        )
        return (
            self.sets.join(broadcast_if_small(labels), "set")
            .select(
                "*",
                shared.alias("shared"),
                posexplode("prefix").alias("place", "token"),
            )
            .select(
                "token",
                "set",
                "label",
                "size",
                max_match_size.alias("reach"),
                "shared",
                "bitmap",
            )
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's ``similarity``, which is null if below the threshold.

        The candidates for set ``a`` are salted into tiles. Each tile is streamed against a single
        copy of that set.
        """
        pairs = pairs.withColumn("tile", salt_column(pairs, "b"))
        required_sets = pairs.select(
            "a", "tile", explode(array("a", "b")).alias("set")
        ).distinct()
        tiles = (
            self.sets.select(
                "set", "size", F.size("prefix").alias("n_prefix"), "tokens"
            )
            .join(broadcast_if_small(store(required_sets, "candidates")), "set")
            .repartition("a", "tile")
            .sortWithinPartitions("a", "tile", col("set") != col("a"))
        )
        return store(
            map_batches(
                tiles, partial(_verify_pairs, self.threshold), _PAIR_SIMILARITY_SCHEMA
            ),
            "verdicts",
        )


def _hash_shingles(block: dict, words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes for each document in a block."""
    lengths = unpack(block["lengths"])[:, 0]
    starts = offsets(lengths + words)[:-1]
    padded = np.zeros(lengths.sum() + words * len(lengths), np.uint64)
    padded[concat_ranges(starts, lengths)] = unpack(block["hashes"])[
        unpack(block["indices"])[:, 0], 0
    ]
    hashes = np.zeros(len(padded) - words, np.uint64)
    for offset in range(words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    hashes = (hashes >> (64 - _HASH_BITS)).astype(np.int64)
    ends = starts + np.maximum(lengths - words + 1, np.minimum(lengths, 1))
    sets = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [shingles[find_run_starts(shingles)] for shingles in sets]


def _to_counter_keys(sets: list[np.ndarray], shards: int) -> np.ndarray:
    return np.concatenate(sets)[:, None] % (shards * _COUNTERS_PER_SHARD)


def _order_rarest_first(
    words: int,
    threshold: Fraction,
    shards: int,
    block: dict,
    responses: LookupResponses,
) -> pa.Table:
    """Build one row per document, with its tokens sorted by ascending frequency.

    Only shingles that also occur elsewhere are stored, once per distinct set in each block. The
    ``set`` key is prefixed with the mean rarity of its shingles, so the smallest key in a cluster
    of near-duplicates belongs to its most representative member.
    """
    sets = _hash_shingles(block, words)
    frequencies = responses.get(0, _to_counter_keys(sets, shards))[:, 0]
    sizes = [len(shingles) for shingles in sets]
    rows, seen = [], set()
    for doc_id, shingles, start in zip(block["doc_ids"], sets, offsets(sizes)):
        size = len(shingles)
        rows.append({"doc_id": doc_id, "size": size})
        counts = frequencies[start : start + size]
        shared = np.flatnonzero(counts > 1)
        n_prefix = len(shared) - ceil(threshold * size) + 1
        if size and n_prefix > 0:
            freq_classes = (np.log2(counts[shared]) * _CLASSES_PER_DOUBLING).astype(
                np.int64
            )
            freq_classes = freq_classes.clip(max=_TOP_CLASS)
            tokens = np.sort(freq_classes << _HASH_BITS | shingles[shared])
            rarity = ((_TOP_CLASS * size - int(freq_classes.sum())) << 16) // size
            key = rows[-1]["set"] = rarity.to_bytes(3) + xxh3_128_digest(shingles)[:13]
            if key not in seen:
                seen.add(key)
                rows[-1] |= {"prefix": tokens[:n_prefix], "tokens": tokens.tobytes()}
                rows[-1]["bitmap"] = _build_bitmap(tokens)
    return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)


def _build_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap signature in which each token toggles one bit."""
    n_bits = 64 * _BITMAP_WORDS
    return np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def _find_cross_label_tokens(postings: DataFrame, iteration: int) -> DataFrame:
    """Find tokens that may still yield cross-label matches, each with its most common label.

    The smaller set of a matching pair has ``reach >= size``, so only such sets can be pivots. The
    first iteration picks the most representative one. Later iterations pick pseudo-randomly,
    which favours large clusters.
    """
    sample_key = xxhash64("set", lit(iteration)) if iteration else lit(0)
    posting = struct(sample_key.alias("lot"), "set", "label", "size", "reach")
    by_label = postings.groupBy("token", "label").agg(
        F.count("*").alias("postings"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min(when(col("reach") >= col("size"), posting)).alias("pivot"),
    )
    total = F.sum("postings")
    return (
        by_label.groupBy("token")
        .agg(
            total.alias("postings"),
            ((total - F.max("postings")) * total.cast("double")).alias("pairs"),
            F.max(struct("postings", "label"))["label"].alias("majority"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.min("pivot").alias("pivot"),
        )
        .filter((col("pairs") > 0) & isnotnull("pivot"))
    )


def _join_on_token(postings: DataFrame, other_df: DataFrame) -> DataFrame:
    """Run a salted join on ``token``, deriving the tile count from its encoded frequency."""
    frequency = F.pow(2.0, shiftright("token", _HASH_BITS) / _CLASSES_PER_DOUBLING)
    num_tiles = least(
        F.ceil(frequency / _POSTINGS_PER_TILE), lit(get_shuffle_partitions(postings))
    )
    salted = postings.withColumn("tile", pmod(xxhash64("set"), num_tiles))
    replicated = other_df.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    return salted.join(replicated, ["token", "tile"])


def _passes_length_filter(size_col: str, reach_col: str) -> Column:
    return (col("size") <= col(reach_col)) & (col(size_col) <= col("reach"))


def _filter_non_max_label_postings(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    bounds = tokens.select("token", "majority", "least_size", "most_reach")
    is_candidate = (col("label") != col("majority")) & _passes_length_filter(
        "least_size", "most_reach"
    )
    return (
        _join_on_token(postings, bounds).filter(is_candidate).select(postings.columns)
    )


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    """Check that a lower bound on the symmetric difference still allows a match.

    The bound is the number of corpus-unique shingles plus the bitmaps' Hamming distance.
    """
    numerator, denominator = threshold.as_integer_ratio()
    bitmap = col("bitmap")
    probe_bitmap = col("probe.bitmap")
    total_size = col("size") + col("probe.size")
    unshared = total_size - col("shared") - col("probe.shared")
    differing_bits = (
        bit_count(bitmap[i].bitwiseXOR(probe_bitmap[i])) for i in range(_BITMAP_WORDS)
    )
    return sum(differing_bits, unshared) * (denominator + numerator) <= total_size * (
        denominator - numerator
    )


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs of probe set ``a`` and set ``b`` that pass the filters.

    Pivots generate few pairs, so they omit bitmaps to avoid shuffling those of the postings.
    """
    bitmap_filter = (
        _passes_bitmap_filter(threshold) if "bitmap" in probes.columns else lit(True)
    )
    probes = probes.select(
        "token", struct(*probes.drop("token").columns).alias("probe")
    )
    return (
        _join_on_token(postings, probes)
        .filter(col("label") != col("probe.label"))
        .filter(_passes_length_filter("probe.size", "probe.reach") & bitmap_filter)
        .groupBy(*_canonical_pair("set", "probe.set"))
        .agg(bool_or(col("probe.set") < col("set")).alias("low_probes"))
        .withColumn("a", when(col("low_probes"), col("low")).otherwise(col("high")))
        .withColumn("b", when(col("low_probes"), col("high")).otherwise(col("low")))
    )


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ]


def _filter_unverified_pairs(pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return pairs.join(
        verdicts.select(_canonical_pair("a", "b")), ["low", "high"], "left_anti"
    )


def _verify_pairs(threshold: Fraction, batches: Batches) -> Batches:
    probe = None
    for batch in split_batches_by_size(batches, "tokens"):
        verdicts = []
        for row in batch.to_pylist():
            if row["set"] == row["a"]:
                probe = row
            else:
                similarity = _jaccard_similarity(probe, row, threshold)
                verdicts.append(
                    {"a": row["a"], "b": row["set"], "similarity": similarity}
                )
        yield pa.RecordBatch.from_pylist(verdicts, _PAIR_SIMILARITY_SCHEMA)


def _jaccard_similarity(left: dict, right: dict, threshold: Fraction) -> float | None:
    total_size = left["size"] + right["size"]
    min_overlap = ceil(total_size * threshold / (1 + threshold))
    x, y = (np.frombuffer(side["tokens"], np.int64) for side in (left, right))
    prefix_end = min(x[left["n_prefix"] - 1], y[right["n_prefix"] - 1])
    i = x.searchsorted(prefix_end, "right")
    j = y.searchsorted(prefix_end, "right")
    overlap = _count_overlap(x[:i], y[:j])
    if overlap + _overlap_bound(x[i:], y[j:], _SUFFIX_FILTER_DEPTH) < min_overlap:
        return None
    overlap += _count_overlap(x[i:], y[j:])
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def _count_overlap(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def _overlap_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted arrays.

    Both are split recursively at the same token. Each part's overlap is at most the length of its
    shorter side.
    """
    if not (depth and len(x) and len(y)):
        return min(len(x), len(y))
    mid = len(y) // 2
    lo, hi = x.searchsorted([y[mid], y[mid] + 1])
    left_bound = _overlap_bound(x[:lo], y[:mid], depth - 1)
    return left_bound + hi - lo + _overlap_bound(x[hi:], y[mid + 1 :], depth - 1)


def _get_cross_label_edges(labels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return label edges ``(a, b)`` for matches between sets with different labels."""
    edges = verdicts.dropna()
    for side, other_side in ("ab", "ba"):
        edges = join_lookup(edges, labels.toDF(side, f"label_{side}"), side, other_side)
    edges = edges.select(col("label_a").alias("a"), col("label_b").alias("b"))
    return edges.filter(col("a") != col("b"))


def _propagate_min_labels(labels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Replace each label with the minimum probe label among its edges, which may be its own."""
    endpoints = _get_cross_label_edges(labels, verdicts).select(
        explode(array("a", "b")).alias("label"), "a"
    )
    return _relabel(labels, endpoints.groupBy("label").agg(F.min("a")))


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        labels, store(label_mapping.toDF("label", "new"), "hooks"), "label", "set"
    )
    return store(
        joined.select("set", coalesce("new", "label").alias("label")), "labels"
    )
