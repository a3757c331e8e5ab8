"""Additively homomorphic text fingerprints, based on LtHash (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector of 16-bit integers. A text's fingerprint is the lane-wise
sum of those vectors modulo 2 ** 32. It depends on which paragraphs occur and how often, but not on
their order, and can be updated incrementally from just the edited paragraphs. The extra bits keep
typical sums from overflowing, so the angle between two fingerprints measures paragraph overlap.

Only the hashing runs in Python. The arithmetic uses Spark SQL on integer arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    equal_null,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from tellerhouse.functions.columns import ColumnLike
from tellerhouse.llm.arrays import to_list_array

NUM_LANES = 256

_MODULUS = 1 << 32
_PARAGRAPHS_PER_SUM = 4096


def fingerprint(text: ColumnLike, num_lanes: int = NUM_LANES) -> Column:
    """Compute a text's fingerprint, hashing each non-empty line verbatim as a paragraph.

    Null or empty text yields an all-zero fingerprint.
    """

    @arrow_udf("array<int>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), num_lanes), np.int32)
        for total, content in zip(sums, texts.cast(pa.large_binary())):
            paragraphs = filter(None, (content.as_py() or b"").split(b"\n"))
            for batch in batched(paragraphs, _PARAGRAPHS_PER_SUM):
                digests = b"".join(
                    [shake_128(paragraph).digest(2 * num_lanes) for paragraph in batch]
                )
                total += (
                    np.frombuffer(digests, "<i2")
                    .reshape(-1, num_lanes)
                    .sum(0, np.int32)
                )
        return to_list_array(sums.ravel(), np.arange(len(texts) + 1) * num_lanes)

    return hash_texts(text)


def add_fingerprint(base: ColumnLike, delta: ColumnLike) -> Column:
    """Return the fingerprint ``base`` after adding the paragraphs represented by ``delta``."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract_fingerprint(base: ColumnLike, delta: ColumnLike) -> Column:
    """Return the fingerprint ``base`` after removing the paragraphs represented by ``delta``."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def cosine_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts from their fingerprints.

    Returns exactly 1 for equal fingerprints and 0 if only one text is empty. Otherwise the
    estimate has a standard error of at most ``1 / sqrt(num_lanes)``.
    """
    cosine = try_divide(_dot(left, right), sqrt(_dot(left, left) * _dot(right, right)))
    clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(equal_null(left, right), 1.0).otherwise(clipped)


def aggregate_fingerprints(
    df: DataFrame, group_cols: Sequence[str], fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Combine fingerprints into one per group, such as a source or a corpus.

    Lanes are summed independently with map-side partial aggregation, so groups can be any size.
    """
    lanes_df = df.select(
        struct(*group_cols).alias("group"),
        posexplode(fingerprint_col).alias("lane", "value"),
    )
    lane_sum = _wrap_to_int32(F.sum(col("value").cast("decimal(28)")))
    sums_df = lanes_df.groupBy("group", "lane").agg(lane_sum.alias("value"))
    ordered_values = sort_array(collect_list(struct("lane", "value")))["value"]
    return (
        sums_df.groupBy("group")
        .agg(ordered_values.alias(fingerprint_col))
        .select("group.*", fingerprint_col)
    )


def _wrap_to_int32(value: Column) -> Column:
    half_modulus = _MODULUS // 2
    return (pmod(value + half_modulus, lit(_MODULUS)) - half_modulus).cast("int")


def _dot(left: ColumnLike, right: ColumnLike) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
