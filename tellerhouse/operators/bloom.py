"""A distributed Bloom filter, stored as a table so it need not fit on a single machine.

Each value sets a few bits within one 64-bit word. At three values per word, the false positive
rate is about 0.1%. There are no false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tellerhouse.model import LONG

_VALUES_PER_WORD = 3
_BITS_PER_VALUE = 7


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column's non-null values.

    Returns one row per non-empty word: its index (``word``), its ``bits`` and the total number of
    ``words``.
    """
    non_null = df.filter(isnotnull(column))
    num_words = non_null.count() // _VALUES_PER_WORD + 1
    return non_null.groupBy(_word_index(column, num_words).alias("word")).agg(
        bit_or(_bit_mask(column)).alias("bits"),
        lit(num_words).cast(LONG).alias("words"),
    )


def apply_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Keep the rows whose ``column`` value may be in the Bloom filter."""
    first_row = bloom_filter.first()
    if first_row is None:
        return df.limit(0)
    mask = _bit_mask(column)
    condition = (col("word") == _word_index(column, first_row.words)) & (
        col("bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, condition, "left_semi")


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words))


def _bit_mask(column: str) -> Column:
    """Build a value's 64-bit mask, taking each bit position from six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), column)
    positions = [
        shiftright(second_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_VALUE)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast(LONG), pos.cast("int"))
        for pos in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
