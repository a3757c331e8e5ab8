"""String cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, concat_ws, length, lit, nullif

from tellerhouse.functions.columns import ColumnLike, any_of, as_column
from tellerhouse.model import TEXT, TEXT_LIMITS

# The characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnLike) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: ColumnLike) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip whitespace from every string column, preserving nulls and empty strings."""
    return df.withColumns(
        {f.name: strip(f.name) for f in df.schema if f.dataType == TEXT}
    )


def normalize_key(key: ColumnLike) -> Column:
    """Normalize a key of any type to the stripped string used in the warehouse."""
    return strip(as_column(key).cast(TEXT))


def is_blank(text: ColumnLike) -> Column:
    """Return true for nulls and empty strings."""
    return coalesce(text, lit("")) == ""


def too_long(*columns: str) -> Column:
    """Return true where any of the columns exceeds its maximum length in ``TEXT_LIMITS``."""
    length_violations = (
        length(name) > TEXT_LIMITS[name] for name in columns if name in TEXT_LIMITS
    )
    return coalesce(any_of(length_violations), lit(False))


def full_name(
    last_name: ColumnLike, first_name: ColumnLike, patronymic: ColumnLike
) -> Column:
    """Join the three name parts with spaces, keeping both separators even if a part is null."""
    space = lit(" ")
    return concat_ws("", last_name, space, first_name, space, patronymic)
