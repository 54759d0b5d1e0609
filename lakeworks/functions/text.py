"""Text cleaning helpers for landed string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that mean "no value" in the landed order files.
NULL_SENTINELS = ["", "null"]


def clean_text(col: str | Column, sentinels: list[str] = NULL_SENTINELS) -> Column:
    """Trim spaces on both sides; a sentinel such as '' or 'null' becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.isin(*sentinels), F.lit(None).cast("string")).otherwise(t)


def sentinels_to_null(df: DataFrame, sentinels: list[str] = NULL_SENTINELS,
                      trim: bool = True) -> DataFrame:
    """Apply :func:`clean_text` to every string column in one projection."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            c = clean_text(f.name, sentinels) if trim else F.when(
                F.col(f.name).isin(*sentinels), F.lit(None).cast("string")
            ).otherwise(F.col(f.name))
            cols.append(c.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def digits_only(col: str | Column) -> Column:
    """Keep only the digits of a text value (phone numbers, SSNs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "")


def int_or_null(col: str | Column) -> Column:
    """Text of an integer in the int range to int; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")
