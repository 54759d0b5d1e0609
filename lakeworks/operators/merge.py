"""Merges of a source into a target table, as DataFrame transformations.

Each function returns the new target; the caller writes it (as a new
version, see ``sources.store.FolderTable``). Keys compare with plain
equality, so a null key matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def update_matched(target: DataFrame, source: DataFrame, keys: list[str], set_cols: dict[str, Column | str],
                   check_unique: bool = True) -> DataFrame:
    """Set columns on target rows that match a source row by key.

    ``set_cols`` maps a target column to a source column name or an
    expression over the source columns (prefixed ``src_``). A match is
    flagged explicitly, so an update may set a value to null. Two source
    rows for one key are refused when ``check_unique`` is set.
    """
    if check_unique:
        dup = source.groupBy(*keys).count().filter("count > 1").limit(1).count()
        if dup:
            raise ValueError("source holds more than one row for a key")
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys],
                        F.lit(True).alias("_matched"))
    j = target.join(src, keys, "left")
    out = []
    for c in target.columns:
        if c in set_cols:
            v = set_cols[c]
            v = F.col(f"src_{v}") if isinstance(v, str) else v
            out.append(F.when(F.col("_matched"), v).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target plus the source rows whose key the target lacks."""
    new = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def delete_matched(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target without the rows that match a source row on every key."""
    return target.join(source.select(*keys).distinct(), keys, "left_anti")
