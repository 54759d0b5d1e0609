"""Removing repeated rows: exact copies, one row per key, and near copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def distinct_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each distinct row once; nested fields and list elements take part, null equals null.

    ``keep`` names the columns to return, all by default. The other columns still
    tell rows apart, but only two hashes of them, 128 bits together, are shuffled.
    """
    if keep is None:
        return df.distinct()
    others = [part for f in df.schema if f.name not in keep for part in _hash_parts(df[f.name], f.dataType)]
    hashes = [F.xxhash64(F.lit(k), *others).alias(f"_hash{k}") for k in (0, 1)]
    return df.select(*keep, *hashes).distinct().select(*keep)


def _hash_parts(value: Column, kind: DataType) -> list[Column]:
    """Inputs that give different hashes for different values; a hash alone passes over nulls and list borders."""
    if isinstance(kind, StructType):
        return [value.isNull(), *(part for f in kind for part in _hash_parts(value[f.name], f.dataType))]
    if isinstance(kind, ArrayType):
        parts = F.transform(value, lambda element: F.struct(*_hash_parts(element, kind.elementType)))
        return [F.when(value.isNull(), -1).otherwise(F.size(value)), parts]
    return [value.isNull(), value]


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key; which of equal-keyed rows survives is not fixed."""
    return df.dropDuplicates(keys)


def one_per_key_by(df: DataFrame, keys: list[str], pick: Column, largest: bool = True) -> DataFrame:
    """Keep, per key, the row with the largest (or smallest) ``pick`` value.

    Runs as one aggregation with map-side combining (``max_by``/``min_by``
    over the whole row), so a frequent key does not gather its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    agg = F.max_by(row, pick) if largest else F.min_by(row, pick)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def dedup_normalized(df: DataFrame, normalized: dict[str, Column], survivor: Column) -> DataFrame:
    """Remove rows that are equal after normalising some columns.

    ``normalized`` maps a name to the normalised expression used in the
    comparison (for example the lower-cased name or the digits of a phone);
    the other columns compare as stored, null equal to null. Each group keeps
    its member with the largest ``survivor`` value, all columns unchanged.
    """
    key_cols = []
    base = df
    for name, expr in normalized.items():
        base = base.withColumn(f"_norm_{name}", expr)
        key_cols.append(f"_norm_{name}")
    key_cols += [c for c in df.columns if c not in normalized]
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        base.groupBy(*key_cols)
        .agg(F.max_by(row, survivor).alias("_row"))
        .select("_row.*")
    )
