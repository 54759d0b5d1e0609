"""Schema enforcement and evolution for appends to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def check_append(incoming: StructType, table: StructType, allow_new_columns: bool = False) -> None:
    """Refuse an append with columns the table lacks (unless evolution is allowed)
    or with a column whose type differs from the table's."""
    have = {f.name: f.dataType for f in table.fields}
    unknown = [f.name for f in incoming.fields if f.name not in have]
    if unknown and not allow_new_columns:
        raise ValueError(f"append refused: columns {unknown} are not in the table schema")
    changed = [f.name for f in incoming.fields if f.name in have and have[f.name] != f.dataType]
    if changed:
        raise ValueError(f"append refused: columns {changed} change type")


def conform(df: DataFrame, table: StructType, allow_new_columns: bool = False) -> DataFrame:
    """``df`` in the table's column order; missing columns become null, new ones
    (if allowed) follow at the end."""
    check_append(df.schema, table, allow_new_columns)
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in table.fields]
    extra = [F.col(c) for c in df.columns if c not in table.fieldNames()]
    return df.select(*cols, *extra)


def evolve(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both, by column name; columns missing on one side read as null."""
    return old.unionByName(new, allowMissingColumns=True)
