"""Versioned tables kept as append-only change tables.

A change table holds the data columns plus ``_version`` (int),
``_changed_at`` (timestamp), ``_operation`` ('INSERT', 'UPDATE', 'DELETE')
and ``_deleted`` (boolean). Each version appends one change row per key it
touches; the current or any earlier state is a per-key reduction, so time
travel, history, restores and retention purges are ordinary aggregations
and windows over Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.timeseries import neighbours

META = ["_version", "_changed_at", "_operation", "_deleted"]
MIN_RETENTION_HOURS = 168


def changes(rows: DataFrame, version: int, changed_at: dt.datetime, operation: str,
            deleted: bool = False) -> DataFrame:
    """Change rows recording ``operation`` on ``rows`` as ``version`` at ``changed_at``."""
    return rows.select(
        *rows.columns, F.lit(version).cast("int").alias("_version"),
        F.lit(changed_at).cast("timestamp").alias("_changed_at"),
        F.lit(operation).alias("_operation"), F.lit(deleted).alias("_deleted"),
    )


def as_of(table: DataFrame, keys: list[str], version: int | None = None,
          time: dt.datetime | str | None = None) -> DataFrame:
    """Rows of each key in its latest change at or before ``version`` (or ``time``), deleted keys left out.

    Without a version or a time the latest state is returned.
    """
    data = [c for c in table.columns if c not in META]
    t = table
    if version is not None:
        t = t.filter(F.col("_version") <= version)
    elif time is not None:
        t = t.filter(F.col("_changed_at") <= F.lit(time).cast("timestamp"))
    others = [c for c in table.columns if c not in keys]
    latest = t.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("_version")).alias("_r"))
    return latest.select(*keys, "_r.*").filter(~F.col("_deleted")).select(*data)


def history(table: DataFrame) -> DataFrame:
    """One row per version: its time, operation and number of change rows."""
    return table.groupBy(F.col("_version").alias("version")).agg(
        F.min("_changed_at").alias("changed_at"), F.min("_operation").alias("operation"),
        F.count(F.lit(1)).alias("rows_changed"))


def restore(table: DataFrame, keys: list[str], from_version: int, where: Column, new_version: int,
            changed_at: dt.datetime) -> DataFrame:
    """Change rows that re-insert, as ``new_version``, the rows of ``from_version`` matching
    ``where`` whose keys the latest version lacks."""
    old = as_of(table, keys, version=from_version).filter(where)
    current = as_of(table, keys).select(*keys)
    return changes(old.join(current, keys, "left_anti"), new_version, changed_at, "INSERT")


def purge(table: DataFrame, keys: list[str], now: dt.datetime, retention_hours: float,
          allow_short_retention: bool = False) -> DataFrame:
    """Change rows kept after dropping superseded and deleted versions older than the retention.

    A row stays when it is its key's latest change and not a delete, or
    when the change that superseded it (for a delete, the delete itself)
    happened at or after ``now - retention``. A retention under 168 hours
    is refused unless ``allow_short_retention`` is set.
    """
    if retention_hours < MIN_RETENTION_HOURS and not allow_short_retention:
        raise ValueError(
            f"retention of {retention_hours} hours is under {MIN_RETENTION_HOURS}; "
            "pass allow_short_retention=True to purge anyway")
    cut = F.lit(now - dt.timedelta(hours=retention_hours)).cast("timestamp")
    if len(keys) == 1:
        key = keys[0]
        t = table
    else:
        key = "_key"
        t = table.withColumn(key, F.struct(*[F.col(k) for k in keys]))
    n = neighbours(t, key, ["_version"], {"_changed_at": (None, "_next_at")}, span=F.expr("_version div 100"))
    latest_live = F.col("_next_at").isNull() & ~F.col("_deleted")
    recent = F.when(F.col("_deleted"), F.col("_changed_at")).otherwise(F.col("_next_at")) >= cut
    return n.filter(latest_live | F.coalesce(recent, F.lit(False))).select(*table.columns)
