"""Neighbouring rows in a key's time order, repair of bad readings, and joins with the latest earlier row.

One key may hold a large share of all rows. Rows are therefore cut by key and
span of time, one day unless told otherwise, and each span is sorted on its own.
Only what passes the borders of spans meets in one place for a key: at most two
rows of each span. The plan is the same for every size and needs no count first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def day_of(time: str) -> Column:
    """The span of a timestamp column: its day."""
    return F.to_date(time)


def neighbours(df: DataFrame, key: str, order: list[str], values: dict[str, tuple[str | None, str | None]],
               span: Column | None = None) -> DataFrame:
    """Add previous and next values of the same ``key`` in ascending ``order``, nulls first.

    ``values`` maps a source column to the (previous, next) output names;
    either name may be None. ``span`` must never fall while the first column of
    ``order`` rises; by default it is that column's day. Null keys are a key of
    their own. Rows tied on all of ``order`` follow one another in an order that
    depends on their other columns only.
    """
    columns = df.columns
    rows = df.withColumns({"_span": span if span is not None else day_of(order[0]), "_tie": F.xxhash64(*columns)})
    # Without other columns tied rows are equal, and no shuffle needs to carry a hash of them.
    sorted_by = order if {*columns} <= {key, *order} else [*order, "_tie"]
    inside = Window.partitionBy(key, "_span").orderBy(*sorted_by)
    across = Window.partitionBy(key).orderBy(*sorted_by, "_last")
    before = {names[0]: source for source, names in values.items() if names[0]}
    after = {names[1]: source for source, names in values.items() if names[1]}
    near = rows.withColumns(
        {name: F.lag(source).over(inside) for name, source in before.items()}
        | {name: F.lead(source).over(inside) for name, source in after.items()}
        | {"_first": F.lag(F.lit(1)).over(inside).isNull(), "_last": F.lead(F.lit(1)).over(inside).isNull()})
    border = F.col("_first") | F.col("_last")
    joined = near.filter(border).withColumns(
        {name: F.when(F.col("_first"), F.lag(source).over(across)).otherwise(F.col(name)) for name, source in before.items()}
        | {name: F.when(F.col("_last"), F.lead(source).over(across)).otherwise(F.col(name)) for name, source in after.items()})
    return near.filter(~border).unionByName(joined).select(*columns, *before, *after)


def repair_negative(df: DataFrame, key: str, time_col: str, value_col: str, order_extra: list[str] | None = None,
                    span: Column | None = None) -> DataFrame:
    """Replace a negative value by the mean of the key's previous and next raw values.

    The neighbours are the raw values (not already repaired ones); a missing
    or null neighbour gives null, and the mean may itself be negative.
    """
    with_n = neighbours(df, key, [time_col] + (order_extra or []), {value_col: ("_prev_v", "_next_v")}, span)
    fixed = F.when(
        F.col(value_col) < 0, (F.col("_prev_v") + F.col("_next_v")) / F.lit(2.0)
    ).otherwise(F.col(value_col))
    return with_n.withColumn(value_col, fixed).drop("_prev_v", "_next_v")


def join_latest(left: DataFrame, right: DataFrame, key: str, time: str, value: str, names: tuple[str, str],
                within_micros: int = DAY_MICROS) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` at or before its time, of the same ``key``.

    Both have the timestamp column ``time``. ``names`` are the output names of the
    right row's time and ``value``; both are null if no row lies within
    ``within_micros``, both ends allowed. Of several right rows at one time the
    largest non-null value counts. Every left row is kept once, and rows without a
    key or a time find nothing.

    Spans are as long as the time looked back, so the row sought lies in the same
    span or is the last one of the span before: that one is carried over.
    """
    span = F.floor(F.unix_micros(time) / F.lit(within_micros))
    seen = right.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, span.alias("_span"), F.struct(F.col(time).alias("at"), F.col(value).alias("value")).alias("_seen"))
    carried = seen.groupBy(key, (F.col("_span") + 1).alias("_span")).agg(F.max("_seen").alias("_seen"))
    marks = seen.unionByName(carried).select(key, "_span", F.col("_seen.at").alias(time), "_seen", F.lit(0).alias("_asks"))
    rows = marks.unionByName(left.withColumns({"_span": span, "_asks": F.lit(1)}), allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_span").orderBy(time, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_found", F.max("_seen").over(so_far)).filter("_asks = 1")
    close = F.unix_micros(time) - F.unix_micros("_found.at") <= within_micros
    return found.select(*left.columns, F.when(close, F.col("_found.at")).alias(names[0]),
                        F.when(close, F.col("_found.value")).alias(names[1]))
