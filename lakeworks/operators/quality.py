"""Data-quality checks that return a report DataFrame.

Every check runs as one aggregation over the data (counts via ``count_if``)
and then turns the wide result into one row per column or rule, instead of
one scan per column and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _rows(wide: DataFrame, per: list[tuple[str, list[tuple[str, str]]]]) -> DataFrame:
    """Turn one wide row into rows: ``per`` lists (label, [(out name, wide column)])."""
    arr = F.array(*[
        F.struct(F.lit(label).alias("column_name"), *[F.col(src).alias(dst) for dst, src in fields])
        for label, fields in per
    ])
    return wide.select(F.inline(arr))


def string_hygiene(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: values padded with a space, empty, the text 'null', and null."""
    aggs, per = [], []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count_if(x.startswith(" ") | x.endswith(" ")).alias(f"p{i}"),
            F.count_if(x == "").alias(f"e{i}"),
            F.count_if(x == "null").alias(f"n{i}"),
            F.count_if(x.isNull()).alias(f"m{i}"),
        ]
        per.append((c, [("padded", f"p{i}"), ("empty", f"e{i}"), ("null_text", f"n{i}"), ("missing", f"m{i}")]))
    return _rows(df.agg(*aggs), per)


def length_rules(df: DataFrame, rules: dict[str, list[int]]) -> DataFrame:
    """Per column: non-null values whose length is not one of the allowed lengths."""
    aggs, per = [], []
    for i, (c, allowed) in enumerate(rules.items()):
        bad = F.col(c).isNotNull() & ~F.length(F.col(c)).isin(*allowed)
        aggs.append(F.count_if(bad).alias(f"v{i}"))
        per.append((c, [("violations", f"v{i}")]))
    return _rows(df.agg(*aggs), per).withColumn("passed", F.col("violations") == 0)


def within(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Per column, given as ``table.column``: values that are not null (``checked``), and those outside its bounds."""
    aggs = []
    for i, (rule, (low, high)) in enumerate(bounds.items()):
        value = F.col(rule.split(".")[-1])
        aggs += [F.count(value).alias(f"c{i}"), F.count_if(~value.between(low, high)).alias(f"v{i}")]
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"v{i}").alias("violations"))
        for i, rule in enumerate(bounds)])))


def refers_to(rule: str, df: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose value in the column ``rule`` names, as ``table.column``, is missing from the same column of ``known``.

    Rows are counted by value first, so a frequent value is one row of the join.
    """
    column = rule.split(".")[-1]
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    found = counts.join(known.select(column, F.lit(True).alias("_known")).distinct(), column, "left")
    return found.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked"),
                     F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).alias("violations")).select(
        F.lit(rule).alias("rule"), "checked", "violations")


def rule_report(*checks: DataFrame) -> DataFrame:
    """Results of several checks, each row with whether it ``passed``."""
    return reduce(DataFrame.unionByName, checks).withColumn("passed", F.col("violations") == 0)


def column_contract(df: DataFrame, expected: list[tuple[str, DataType]]) -> DataFrame:
    """Per expected column: present, of the expected type, and its null count (null when absent)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    present = [n for n, _ in expected if n in actual]
    wide = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(f"c{i}") for i, n in enumerate(present)]) \
        if present else df.sparkSession.range(1).select()
    idx = {n: i for i, n in enumerate(present)}
    arr = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"), F.lit(t.simpleString()).alias("expected_type"),
            F.lit(n in actual).alias("present"),
            F.lit(n in actual and actual[n] == t).alias("type_ok"),
            (F.col(f"c{idx[n]}") if n in idx else F.lit(None).cast("bigint")).alias("null_count"),
        )
        for n, t in expected
    ])
    return wide.select(F.inline(arr))


def year_lineage(df: DataFrame, year: Column, file_col: str = "ingest_file_name") -> DataFrame:
    """Rows per year and how many did not come from a file under ``/<year>/``."""
    y = year.alias("year")
    marker = F.concat(F.lit("/"), F.col("year").cast("string"), F.lit("/"))
    return (
        df.select(y, F.col(file_col).alias("_f"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("year").isNull() | ~F.coalesce(F.col("_f").contains(marker), F.lit(False)))
            .alias("mismatched"),
        )
    )


def ingested_on(df: DataFrame, run_date: Column, col: str = "ingested_at") -> DataFrame:
    """Rows whose ingest time is missing or not on the run date (zero means the check passed)."""
    return df.agg(F.count_if(~F.to_date(F.col(col)).eqNullSafe(run_date)).alias("off_date"))


def table_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that differ between two tables, counting repeats.

    For each distinct row with counts l and r, |l - r| copies are returned,
    marked ``left_only`` or ``right_only``. Both sides are tagged +1 / -1,
    unioned and summed per distinct row in one aggregation (grouping treats
    null as equal to null and compares lists element by element); partial
    aggregation keeps heavily repeated rows from meeting in one task.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_s")).unionByName(
        right.select(*cols, F.lit(-1).alias("_s")))
    diff = tagged.groupBy(*cols).agg(F.sum("_s").alias("_d")).filter(F.col("_d") != 0)
    return diff.select(
        F.when(F.col("_d") > 0, "left_only").otherwise("right_only").alias("side"), *cols,
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("_d")).cast("int"))).alias("_x"),
    ).drop("_x")


def keyed_difference(before: DataFrame, after: DataFrame, keys: list[str], value: str, tolerance: float) -> DataFrame:
    """Keys whose ``value`` differs between two tables by more than ``tolerance``, or is null or missing in one of them only."""
    old, new = F.col("before_value"), F.col("after_value")
    both = before.select(*keys, F.col(value).alias("before_value")).join(
        after.select(*keys, F.col(value).alias("after_value")), keys, "full_outer")
    return both.filter((old.isNull() != new.isNull()) | (F.abs(old - new) > tolerance))


def completeness(readings: DataFrame, key: str, time_col: str, step_seconds: int = 3600) -> DataFrame:
    """Readings per key against the number of steps its readings span."""
    agg = readings.groupBy(key).agg(
        F.min(time_col).alias("first_reading"), F.max(time_col).alias("last_reading"),
        F.count_distinct(time_col).alias("readings"),
    )
    span = (F.unix_micros(F.col("last_reading")) - F.unix_micros(F.col("first_reading"))) / F.lit(1_000_000)
    expected = (F.floor(span / F.lit(step_seconds)) + 1).cast("bigint")
    return agg.select(
        key, "first_reading", "last_reading", "readings", expected.alias("expected"),
        (expected - F.col("readings")).alias("missing"),
    )
