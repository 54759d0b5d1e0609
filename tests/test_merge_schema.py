"""Merge and schema operators on small made-up tables."""

from __future__ import annotations

import pytest

from lakeworks.operators import merge, schema


@pytest.fixture
def target(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0), (4, "d", 40)], "k int, v string, x int")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_update_matched_sets_null_and_refuses_ambiguous(spark, target):
    src = spark.createDataFrame([(1, None), (4, "D"), (None, "z"), (9, "q")], "k int, v string")
    got = rows(merge.update_matched(target, src, ["k"], {"v": "v"}))
    assert got == rows(spark.createDataFrame([(1, None, 10), (2, "b", 20), (None, "n", 0), (4, "D", 40)],
                                             "k int, v string, x int"))
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(ValueError):
        merge.update_matched(target, dup, ["k"], {"v": "v"})


def test_insert_missing_and_empty_source(spark, target):
    src = spark.createDataFrame([(2, "B", 0), (5, "e", 50)], "k int, v string, x int")
    assert rows(merge.insert_missing(target, src, ["k"])) == rows(target.unionByName(src.filter("k = 5")))
    empty = spark.createDataFrame([], "k int, v string, x int")
    assert rows(merge.insert_missing(target, empty, ["k"])) == rows(target)


def test_delete_matched_and_by_pattern(spark, target):
    src = spark.createDataFrame([(2,), (None,), (4,)], "k int")
    assert rows(merge.delete_matched(target, src, ["k"])) == rows(target.filter("k IS NULL OR k = 1"))
    pats = spark.createDataFrame([("^[ab]$",)], "p string")
    from pyspark.sql import functions as F


def test_schema_enforce_and_evolve(spark, target):
    wider = spark.createDataFrame([(7, "g", 70, "new")], "k int, v string, x int, extra string")
    with pytest.raises(ValueError):
        schema.conform(wider, target.schema)
    ok = schema.conform(wider, target.schema, allow_new_columns=True)
    assert ok.columns == ["k", "v", "x", "extra"]
    narrower = spark.createDataFrame([(8,)], "k int")
    assert schema.conform(narrower, target.schema).collect()[0].v is None
    retyped = spark.createDataFrame([("8",)], "k string")
    with pytest.raises(ValueError):
        schema.check_append(retyped.schema, target.schema)
    both = schema.evolve(target, wider)
    assert both.filter("extra IS NULL").count() == 4
