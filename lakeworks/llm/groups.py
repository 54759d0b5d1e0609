"""Helpers for similarity joins: groups of bounded size, and connected components.

A join on a shared feature (a signature block, a filter direction, a phrase)
brings rows with one key together. One key may hold a large part of all rows,
so ``meeting_units`` cuts every key's rows into chunks and lets each pair of
chunks meet in a unit of its own. No unit grows with the data and no pair is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there; survives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def meeting_units(rows: DataFrame, keys: list[str], member: Column, chunk_rows: int) -> DataFrame:
    """Copies of ``rows`` arranged so that any two rows with equal ``keys`` share a unit.

    A unit is one value of (*keys, unit_a, unit_b) and holds about
    ``2 * chunk_rows`` rows at most. ``chunk`` says which of the unit's two
    chunks a row is in: pairs inside one chunk belong to the unit where
    unit_a = unit_b, others to the only unit that holds both chunks. Rows that are
    alone under their key meet nobody and are left out. ``member`` deals rows to
    chunks and must differ between most rows.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    parts = F.ceil(F.col("_n") / chunk_rows)
    return (rows.join(sizes, keys)
            .withColumn("chunk", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
            .withColumn("unit_a", F.least("chunk", "_other"))
            .withColumn("unit_b", F.greatest("chunk", "_other"))
            .drop("_n", "_other"))


def gather_units(units: DataFrame, keys: list[str], then_by: list[str]) -> DataFrame:
    """Each unit's rows next to one another in one partition, ordered by ``then_by`` inside it."""
    by = [*keys, "unit_a", "unit_b"]
    return units.repartition(*by).sortWithinPartitions(*by, *then_by)


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Where groups of equal neighbouring rows begin."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Arrow batches of rows sorted by ``by``, re-cut so that no group spans two of them."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        last = group_starts([held[c].to_numpy() for c in by])[-1]
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield held


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For links between members 0..n-1, each member's smallest reachable member."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if np.array_equal(before, root):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``node`` and ``component``.

    ``links`` has two long columns, ``a`` and ``b``; null ends and self links
    are ignored, and ids without links are not returned. Each round ties every
    id's larger neighbours to its smallest one, then its smaller neighbours
    too, until every component is a star around its smallest id. The number
    of rounds grows with the logarithm of the longest path. Rounds start from
    written tables, so a lost executor costs one round at most.
    """
    edges = cut_lineage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        tangled = both.groupBy("u").agg(
            F.count_if(F.col("v") < F.col("u")).alias("down"), F.count_if(F.col("v") > F.col("u")).alias("up"))
        if tangled.filter("down > 1 or (down = 1 and up > 0)").isEmpty():
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = wide.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = cut_lineage(
            wide.join(lowest, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(lowest.toDF("hi", "lo")).distinct())
