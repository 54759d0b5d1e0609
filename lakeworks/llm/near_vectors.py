"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if it lies in the cap around that
direction. Directions are products of a small random code for each part of the
vector, so the caps a vector lies in are listed from a few inner products per
part, without looking at all directions. Vectors close to one another share
many caps: rows are joined on the caps they pass, and every pair is verified
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.groups import (connected_components, cut_lineage, gather_units, group_starts, meeting_units, whole_groups)
from lakeworks.tables import load

#: Parts into which a vector is cut; each has a code of its own.
PARTS = 3
#: Caps that a vector lies in at least, and a random one on average. A pair at cosine 0.95 shares about half of them.
CAPS_PER_VECTOR = 16
#: Vectors that share a cap by chance, about; the number of directions grows with the table to keep it so.
VECTORS_PER_CAP = 8
#: Vectors in one half of a group that one task compares.
CHUNK_ROWS = 256


def has_direction(column: str) -> Column:
    """Whether a vector is not null, not zero, and has all its components present and finite."""
    v = F.col(column)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so squares neither overflow nor vanish."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def part_codes(width: int, size: int, seed: int) -> list[np.ndarray]:
    """A random code of ``size`` unit directions for each part of a vector of ``width`` components."""
    rng = np.random.default_rng(seed)
    parts = np.array_split(np.arange(width), min(PARTS, width))
    return [unit_rows(rng.standard_normal((size, len(p)))) for p in parts]


def cap_height(codes: list[np.ndarray], caps: int, seed: int) -> float:
    """The inner product that a random vector has with about ``caps`` of all product directions."""
    rng = np.random.default_rng(seed)
    units = unit_rows(rng.standard_normal((200_000, sum(c.shape[1] for c in codes))))
    total, start = np.zeros(len(units)), 0
    for code in codes:
        words = code[rng.integers(0, len(code), len(units))]
        total += (units[:, start:start + code.shape[1]] * words).sum(axis=1)
        start += code.shape[1]
    return float(np.quantile(total, max(0.0, 1 - caps / len(codes[0]) ** len(codes))))


def highest(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest values of each row, in any order; all if there are fewer."""
    return values if values.shape[1] <= count else -np.partition(-values, count - 1, axis=1)[:, :count]


def passed_caps(units: np.ndarray, codes: list[np.ndarray], height: float,
                least: int) -> tuple[np.ndarray, np.ndarray]:
    """All (row, direction) with an inner product of at least ``height``, by row and direction.

    A direction's product is the sum of its parts' products, so a partial sum
    is given up once the best words of the remaining parts can't lift it to
    ``height``. For rows with fewer than ``least`` directions, ``height`` is
    lowered to reach that many, so sparse regions are searched as well.
    """
    ends = np.cumsum([c.shape[1] for c in codes])[:-1]
    scores = [u @ c.T for u, c in zip(np.split(units, ends, axis=1), codes, strict=True)]
    best = np.stack([s.max(axis=1) for s in scores])
    top = np.zeros((len(units), 1))
    for score in scores:
        sums = top[:, :, None] + highest(score, least)[:, None, :]
        top = highest(sums.reshape(len(units), -1), least)
    height = np.minimum(height, top.min(axis=1) - 1e-9)
    row, total, number = np.arange(len(units)), np.zeros(len(units)), np.zeros(len(units), np.int64)
    for k, score in enumerate(scores):
        sums = total[:, None] + score[row]
        at, word = np.nonzero(sums + best[k + 1:, row].sum(axis=0)[:, None] >= height[row, None])
        row, total, number = row[at], sums[at, word], number[at] * score.shape[1] + word
    return row, number


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Unit vectors from an Arrow column of equally long lists."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return unit_rows(values.reshape(len(vectors), -1))


def links_within(near: np.ndarray, caps: pa.ListArray, cap: int) -> np.ndarray:
    """The pairs of ``near`` that share no cap below ``cap``: a pair counts under the first cap it shares, and no other."""
    member = np.repeat(np.arange(len(near)), caps.value_lengths().to_numpy())
    values = caps.flatten().to_numpy()
    lower = values < cap
    names, column = np.unique(values[lower], return_inverse=True)
    passed = np.zeros((len(near), len(names)), np.float32)
    passed[member[lower], column] = 1
    return near & (passed @ passed.T == 0)


def smallest_reachable(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, each row's smallest reachable row."""
    root = np.arange(len(near))
    while True:
        lower = np.minimum(root, np.where(near, root, len(near)).min(axis=1))
        lower = lower[lower]
        if np.array_equal(lower, root):
            return root
        root = lower


def link_vectors(vectors: DataFrame, min_cosine: float = 0.95, seed: int = 7) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has vec_id and embedding (an array of numbers). Two vectors are
    linked if their cosine is at least ``min_cosine``; ``n_links`` counts a
    vector's direct links and ``component_id`` is the smallest vec_id that links
    reach. Vectors that are null or zero or have null or non-finite components
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and counted as often as they come. Rows without a vec_id link
    with nothing and have a null component; ``kept`` is false for them.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    kind = rows.schema["embedding"].dataType.simpleString()
    takes_part = has_direction("embedding") & F.col("vec_id").isNotNull()
    whole = rows.filter(takes_part)
    classes = cut_lineage(whole.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    total = classes.count()
    size = max(2, round((total * CAPS_PER_VECTOR / VECTORS_PER_CAP) ** (1 / PARTS)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, tuple[list[np.ndarray], float]] = {}
        for b in batches:
            widths = b.column("embedding").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                if width not in codes:
                    own = part_codes(width, size, seed)
                    codes[width] = own, cap_height(own, CAPS_PER_VECTOR, seed)
                same = b.filter(pa.array(widths == width))
                row, number = passed_caps(matrix(same.column("embedding")), *codes[width], CAPS_PER_VECTOR)
                ends = np.searchsorted(row, np.arange(len(same) + 1)).astype(np.int32)
                caps = pa.ListArray.from_arrays(pa.array(ends), pa.array(number))
                yield pa.record_batch([*(same.column(c) for c in ("node", "copies", "embedding")), caps],
                                      ["node", "copies", "embedding", "caps"])

    spread = (classes.mapInArrow(decode, f"node long, copies long, embedding {kind}, caps array<long>")
              .select("*", F.size("embedding").alias("width"), F.explode("caps").alias("cap")))
    keys = ["width", "cap"]
    by = [*keys, "unit_a", "unit_b"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, by):
            starts = group_starts([t[c].to_numpy() for c in by])
            ends = np.append(starts[1:], t.num_rows)
            node, copies, chunk, cap, width, across = (t[c].to_numpy() for c in (
                "node", "copies", "chunk", "cap", "width", "across"))
            links, root = np.zeros(t.num_rows, np.int64), np.arange(t.num_rows)
            turns = group_starts([width])
            for low, high in zip(turns.tolist(), np.append(turns[1:], t.num_rows).tolist(), strict=True):
                units = matrix(t["embedding"].combine_chunks().slice(low, high - low))
                own = (starts >= low) & (starts < high) & (ends - starts > 1)
                for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True):
                    near = units[a - low:b - low] @ units[a - low:b - low].T >= min_cosine
                    np.fill_diagonal(near, False)
                    if not near.any():
                        continue
                    near &= (chunk[a:b, None] != chunk[None, a:b]) == across[a]
                    root[a:b] = a + smallest_reachable(near)
                    counted = links_within(near, t["caps"].combine_chunks().slice(a, b - a), cap[a])
                    links[a:b] = counted @ copies[a:b]
            some = np.flatnonzero((links > 0) | (root != np.arange(t.num_rows)))
            yield pa.record_batch([pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some])],
                                  ["a", "b", "links"])

    units = meeting_units(spread, keys, F.col("node"), CHUNK_ROWS).withColumn("across", F.col("unit_a") != F.col("unit_b"))
    found = cut_lineage(gather_units(units, keys, []).mapInArrow(verify, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    named = (classes.join(counts, "node", "left").join(groups, "node", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    linked = whole.join(named, "embedding").select("vec_id", "links", "component")
    others = rows.filter(~takes_part).select(
        "vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return linked.union(others).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(False)).alias("kept"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings at cosine 0.95."""
    return link_vectors(load(spark, tables_dir, "embeddings"))
