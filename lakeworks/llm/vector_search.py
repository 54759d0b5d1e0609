"""Nearest vectors by inner product with navigable small-world graphs, one for each shard.

Vectors are dealt to shards of bounded size. A shard's graph has layers: all
vectors on the lowest, and on each higher one a small random part of those
below. On each layer a vector keeps a few near neighbours that lie in different
directions. A search walks down from the top, following the neighbour nearest to
the query, and widens to a list of candidates on the lowest layer. Neighbours
are flat arrays, so many queries walk side by side. Each shard's nearest are
merged for the final answer.

Equal vectors are one point of a graph. Ties go to the smaller id, so only the
first few ids of a point can be in an answer, and the point keeps just those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.groups import cut_lineage
from lakeworks.llm.near_vectors import has_direction
from lakeworks.tables import load

#: Vectors in a shard, about, and queries in a block that visits a shard together.
SHARD_ROWS, BLOCK_QUERIES = 8192, 1024
#: Neighbours of a vector on the lowest and on higher layers, and the share of vectors that a higher layer keeps.
LINKS, UPPER_LINKS, LAYER_SHARE = 32, 16, 1 / 16
#: Near vectors among which a vector's neighbours are chosen, and candidates that a search holds.
NEAR, BREADTH = 96, 160
#: Candidates whose neighbours a search looks at in one step.
TOGETHER = 4


def chosen_links(points: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each point (row, link), -1 where there are fewer.

    Among a point's nearest, one is passed over if it is nearer to a neighbour
    chosen before than to the point; the nearest of those fill up what is left.
    Every second link is given back, so that points that are nobody's nearest
    can be reached.
    """
    count = len(points)
    near = min(NEAR, count - 1)
    norms = (points ** 2).sum(axis=1)
    out = np.full((count, links), -1, np.int32)
    if near < 1:
        return out
    forward = np.full((count, links // 2), -1, np.int32)
    for k in range(0, count, 512):
        part = slice(k, min(k + 512, count))
        far = norms[None, :] - 2 * points[part] @ points.T
        far[np.arange(far.shape[0]), np.arange(part.start, part.stop)] = np.inf
        top = np.argpartition(far, near - 1, axis=1)[:, :near]
        reach = np.take_along_axis(far, top, axis=1)
        order = np.argsort(reach, axis=1)
        top, reach = np.take_along_axis(top, order, axis=1), np.take_along_axis(reach, order, axis=1) + norms[part, None]
        between = norms[top][:, :, None] + norms[top][:, None, :] - 2 * points[top] @ points[top].transpose(0, 2, 1)
        rank = np.full(top.shape, near, np.int64)  # chosen ones come first, in their order
        for c in range(near):
            hidden = ((between[:, c, :c] < reach[:, c, None]) & (rank[:, :c] < near)).any(axis=1)
            rank[~hidden, c] = c
        pick = np.argsort(rank, axis=1, kind="stable")[:, :links // 2]
        forward[part, :pick.shape[1]] = np.take_along_axis(top, pick, axis=1)
    out[:, :links // 2] = forward
    source, target = np.repeat(np.arange(count), links // 2), forward.ravel()
    one_way = (target >= 0) & (forward[target] != source[:, None]).all(axis=1)
    source, target = source[one_way], target[one_way]
    order = np.lexsort((((points[source] - points[target]) ** 2).sum(axis=1), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = place < links - links // 2
    out[target[back], links // 2 + place[back]] = source[back]
    return out


def build_graph(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The members of all layers above the lowest, and every layer's links, lowest first.

    Layers are nested: a layer holds the first rows of the one below, in a random order of all rows.
    """
    length = np.linalg.norm(vectors, axis=1)
    # One more component gives all points the same length, so the nearest point has the largest inner product.
    vectors, length = vectors / length.max(), length / length.max()
    points = np.column_stack([vectors, np.sqrt(np.maximum(1 - length ** 2, 0))]).astype(np.float32)
    order, layers, size = np.random.default_rng(seed).permutation(len(points)), [chosen_links(points, LINKS)], len(points)
    while (size := int(size * LAYER_SHARE)) >= UPPER_LINKS:
        layers.append(chosen_links(points[order[:size]], UPPER_LINKS))
    return order.astype(np.int32), layers


def walk(vectors: np.ndarray, order: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int) -> np.ndarray:
    """For each query, about ``breadth`` near rows of ``vectors``, -1 where there are fewer."""
    lanes = np.arange(len(queries))
    at = np.zeros(len(queries), np.int64)
    for links in layers[:0:-1]:
        members = vectors[order[:len(links)]]
        score = np.einsum("qd,qd->q", queries, members[at])
        moving = lanes
        while len(moving):
            near = links[at[moving]]
            found = np.where(near >= 0, np.einsum("qd,qnd->qn", queries[moving], members[near]), -np.inf)
            best = found.argmax(axis=1)
            better = found[np.arange(len(moving)), best] > score[moving]
            moving, near, best, found = moving[better], near[better], best[better], found[better]
            at[moving], score[moving] = near[np.arange(len(moving)), best], found[np.arange(len(moving)), best]
    start = order[at] if len(layers) > 1 else np.full(len(queries), order[0])
    held = np.full((len(queries), breadth), -1, np.int64)
    scores = np.full((len(queries), breadth), -np.inf, np.float32)
    opened = np.ones((len(queries), breadth), bool)
    held[:, 0], scores[:, 0], opened[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start]), False
    seen = np.zeros((len(queries), len(vectors)), np.uint8)  # 0: not yet, else one more than the column that met it
    seen[lanes, start] = 1
    while True:
        best = np.argpartition(np.where(opened, np.inf, -scores), TOGETHER - 1, axis=1)[:, :TOGETHER]
        closed = ~np.take_along_axis(opened, best, axis=1)
        moving = np.flatnonzero(closed.any(axis=1))
        if not len(moving):
            return held
        best, closed = best[moving], closed[moving]
        opened[moving[:, None], best] = True
        near = np.where(closed[:, :, None], layers[0][held[moving[:, None], best]], -1).reshape(len(moving), -1)
        row, column = np.nonzero((near >= 0) & (seen[moving[:, None], near] == 0))
        seen[moving[row], near[row, column]] = column + 1
        once = seen[moving[row], near[row, column]] == column + 1  # candidates opened together can share neighbours
        row, column = row[once], column[once]
        found, fresh = np.full(near.shape, -np.inf, np.float32), np.full(near.shape, -1, np.int64)
        found[row, column] = np.einsum("nd,nd->n", queries[moving[row]], vectors[near[row, column]])
        fresh[row, column] = near[row, column]
        every = np.concatenate([scores[moving], found], axis=1)
        keep = np.argpartition(-every, breadth - 1, axis=1)[:, :breadth]
        scores[moving] = np.take_along_axis(every, keep, axis=1)
        held[moving] = np.take_along_axis(np.concatenate([held[moving], fresh], axis=1), keep, axis=1)
        opened[moving] = np.take_along_axis(np.concatenate([opened[moving], fresh < 0], axis=1), keep, axis=1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, seed: int = 3) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product to each row of ``queries``.

    Both have vec_id and embedding. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (in double precision on the given vectors), ties by
    smaller vec_id; a query's own vec_id is left out. Null and zero vectors,
    vectors with null or non-finite components and rows without a vec_id take no
    part; vectors are compared with those of equal length only. Rows with equal
    ids are different candidates; equal rows of ``queries`` are one query. All
    vectors are indexed; results are near the exact ones, not always equal.
    """
    def rows(df: DataFrame) -> DataFrame:
        return (df.filter(has_direction("embedding") & F.col("vec_id").isNotNull())
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("width")))

    shards = max(1, round(vectors.count() / SHARD_ROWS))
    blocks = max(1, round(queries.count() / BLOCK_QUERIES))
    dealt = F.xxhash64("vec_id", F.lit(seed))

    copies = count + 1  # one more than is asked for, as a query's own id is left out

    def index(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points = shard["embedding"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        order, layers = build_graph(points, seed)
        held = shard["ids"].combine_chunks()
        sizes = held.value_lengths().to_numpy()
        ids = np.zeros((len(shard), copies), np.int64)
        ids[np.arange(copies) < sizes[:, None]] = held.flatten().to_numpy()
        return pa.Table.from_pylist([{
            "width": key[0].as_py(), "shard": key[1].as_py(), "ids": ids.tobytes(), "sizes": sizes.astype(np.int32).tobytes(),
            "vectors": points.tobytes(), "members": order.tobytes(), "links": [x.tobytes() for x in layers]}], GRAPH)

    def search(visit: pa.Table) -> pa.Table:
        v = visit.to_pylist()[0]
        own, wanted = np.array([q["vec_id"] for q in v["asked"]]), np.array([q["embedding"] for q in v["asked"]])
        ids, sizes = np.frombuffer(v["ids"], np.int64).reshape(-1, copies), np.frombuffer(v["sizes"], np.int32)
        members = np.frombuffer(v["members"], np.int32)
        points = np.frombuffer(v["vectors"], np.float64).reshape(len(ids), -1)
        layers = [np.frombuffer(x, np.int32).reshape(-1, UPPER_LINKS if n else LINKS) for n, x in enumerate(v["links"])]
        scale = np.abs(points).max(), np.abs(wanted).max(axis=1, keepdims=True)
        found = walk((points / scale[0]).astype(np.float32), members, layers, (wanted / scale[1]).astype(np.float32),
                     max(BREADTH, 2 * count))
        score = np.einsum("qd,qnd->qn", wanted, points[found])
        score[found < 0] = -np.inf
        top = np.lexsort((ids[found, 0], -score), axis=1)[:, :copies]
        score, found = np.take_along_axis(score, top, axis=1), np.take_along_axis(found, top, axis=1)
        near = ids[found]
        there = (np.arange(copies) < sizes[found][:, :, None]) & (near != own[:, None, None])
        score, near = np.where(there, score[:, :, None], -np.inf).reshape(len(own), -1), near.reshape(len(own), -1)
        top = np.lexsort((near, -score), axis=1)[:, :count]
        score, near = np.take_along_axis(score, top, axis=1), np.take_along_axis(near, top, axis=1)
        row, column = np.nonzero(score > -np.inf)
        return pa.table([own[row], near[row, column], score[row, column]], ["query_id", "vec_id", "score"])

    among_equals = Window.partitionBy("embedding").orderBy("vec_id")
    points = (rows(vectors).withColumn("place", F.row_number().over(among_equals)).filter(F.col("place") <= copies)
              .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
              .select("embedding", "ids", F.size("embedding").alias("width"), F.array_min("ids").alias("vec_id")))
    graphs = cut_lineage(points.withColumn("shard", F.pmod(dealt, F.lit(shards))).groupBy("width", "shard")
                         .applyInArrow(index, GRAPH_COLUMNS))
    asked = (rows(queries).distinct().withColumn("block", F.pmod(dealt, F.lit(blocks))).groupBy("width", "block")
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked")))
    # Every block of queries visits every shard: a stated set of queries against all rows.
    visits = (asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
              .join(graphs, ["width", "shard"]))
    found = visits.groupBy("width", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


GRAPH_COLUMNS = "width int, shard long, ids binary, sizes binary, vectors binary, members binary, links array<binary>"
GRAPH = pa.schema([("width", pa.int32()), ("shard", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()),
                   ("vectors", pa.binary()), ("members", pa.binary()), ("links", pa.list_(pa.binary()))])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
