"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Sorted fingerprints are a binary trie: a node is a range of rows with a common
prefix. The self-join walks pairs of nodes down together, counts the bits in
which their prefixes differ, and drops a pair once the count exceeds the
allowance. To spread the walk over a cluster, the 64 bits are cut into two more
blocks than bits may differ: two fingerprints within the allowance then agree
on at least two whole blocks, so each choice of two blocks makes small tries
of fingerprints that agree there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.groups import (connected_components, cut_lineage, gather_units, group_starts, meeting_units,
                                  spanning_links, whole_groups)
from lakeworks.tables import load

BITS = 64
HASH_SEED = 42
#: Fingerprints in one half of a trie that one task walks.
CHUNK_ROWS = 1024
#: Pairs of nodes that a walk may begin with or hold at once, about.
WALK_PAIRS = 4_000_000
#: Shingles whose bits are counted at once.
COUNT_ROWS = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles; zero if it has no words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text shorter than one shingle counts as a single shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), COUNT_ROWS):
        bits = np.unpackbits(hashes[k:k + COUNT_ROWS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            found = [fingerprint(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.record_batch([b.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(batches, "doc_id long, fingerprint long"))


def trie_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Index pairs, in arrays of two rows, of fingerprints that differ in at most ``max_bits`` bits.

    ``values`` are unsigned 64-bit numbers, ascending and distinct within each
    range from ``starts`` to ``ends``; every range is a trie of its own.
    """
    tries = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    weight = np.cumsum((ends - starts) ** 2) // WALK_PAIRS
    todo = [(0, part) for part in np.split(tries, np.flatnonzero(np.diff(weight)) + 1, axis=1)]
    while todo:
        depth, (a0, a1, b0, b1, used) = todo.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = single & (a0 != b0)
        apart = np.bitwise_count(values[a0[leaf]] ^ values[b0[leaf]])
        yield np.stack([a0[leaf], b0[leaf]])[:, apart <= max_bits]
        a0, a1, b0, b1, used = (x[~single] for x in (a0, a1, b0, b1, used))
        if not len(a0):
            continue
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)))).astype(np.int64)
        a = a1 - (ones[a1] - ones[a0])  # where the next bit turns from 0 to 1
        b = b1 - (ones[b1] - ones[b0])
        own = a0 == b0
        pairs = np.concatenate([
            np.stack([a0, a, b0, b, used]), np.stack([a, a1, b, b1, used]),
            np.stack([a0, a, b, b1, used + 1]), np.stack([a, a1, b0, b, used + 1])[:, ~own]], axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)]
        pieces = max(1, -(-pairs.shape[1] // WALK_PAIRS))
        todo += [(depth + 1, p) for p in np.array_split(pairs, pieces, axis=1)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of one another.

    ``prints`` has distinct ``fingerprint`` values. Each trie returns its links
    as a spanning forest, not as all pairs.
    """
    count = max_bits + 2
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    blocks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:], strict=False)]
    masks = [(x | y) - (1 << BITS if (x | y) >> (BITS - 1) else 0) for x, y in combinations(blocks, 2)]
    keyed = prints.select("fingerprint", F.inline(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)))))
    keys = ["choice", "shared"]
    by = [*keys, "unit_a", "unit_b"]

    def walk(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(rows, by):
            starts = group_starts([t[c].to_numpy() for c in by])
            values = t["fingerprint"].to_numpy().view(np.uint64)
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
            values = values[np.lexsort((values, group))]
            found = np.concatenate([np.zeros((2, 0), np.int64), *trie_pairs(
                values, starts, np.append(starts[1:], len(values)), max_bits)], axis=1)
            root = spanning_links(len(values), *found)
            tied = np.flatnonzero(root != np.arange(len(values)))
            values = values.view(np.int64)
            yield pa.record_batch([pa.array(values[tied]), pa.array(values[root[tied]])], ["a", "b"])

    units = meeting_units(keyed, keys, F.col("fingerprint"), CHUNK_ROWS)
    return gather_units(units, keys, []).mapInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach. Null texts count
    as empty; all texts without words share fingerprint zero and are linked.
    Rows without a doc_id take part, but never give a group its id. Repeated
    rows are returned as often as they come. Only doc_id and text are read.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicates(load(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
