"""Similarity digests of texts, made of their improbable features.

A feature is a window of bytes. Its entropy is compared with how often windows of
that entropy stand in the whole collection: the rarer, the better it tells texts
apart. Features that are the rarest of many stretches around them are put into
Bloom filters, a new one whenever the last is full. Texts that share passages
share features, and so bits at the same places of their filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

#: Bytes of a feature, features of a stretch, and in how many stretches a feature must be the rarest.
FEATURE, STRETCH, LEAST_STRETCHES = 64, 64, 16
#: Entropy is counted in so many levels; features below the least one say little and come last.
LEVELS, LEAST_LEVEL = 1000, 100
#: Bits of a filter, bits set by each feature, and features in a full filter.
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
#: Bytes of text that are looked at together, about.
BATCH_BYTES = 1 << 18

COUNTS = np.arange(FEATURE + 1)
#: Sum of count times its logarithm, in 65536ths, for each number of equal bytes in a window, and its increase with one more.
SHARES = np.round(COUNTS * np.log2(np.maximum(COUNTS, 1)) * 65536).astype(np.int64)
GAINS = np.diff(SHARES)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of entropy, from 0 to LEVELS, of every window of FEATURE bytes."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for apart in range(1, FEATURE):
        equal = (data[apart:] == data[:-apart]).view(np.uint8)
        before[apart:] += equal
        after[:-apart] += equal
    shares = np.cumsum(GAINS[before])[FEATURE - 1:]
    shares[1:] -= np.cumsum(GAINS[after])[:len(shares) - 1]
    return (SHARES[FEATURE] - shares) * LEVELS // SHARES[FEATURE]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after another, filled up to one feature with zeros: all bytes, each text's first feature and the end of its features."""
    padded = [t.ljust(FEATURE, b"\0") for t in texts]
    sizes = np.array([len(t) for t in padded])
    ends = np.cumsum(sizes)
    return np.frombuffer(b"".join(padded), np.uint8), ends - sizes, ends - FEATURE + 1


def together(texts: list[bytes]) -> Iterator[list[int]]:
    """Places of texts that are looked at together; empty ones are left out."""
    held, size = [], 0
    for k, text in enumerate(texts):
        if text:
            held.append(k)
            size += len(text)
        if held and (size >= BATCH_BYTES or k == len(texts) - 1):
            yield held
            held, size = [], 0


def rarity_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each level of entropy its rank, 0 for the level that the fewest windows of all texts have.

    Every text is counted whole; what comes to the driver is one number for each
    level. Null and empty texts have no windows. Levels that never occur are the rarest.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for b in rows:
            texts = [t or b"" for t in b.column(0).to_pylist()]
            for part in together(texts):
                data, firsts, ends = joined([texts[k] for k in part])
                whole = np.zeros(len(data) + 1, np.int8)
                whole[firsts] += 1
                whole[ends] -= 1
                levels = entropy_levels(data)
                total += np.bincount(levels[np.cumsum(whole)[:len(levels)] > 0], minlength=LEVELS + 1)
        yield pa.record_batch([pa.array(np.arange(LEVELS + 1)), pa.array(total)], ["level", "windows"])

    found = (docs.select(F.col(text).cast("string").cast("binary")).mapInArrow(batches, "level long, windows long")
             .groupBy("level").agg(F.sum("windows").alias("windows")).collect())
    windows = np.zeros(LEVELS + 1, np.int64)
    for r in found:
        windows[r.level] = r.windows
    windows[:LEAST_LEVEL] += windows.sum() + 1
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def chosen_features(data: np.ndarray, firsts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the features that are the rarest, or the first of the rarest, of enough stretches.

    A text without such a feature gives its rarest one.
    """
    levels = entropy_levels(data)
    order = ranks[levels] * len(data) + np.arange(len(levels))
    lowest, span = order, 1
    while span < STRETCH:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    stretches = np.zeros(len(data) + 1, np.int64)
    full = ends - firsts >= STRETCH
    np.add.at(stretches, firsts[full], 1)
    np.add.at(stretches, ends[full] - STRETCH + 1, -1)
    inside = np.cumsum(stretches)[:len(lowest)] > 0
    times = np.bincount(lowest[inside] % len(data), minlength=len(data))
    places = np.flatnonzero(times >= LEAST_STRETCHES)
    without = np.flatnonzero(np.searchsorted(places, firsts) == np.searchsorted(places, ends))
    rarest = [int(order[a:b].min()) % len(data) for a, b in zip(firsts[without], ends[without], strict=True)]
    return np.sort(np.append(places, np.array(rarest, np.int64)))


def feature_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """64-bit hashes of the features at these places."""
    words = np.ascontiguousarray(data[places[:, None] + np.arange(FEATURE)]).view("<u8")
    factors = np.arange(1, 2 * words.shape[1], 2, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((words ^ (words >> np.uint64(29))) * factors).sum(axis=1, dtype=np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The filters of each text, one after another; none for an empty text."""
    out = [b""] * len(texts)
    for part in together(texts):
        data, firsts, ends = joined([texts[k] for k in part])
        places = chosen_features(data, firsts, ends, ranks)
        found = pd.DataFrame({"text": np.searchsorted(firsts, places, "right") - 1, "hash": feature_hashes(data, places)}).drop_duplicates()
        owner, hashes = found["text"].to_numpy(), found["hash"].to_numpy()
        counts = np.bincount(owner, minlength=len(part))
        filters = -(-counts // FILTER_FEATURES)
        before = np.cumsum(filters) - filters
        number = before[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) // FILTER_FEATURES
        bits = np.zeros((int(filters.sum()), FILTER_BITS), np.uint8)
        for k in range(FEATURE_BITS):
            bits[number, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
        packed = np.packbits(bits, axis=1)
        for k, a, n in zip(part, before.tolist(), filters.tolist(), strict=True):
            out[k] = packed[a:a + n].tobytes()
    return out


def likeness_of(one: bytes, two: bytes) -> float:
    """Likeness of two digests, from 0 to 1, the same in either order.

    Common bits of two filters are counted from what chance would give (0) to
    all bits of the emptier one (1). Each filter of the shorter digest counts with
    its best partner in the other, weighted by its bits. Equal digests have likeness
    1; an empty one is like no other.
    """
    if one == two:
        return 1.0
    if not one or not two:
        return 0.0
    few, many = (np.frombuffer(d, np.uint64).reshape(-1, FILTER_BITS // 64) for d in sorted((one, two), key=lambda d: (len(d), d)))
    weights, sizes = (np.bitwise_count(d).sum(axis=1, dtype=np.int64) for d in (few, many))
    total = 0.0
    for bits, weight in zip(few, weights.tolist(), strict=True):
        common = np.bitwise_count(many & bits).sum(axis=1, dtype=np.int64)
        chance = weight * sizes / FILTER_BITS
        total += weight * max(0.0, float(((common - chance) / (np.minimum(weight, sizes) - chance)).max()))
    return min(1.0, total / int(weights.sum()))


def fingerprint(ranks: np.ndarray) -> Callable[[Column | str], Column]:
    """A function from a text column to its binary digests, by the ranks of a collection.

    Equal texts have equal digests. Whole texts count; null ones count as empty.
    Digests can be compared if they were made with the same ranks.
    """
    @F.pandas_udf(BinaryType())
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(digests([(t or "").encode() for t in texts], ranks), dtype=object)

    return found


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """Likeness of two columns of digests, see ``likeness_of``; null digests count as empty."""
    return pd.Series([likeness_of(a or b"", b or b"") for a, b in zip(one, two, strict=True)], dtype=float)
