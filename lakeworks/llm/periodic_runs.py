"""Stretches of words that repeat with a period, found on a grammar of the words.

Documents are compressed by Re-Pair: the more frequent of overlapping pairs of
neighbouring symbols becomes a new symbol, in rounds over many documents at once,
until one symbol is left of each document. Every run of repetitions crosses the
seam between the two halves of some symbol. So each distinct symbol is searched
once, for runs across its own seam; what is found is carried over to all places
where the symbol stands, and pieces that lie inside a longer run of the same
period are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run in words, and how often its period must fit into it.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are compressed together, about; a longer document is compressed alone.
BATCH_WORDS = 200_000
#: Moduli and bases of the sums by which stretches of words are compared.
SUMS = ((2**31 - 1, 1_000_003), (2**31 - 19, 69_069))


class WordNumbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self)
        return found


class Stretches:
    """Compares stretches of a row of numbers by polynomial sums under two moduli."""

    def __init__(self, words: np.ndarray):
        self.parts = []
        for prime, base in SUMS:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * pow(base, len(powers), prime) % prime))
            sums = np.concatenate((np.zeros(1, np.int64), np.cumsum((words + 1) * powers[:len(words)] % prime)))
            self.parts.append((prime, powers, sums))

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``left`` and from ``right``, further on, have the same words."""
        same = np.ones(len(left), bool)
        for prime, powers, sums in self.parts:
            shifted = (sums[left + length] - sums[left]) % prime * powers[right - left] % prime
            same &= shifted == (sums[right + length] - sums[right]) % prime
        return same

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``left`` and ``right`` on agree, at most ``most``; with ``back``, how many before them."""
        found = np.zeros(len(left), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            k = np.flatnonzero(found + step <= most)
            longer = found[k] + step
            shift = longer if back else 0
            same = self.equal(left[k] - shift, right[k] - shift, longer)
            found[k[same]] = longer[same]
        return found


def seam_runs(words: np.ndarray, stretches: Stretches, begin: np.ndarray, seam: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs inside ``begin`` to ``end`` that cross ``seam``: which symbol, start and end from its begin, smallest period.

    A run holds its period at least four times, so two periods lie on one side of the seam.
    """
    found = []
    for after in (True, False):
        room = (end - seam if after else seam - begin) // 2
        counts = np.minimum(room, (end - begin) // LEAST_PERIODS)
        node = np.repeat(np.arange(len(begin)), counts)
        period = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        first = seam[node] - (0 if after else 2 * period)
        k = np.flatnonzero((words[first] == words[first + period]) & (words[first + period - 1] == words[first + 2 * period - 1]))
        node, period, first = node[k], period[k], first[k]
        k = stretches.equal(first, first + period, period)
        node, period, first = node[k], period[k], first[k]
        ahead = stretches.common(first, first + period, end[node] - first - period)
        behind = stretches.common(first, first + period, first - begin[node], back=True)
        k = ahead + behind + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        start = first - behind - begin[node]
        found.append((node[k], start[k], (start + behind + period + ahead)[k], period[k]))
    node, start, stop, period = (np.concatenate(c) for c in zip(*found, strict=True))
    # Multiples of a period reach exactly as far, so the smallest one is the run's.
    order = np.lexsort((period, stop, start, node))
    node, start, stop, period = (c[order] for c in (node, start, stop, period))
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return node[new], start[new], stop[new], period[new]


def best_pairs(codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: more frequent than the pairs that overlap them, equally frequent ones in mixed order."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    rank = np.where(inside, (np.bincount(codes[inside], minlength=codes.max() + 1)[codes] << 31) + mixed.astype(np.int64) + 1, 0)
    starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))  # of equal neighbouring pairs, every second is taken
    level = np.concatenate(([-1], rank[starts], [-1]))
    best = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:]) & (level[1:-1] > 0)
    sizes = np.diff(starts, append=len(rank))
    return np.flatnonzero(np.repeat(best, sizes) & ((np.arange(len(rank)) - np.repeat(starts, sizes)) % 2 == 0))


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs of documents that stand one after another, each up to its place in ``ends``: start, end, period."""
    stretches, found = Stretches(words), []
    symbol, start = words.astype(np.int64), np.arange(len(words))
    doc, stop, symbols = np.searchsorted(ends, start, "right"), start + 1, int(words.max(initial=0)) + 1
    while len(symbol) > 1:
        inside = doc[1:] == doc[:-1]
        if not inside.any():
            break
        codes, _ = pd.factorize(symbol[:-1] * symbols + symbol[1:])
        chosen = best_pairs(codes, inside)
        node, names = pd.factorize(codes[chosen])
        first = np.zeros(len(names), np.int64)
        first[node[::-1]] = chosen[::-1]
        large = np.flatnonzero(stop[first + 1] - start[first] >= LEAST_WORDS)
        one = first[large]
        run, begin, end, period = seam_runs(words, stretches, start[one], stop[one], stop[one + 1])
        if len(run):
            run = large[run]
            places = np.flatnonzero(np.isin(node, run))
            places = places[np.argsort(node[places], kind="stable")]
            low, high = (np.searchsorted(node[places], run, side) for side in ("left", "right"))
            which = np.repeat(np.arange(len(run)), high - low)
            at = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)
            shift = start[chosen[places[at]]]
            found.append((begin[which] + shift, end[which] + shift, period[which]))
        symbol[chosen], stop[chosen] = symbols + node, stop[chosen + 1]
        symbols += len(names)
        keep = np.ones(len(symbol), bool)
        keep[chosen + 1] = False
        symbol, start, stop, doc = symbol[keep], start[keep], stop[keep], doc[keep]
    return longest_pieces(*(np.concatenate(c) for c in zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 3


def longest_pieces(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that no other piece of the same period holds, by start and period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (end.max() + 1)  # pieces of a larger period begin anew
    new = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, of each run only its first period."""
    if runs:
        marks = np.zeros(len(words) + 1, np.int64)
        for start, end, period in runs:
            marks[start + period] += 1
            marks[end] -= 1
        words = [w for w, gone in zip(words, (np.cumsum(marks[:-1]) > 0).tolist(), strict=True) if not gone]
    return b" ".join(words)


def describe(texts: list[list[bytes]]) -> Iterator[tuple[list[dict[str, int]], str]]:
    """For each list of words its runs, and the text without their repetitions."""
    ends, numbers = np.cumsum([len(t) for t in texts]), WordNumbers()
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(ends[-1]))
    start, end, period = find_runs(words, ends)
    cuts = np.searchsorted(start, np.append(0, ends))
    for k, text in enumerate(texts):
        own, shift = slice(cuts[k], cuts[k + 1]), int(ends[k]) - len(text)
        runs = list(zip((start[own] - shift).tolist(), (end[own] - shift).tolist(), period[own].tolist(), strict=True))
        yield [{"start": a, "length": b - a, "period": p} for a, b, p in runs], collapse(text, runs).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words stand between ASCII white space. A run is a stretch of at least six
    words with a smallest period that fits into it at least four times, and that
    no neighbouring word continues. ``runs`` has each one's ``start`` (words from
    0), ``length`` and ``period``, by start and then period; ``collapsed`` is the
    text with one space between words, of each run only its first period. Null
    and blank texts have no words and no runs and collapse to an empty text. Equal
    rows give equal results. Only doc_id and text are read.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            held, size, first = [], 0, 0
            for k, text in enumerate(b.column("text"), 1):
                held.append((text.as_py() or b"").split())
                size += len(held[-1])
                if size >= BATCH_WORDS or k == len(b):
                    runs, collapsed = zip(*describe(held), strict=True)
                    yield pa.record_batch([b.column("doc_id").slice(first, k - first), pa.array(map(len, held), pa.int64()),
                                           pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                          ["doc_id", "n_words", "runs", "collapsed"])
                    held, size, first = [], 0, k

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        batches, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
