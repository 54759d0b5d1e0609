"""Removal of passages that already stand in an earlier document, with suffix automata.

A passage is a window of a fixed number of words. To bring together only texts
that can share one, each document is cut into stretches of windows with the same
smallest word-group hash: equal windows have equal smallest hashes, so they lie
in stretches with the same key. The distinct stretches of a key are a reference
shard of bounded size. A suffix automaton of the shard is sent to every stretch
of the key; reading a stretch through it gives, word by word, the longest match
that ends there and the first document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeworks.llm.groups import cut_lineage, gather_units, group_starts, meeting_units, whole_groups
from lakeworks.session import run_folder
from lakeworks.sources.store import delete_path
from lakeworks.tables import load

#: Words of a group whose hash may become a key.
GROUP_WORDS = 16
#: Stretches in one reference shard, about.
SHARD_STRETCHES = 256
#: Word hashes that a task remembers; it begins anew beyond them.
KNOWN_WORDS = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def running_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of hash times a power of an odd factor before each word, and the powers; modulo 2**64."""
    powers = np.cumprod(np.full(len(words) + 1, FACTOR, np.uint64)) * pow(int(FACTOR), -1, 1 << 64)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1]))), powers


def inverse_powers(count: int) -> np.ndarray:
    """Powers of the factor's inverse modulo 2**64, from 0."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(max(count - 1, 0), inverse, np.uint64))))


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut a document's windows into stretches: key, digest of the words, first window, number of windows."""
    count = len(words) - window + 1
    if count < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    width = min(GROUP_WORDS, window)
    sums, _ = running_sums(words)
    back = inverse_powers(len(words))
    groups = (sums[width:] - sums[:-width]) * back[:len(words) - width + 1]
    groups = (groups ^ (groups >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    groups ^= groups >> np.uint64(32)
    span, smallest = 1, groups
    while span < window - width + 1:  # the smallest of a growing number of groups
        step = min(span, window - width + 1 - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    begin = group_starts([smallest])
    length = np.diff(begin, append=count)
    end = begin + length + window - 1
    digest = (sums[end] - sums[begin]) * back[begin] + length.astype(np.uint64) * FACTOR
    return smallest[begin].view(np.int64), digest.view(np.int64), begin, length


class SuffixAutomaton:
    """All stretches of words in a shard, each with the smallest owner."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [0]

    def add(self, words: list[int], owner: int) -> None:
        """Add one sequence. Sequences must come in ascending order of owners, so a state's first owner is its smallest."""
        nxt, link, length, first = self.next, self.link, self.length, self.owner
        last = 0
        for w in words:
            p, q = last, nxt[last].get(w, -1)
            if q >= 0 and length[q] == length[p] + 1:
                last = q
                continue
            if q < 0:
                last = len(nxt)
                nxt.append({})
                link.append(0)
                length.append(length[p] + 1)
                first.append(owner)
                while p >= 0 and w not in nxt[p]:
                    nxt[p][w] = last
                    p = link[p]
                if p < 0:
                    continue
                q = nxt[p][w]
                if length[q] == length[p] + 1:
                    link[last] = q
                    continue
                target = last
            else:
                target = -1
            copy = len(nxt)
            nxt.append(dict(nxt[q]))
            link.append(link[q])
            length.append(length[p] + 1)
            first.append(first[q])
            link[q] = copy
            if target >= 0:
                link[target] = copy
            else:
                last = copy
            while p >= 0 and nxt[p].get(w) == q:
                nxt[p][w] = copy
                p = link[p]

    def owners(self, words: list[int], window: int) -> Iterator[tuple[int, int]]:
        """For each window of ``words`` that the shard has: its first word's place and its smallest owner."""
        nxt, link, length, first = self.next, self.link, self.length, self.owner
        state, matched = 0, 0
        for end, w in enumerate(words, 1):
            while state and w not in nxt[state]:
                state = link[state]
                matched = length[state]
            if w in nxt[state]:
                state, matched = nxt[state][w], matched + 1
            while state and length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            if matched >= window:
                yield end - window, first[state]


def cut_documents(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of all documents: ``doc_id``, ``row`` (names the row), ``key``, ``digest``, ``begin``, ``windows``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in rows:
            found = [stretches(hash_words(hashes, t.as_py()), window) for t in b.column("text")]
            counts = [len(f[0]) for f in found]
            columns = [np.repeat(b.column(c).to_numpy(), counts) for c in ("doc_id", "row")]
            columns += [np.concatenate([f[k] for f in found]) for k in range(4)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "row", "key", "digest", "begin", "windows"])

    return (docs.filter("_id is not null").select(F.col("_id").alias("doc_id"), F.col("_row").alias("row"), F.col("text").cast("binary"))
            .mapInArrow(batches, "doc_id long, row long, key long, digest long, begin long, windows long"))


def hash_words(hashes: WordHashes, text: bytes | None) -> np.ndarray:
    """Hashes of a text's words; words stand between ASCII white space."""
    return np.array([hashes[w] for w in (text or b"").split()], np.uint64)


def reference_words(docs: DataFrame, forms: DataFrame, window: int) -> DataFrame:
    """``forms`` with the hashes of their ``words``, read from the first document that has each."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in rows:
            for text, cuts in zip(b.column("text"), b.column("cuts").to_pylist(), strict=True):
                words = hash_words(hashes, text.as_py()).view(np.int64)
                parts = [words[c["begin"]:c["begin"] + c["windows"] + window - 1].tobytes() for c in cuts]
                yield pa.record_batch([*(pa.array([c[k] for c in cuts], pa.int64()) for k in ("key", "digest", "owner")),
                                       pa.array(parts, pa.binary())], ["key", "digest", "owner", "words"])

    wanted = forms.groupBy(F.col("place.row").alias("_row")).agg(F.collect_list(F.struct(
        "key", "digest", "owner", "place.begin", "windows")).alias("cuts"))
    texts = docs.select("_row", F.col("text").cast("binary"))
    return texts.join(wanted, "_row").dropDuplicates(["_row"]).select("text", "cuts").mapInArrow(
        batches, "key long, digest long, owner long, words binary")


def shared_stretches(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of all documents under keys that at least two documents have.

    Most stretches share their key with no other document. They are written once,
    as compact columns, and go as soon as the shared ones are picked out.
    """
    path = run_folder(docs.sparkSession, "stretches")
    cut_documents(docs, window).write.parquet(path)
    cuts = docs.sparkSession.read.parquet(path)
    keys = cuts.groupBy("key").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).filter("_low < _high")
    shared = cut_lineage(cuts.join(keys.select("key"), "key"))
    delete_path(docs.sparkSession, path)
    return shared


def known_windows(references: DataFrame, window: int) -> DataFrame:
    """For each stretch (key, digest), the ``known`` runs (begin, end) of windows that an earlier document than its first one has."""
    by = ["key", "unit_a", "unit_b"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(rows, by):
            starts = group_starts([t[c].to_numpy() for c in by])
            key, digest, owner = (t[c].to_numpy() for c in ("key", "digest", "owner"))
            out: list[tuple[int, int, list[tuple[int, int]]]] = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), t.num_rows], strict=True):
                shard, texts = SuffixAutomaton(), [np.frombuffer(w.as_py(), np.int64).tolist() for w in t["words"].slice(a, b - a)]
                for words, first in zip(texts, owner[a:b].tolist(), strict=True):
                    shard.add(words, first)
                for k, words in enumerate(texts, a):
                    places = np.array([at for at, first in shard.owners(words, window) if first < owner[k]], np.int64)
                    if len(places):
                        ends = np.flatnonzero(np.diff(places, append=places[-1] + 2) != 1)
                        runs = zip(places[np.append(0, ends[:-1] + 1)].tolist(), (places[ends] + 1).tolist(), strict=True)
                        out.append((key[k], digest[k], list(runs)))
            yield pa.RecordBatch.from_pylist([{"key": k, "digest": d, "known": [{"begin": x, "end": y} for x, y in runs]}
                                              for k, d, runs in out], pa.schema([
                ("key", pa.int64()), ("digest", pa.int64()),
                ("known", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))]))

    units = meeting_units(references, ["key"], F.col("digest"), SHARD_STRETCHES)
    found = gather_units(units, ["key"], ["owner", "digest"]).mapInArrow(
        batches, "key long, digest long, known array<struct<begin: long, end: long>>")
    return found.groupBy("key", "digest").agg(F.flatten(F.collect_list("known")).alias("known"))


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``_row`` and ``spans`` (begin, end in words) of documents with windows that an earlier document has."""
    cuts = shared_stretches(docs, window)
    forms = cut_lineage(cuts.groupBy("key", "digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.max("windows").alias("windows"),
        F.min_by(F.struct("row", "begin"), F.struct("doc_id", "row", "begin")).alias("place")))
    # Under a key with one form, only whole copies of it can repeat.
    mixed = forms.groupBy("key").agg(F.min("digest").alias("_low"), F.max("digest").alias("_high")).filter("_low < _high")
    known = known_windows(reference_words(docs, forms.join(mixed.select("key"), "key"), window), window)
    informed = (forms.join(known, ["key", "digest"], "left").filter("last > owner or known is not null")
                .select("key", "digest", "owner", "known"))
    # Later copies of a stretch are known whole: its first document has all of it.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("windows").alias("end")))
    runs = F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("known"))
    return (cuts.join(informed, ["key", "digest"]).select("row", "begin", F.explode(runs).alias("run"))
            .groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct(
                (F.col("begin") + F.col("run.begin")).alias("begin"),
                (F.col("begin") + F.col("run.end") + window - 1).alias("end"))).alias("_spans")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without words in windows of ``window`` words that also stand in a document with a smaller doc_id.

    Windows are judged on the input, not on what is left of it. Returns the
    columns of ``docs`` and ``_n_words``, ``_n_removed`` and ``_kept_sha256``, the
    digest of the kept words joined by one space. A text that loses words gets
    its kept words joined by one space; others stay as they are, also null
    ones, which have no words. Rows without a doc_id lose nothing and give no
    reference; rows that share a doc_id are no reference for one another.
    """
    named = docs.withColumn("_id", F.col("doc_id").cast("long")).withColumn("_row", F.xxhash64("doc_id", "text"))
    at, count = docs.columns.index("text"), len(docs.columns)
    kept_schema = StructType([*docs.schema.fields, StructField("_n_words", LongType()), StructField("_n_removed", LongType()),
                              StructField("_kept_sha256", StringType())])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            texts, sizes, removed, digests = b.column("text").to_pylist(), [], [], []
            for k, spans in enumerate(b.column("_spans").to_pylist()):
                words = (texts[k] or "").encode().split()
                sizes.append(len(words))
                if spans:
                    gone = np.zeros(len(words), bool)
                    for s in spans:
                        gone[s["begin"]:s["end"]] = True
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                joined = b" ".join(words)
                removed.append(sizes[-1] - len(words))
                digests.append(hashlib.sha256(joined).hexdigest())
                if removed[-1]:
                    texts[k] = joined.decode()
            columns = [pa.array(texts, pa.string()) if k == at else b.column(k) for k in range(count)]
            yield pa.record_batch([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                  kept_schema.names)

    return (named.join(repeated_spans(named, window), "_row", "left").select(*docs.columns, "_spans")
            .mapInArrow(batches, kept_schema))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many of them repeat earlier documents, and a digest of the rest."""
    found = remove_repeats(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.col("_" + c).alias(c) for c in ("n_words", "n_removed", "kept_sha256")))
