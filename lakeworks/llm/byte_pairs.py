"""Byte-level byte-pair encoding and decoding with recursive SQL inside each task.

Spark spreads the documents; each task keeps the merge table in an embedded
DuckDB. A recursive query lists every unfinished word's positions, joins
neighbouring tokens with the merge table and contracts the word's leftmost pair
of minimum rank, until no pair is left. Decoding joins tokens with their bytes
and puts them together by position. Each distinct word of a task is encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.tables import load

#: Splits a text into words that are encoded separately. White space is Unicode's.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Encoded words that a task remembers; it begins anew beyond them. Words that one query encodes.
KNOWN_WORDS, QUERY_WORDS = 500_000, 200_000
#: Bytes of text that one query decodes, about, and documents that are encoded together.
BATCH_BYTES, BATCH_DOCS = 2_000_000, 500

CONTRACT_SQL = """
WITH RECURSIVE state(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM fresh
    UNION
    SELECT word, list_concat(list_append(ids[:best % 4294967296 - 1], (best // 4294967296)::INTEGER),
                             ids[best % 4294967296 + 2:])
    FROM state JOIN (
        SELECT word, min(merged::BIGINT * 4294967296 + spot) AS best  -- the lowest rank, then the leftmost
        FROM (SELECT word, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, unnest(range(1, len(ids))) AS spot
              FROM state WHERE len(ids) > 1)
        JOIN merges USING (a, b)
        GROUP BY word
    ) USING (word)
)
SELECT word, ids FROM state
"""

DECODE_SQL = """
SELECT doc, string_agg(digits, '' ORDER BY spot) AS digits
FROM tokens JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """Encodes and decodes lists of texts by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t))
                  if t[:k] in ranks and t[k:] in ranks]
        self.store("merges", ["a", "b", "merged"], np.array(merges, np.int32).reshape(-1, 3).T)
        self.store("vocabulary", ["id", "digits"], [np.array(list(ranks.values()), np.int32), [t.hex() for t in ranks]])

    def store(self, name: str, columns: list[str], values) -> None:
        rows = pa.table([pa.array(v) for v in values], columns)
        self.db.register("rows", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words."""
        data = [w.encode() for w in words]
        first = [[self.ranks[d]] if d in self.ranks else [self.ranks[d[k:k + 1]] for k in range(len(d))] for d in data]
        self.db.register("fresh", pa.table([pa.array(range(len(words)), pa.int32()), pa.array(first, pa.list_(pa.int32()))],
                                           ["word", "ids"]))
        found = self.db.sql(CONTRACT_SQL).to_arrow_table()
        self.db.unregister("fresh")
        ids = found["ids"].combine_chunks()
        flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(ids.value_lengths().to_numpy()) * 4
        encoded, start = {}, 0
        for word, end in zip(found["word"].to_pylist(), ends.tolist(), strict=True):
            encoded[words[word]] = flat[start:end]
            start = end
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [SPLIT.findall(t) for t in texts]
        distinct = {w for words in split for w in words}
        fresh = [w for w in distinct if w not in self.known]
        ids = self.known
        if len(ids) + len(fresh) > KNOWN_WORDS:  # these texts keep the words they need, however many
            ids = {w: ids[w] for w in distinct if w in ids}
            self.known = ids if len(distinct) <= KNOWN_WORDS else {}
        for k in range(0, len(fresh), QUERY_WORDS):
            ids.update(self.encode_words(fresh[k:k + QUERY_WORDS]))
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that ids stand for."""
        out, sizes = [b""] * len(encoded), np.cumsum([len(e) for e in encoded])
        for part in np.split(np.arange(len(encoded)), np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1):
            ids = np.frombuffer(b"".join(encoded[k] for k in part), "<u4").astype(np.int32)
            docs = np.repeat(part, [len(encoded[k]) // 4 for k in part])
            self.db.register("tokens", pa.table([docs, np.arange(len(ids)), ids], ["doc", "spot", "id"]))
            for doc, digits in self.db.execute(DECODE_SQL).fetchall():
                out[doc] = bytes.fromhex(digits)
            self.db.unregister("tokens")
        return out


LATEST: list[Codec] = []


def process_codec(ranks: dict[bytes, int]) -> Codec:
    """This process's codec for ``ranks``: tasks that follow one another in a process share its tables and known words."""
    if not LATEST or LATEST[0].ranks is not ranks:
        LATEST[:] = [Codec(ranks)]
    return LATEST[0]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``ids`` has the text's token ids as little-endian unsigned 32-bit integers
    and ``decoded`` the bytes read back from them. Null texts count as empty and
    have no tokens. ``ranks`` must hold every single byte; it is sent to each
    task, and a vocabulary has a few megabytes at most. Special tokens are
    ordinary text. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = process_codec(shared.value)
        for b in rows:
            for k in range(0, len(b), BATCH_DOCS):
                part = b.slice(k, BATCH_DOCS)
                ids = codec.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())],
                                      ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(batches, "doc_id long, ids binary, decoded binary"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = False) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, for each row of ``docs``; ``ids`` too if asked for."""
    return encode_documents(docs, ranks).select(
        "doc_id", *(["ids"] if with_ids else []), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, by the 50k-token vocabulary in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(load(spark, tables_dir, "documents"), ranks)
