"""From raw documents to token ids for training: a pipeline of stages over one table.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and returns the next stage's documents. Between stages the
documents are written as Parquet to the session's shared folder, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import byte_pairs, language_id, mixing, repeated_passages, simhash
from lakeworks.session import run_folder
from lakeworks.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language; fill in a missing language."""
    net = language_id.fit_language_id(docs.filter(language_id.learnable()))
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = language_id.identify(named.select(F.col("_row").alias("doc_id"), "text").dropDuplicates(["doc_id"]), net)
    known = found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(F.col("doc_id").alias("_row"), "lang_pred")
    return named.join(known, "_row").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and all that resemble no other.

    Rows are told apart by doc_id and text, so different texts under one doc_id
    and texts without a doc_id stay; the latter only if no text of their group has one.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
             .join(named.select("_row", "doc_id").distinct(), "_row")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    return named.join(first, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; documents left without words go."""
    kept = repeated_passages.remove_repeats(docs, window=50)
    return kept.filter("_n_words > _n_removed").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weights, some in part and some twice."""
    mixed = mixing.mixed_documents(docs, [5.0, 2.0, 1.0])
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, their number, and digests of the ids and of the text decoded from them.

    ``ids`` are little-endian unsigned 32-bit integers, in one binary value for each document.
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.token_digests(docs, ranks, with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the last one's rows."""
    docs, folder = load(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
