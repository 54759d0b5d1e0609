"""Fill-in-the-middle training texts: prefix, middle and suffix of documents in a new order.

A text is a row of units: a word with the white space before it, or white space
at the end. Counting them gives n, and two cuts are drawn from a hash of the
document's id. One regular expression is made for each row, in which possessive
groups take the first a and the next b - a units; a single match captures all
three parts and puts them in order. Possessive groups are matched in a loop, so
texts of any length need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.tables import load

#: White space is ASCII's; it never gives back what it took, so each unit is found in one pass.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"


def draw(digest: Column, group: int) -> Column:
    """The digest's n-th group of eight hex digits as a number."""
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Every row of ``docs`` as a training text for infilling.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of
    these as suffix, prefix, middle (``spm``) and the others as prefix, suffix,
    middle (``psm``). The draw depends on ``seed`` and doc_id alone, so reruns
    agree and equal rows give equal results. Returns ``doc_id``, ``n`` (units),
    ``form``, ``prefix_chars``, ``middle_chars`` (code points) and ``output``.
    Null texts count as empty. Empty texts and texts that hold a marker stay
    ``plain``, with null lengths. A null doc_id is drawn like an empty one. Only
    doc_id and text are read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), digest.alias("digest"))
    texts = texts.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    one, two = (draw(F.col("digest"), k) % (F.col("n") + 1) for k in (0, 1))
    plain = (F.col("n") == 0) | F.col("text").rlike(MARKER) | (draw(F.col("digest"), 2) % 100 >= rate)
    spm = draw(F.col("digest"), 3) % 100 < suffix_first
    cut = texts.select(
        "doc_id", "n", "text", F.when(plain, "plain").when(spm, "spm").otherwise("psm").alias("form"),
        F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    built = cut.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, order)).alias("output"))
    parts = built.withColumn("parts", parts_of("output", "form"))
    return parts.select("doc_id", "n", "form", F.char_length("parts.prefix").cast("long").alias("prefix_chars"),
                        F.char_length("parts.middle").cast("long").alias("middle_chars"), "output")


def parts_of(output: str, form: str) -> Column:
    """``prefix``, ``middle`` and ``suffix`` read back from a training text; null for plain ones."""
    cuts = F.split(F.col(output), MARKER, -1)
    first = F.struct(*(cuts[k].alias(c) for c, k in (("prefix", 1), ("suffix", 2), ("middle", 3))))
    last = F.struct(*(cuts[k].alias(c) for c, k in (("prefix", 2), ("suffix", 1), ("middle", 3))))
    return F.when(F.col(form) == "psm", first).when(F.col(form) == "spm", last)


def restored(output: str, form: str) -> Column:
    """The original text, rebuilt from a training text and its form alone."""
    parts = parts_of(output, form)
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as infilling texts: where they are cut, and digests of the output and of the text rebuilt from it."""
    found = rearrange(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
