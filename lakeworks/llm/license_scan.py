"""Licence texts in documents by an exact set-similarity join.

A text matches a template if a stretch of it, little longer than the template,
holds a given share of the template's distinct words and the phrases that tell
the licence from similar ones. Line breaks and comment marks don't matter. The
template's words are put in the order of their frequency over all documents,
rarest first. A match can miss only a few words, so the document must hold one
of the template's first words (prefix filter), at least as many words as the
match needs (length filter), and its first common word must stand early enough
in the template (positional filter). Only documents and templates that pass are
compared stretch by stretch. Well-known licence names are also looked up as
phrases over the whole text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.tables import load

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What can stand between two words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Licence names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences by which licences are stated, and their labels.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: A template with one of these phrases matches only where the phrase stands: without it, the text states another licence.
DECIDING = ["2 0", "apache license", "attribution sharealike", "by nc", "gnu general public license",
            "mozilla public license", "under the mit", "version 3"]
#: Length of the stretches that are compared, in lengths of the template.
REACH = 1.5


def word_list(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand in a row in ``words``, from 0."""
    parts = phrase.split()
    numbered = F.transform(words, lambda w, i: F.when(
        (w == parts[0]) & (F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts))), i.cast("long")))
    return F.filter(numbered, lambda i: i.isNotNull())


def template_index(spark: SparkSession, templates: list[tuple[str, str]], tokens: DataFrame, share: float) -> DataFrame:
    """Each template under its first words in the global order, with what a match must hold.

    Columns are ``token``, ``place``, ``label``, ``words``, ``need`` (how many of
    the template's distinct words), ``deciding`` (phrases) and ``reach`` (words of
    a stretch). A template is filed under so many of its rarest words that no
    match misses all of them. ``tokens`` has each document's distinct words.
    """
    frequency = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("docs"))
    rows = [(n, label, sorted(set(text.split())), [f" {p} " for p in DECIDING if f" {p} " in f" {text} "],
             math.ceil(len(text.split()) * REACH)) for n, (label, text) in enumerate(templates)]
    listed = spark.range(1).select(F.inline(F.array(*(F.struct(
        F.lit(n).alias("template"), F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"),
        F.lit(needed(len(words), share)).alias("need"), F.array(*map(F.lit, deciding)).cast("array<string>").alias("deciding"),
        F.lit(reach).alias("reach")) for n, label, words, deciding, reach in rows))))
    by_rarity = Window.partitionBy("template").orderBy(F.coalesce("docs", F.lit(0)), "token")
    return (listed.withColumn("token", F.explode("words")).join(frequency, "token", "left")
            .withColumn("place", F.row_number().over(by_rarity))
            .filter(F.col("place") <= F.size("words") - F.col("need") + 1).drop("docs"))


def needed(words: int, share: float) -> int:
    """How many of a template's words make up ``share`` of them."""
    return math.ceil(words * share - 1e-9)


def most_common(text_words: str) -> Column:
    """The most distinct words of the template that a stretch with all deciding phrases holds."""
    def common(word: Column, place: Column) -> Column:
        stretch = F.slice(text_words, place + 1, F.col("reach"))
        held = F.size(F.array_intersect(stretch, "words"))
        joined = F.concat_ws(" ", F.lit(""), stretch, F.lit(""))
        return F.when(F.array_contains("words", word), F.when(
            held >= F.col("need"), F.when(F.forall("deciding", lambda p: F.contains(joined, p)), held)))

    return F.array_max(F.transform(text_words, common))


def template_matches(docs: DataFrame, templates: list[tuple[str, str]], share: float) -> DataFrame:
    """``key``, ``matched`` (labels) and ``containment`` (the largest) of documents that may match a template.

    Those that don't have no labels and a null. ``docs`` has ``key`` and ``text``; rows with equal keys must have equal texts.
    """
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    held = docs.select("key", "text", F.array_intersect(word_list(F.col("text")), F.array(*map(F.lit, vocabulary))).alias("held"))
    # The outer form keeps Spark from listing the words a second time to filter out texts without any.
    tokens = held.withColumn("token", F.explode_outer("held"))
    index = template_index(docs.sparkSession, templates, tokens, share)
    candidates = (tokens.join(F.broadcast(index), "token")
                  .filter(F.least(F.size("held"), F.size("words") - F.col("place") + 1) >= F.col("need"))
                  .filter(F.size(F.array_intersect("held", "words")) >= F.col("need")))
    compared = (candidates.withColumn("text_words", word_list(F.col("text")))
                .select("key", "label", (most_common("text_words") / F.size("words")).alias("part")))
    # Nulls are left to the sums: a filter on them would compare every stretch again.
    return compared.groupBy("key").agg(F.collect_set(F.when(F.col("part").isNotNull(), F.col("label"))).alias("matched"),
                                       F.max("part").alias("containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], templates: list[tuple[str, str]], share: float = 0.8) -> DataFrame:
    """Licences named or stated in each row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_words``, the number of places where a phrase stands
    (``n_base``) with the first and last of them, the phrases' labels, all
    labels, and ``score``: 1 if a phrase stands in the text, else the largest
    share of a template's words that a stretch holds, if it matches, else 0. Null texts have no words. Label columns are empty strings if nothing is
    found. Templates and phrases are few and are sent to every task.
    """
    key = F.concat_ws(" ", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    keyed = docs.select("doc_id", "text", key.alias("key"))
    matches = template_matches(keyed.select("key", "text"), templates, share)
    possible = F.col("text").rlike("(?i)" + "|".join(BETWEEN.join(p.split()) for p in phrases))
    words = keyed.select("doc_id", "key",
                         F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN), "")).cast("long").alias("n_words"),
                         F.when(possible, word_list(F.col("text"))).otherwise(F.array().cast("array<string>")).alias("words"))
    places = words.select("doc_id", "key", "n_words", *(
        phrase_places(F.col("words"), p).alias(f"p{n}") for n, p in enumerate(phrases)))
    names = [f"p{n}" for n in range(len(phrases))]
    base = F.array_compact(F.array(*(F.when(F.size(n) > 0, F.lit(label)) for n, label in zip(names, phrases.values(), strict=True))))
    found = places.select("doc_id", "key", "n_words", F.concat(*names).alias("at"), F.array_distinct(base).alias("base"))
    every = F.array_union("base", F.coalesce("matched", F.array().cast("array<string>")))
    return found.join(matches, "key", "left").select(
        "doc_id", "n_words", F.size("at").cast("long").alias("n_base"), F.array_min("at").alias("first_word"),
        F.array_max("at").alias("last_word"), F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or stated in every document."""
    return scan_licenses(load(spark, tables_dir, "documents"), PHRASES, TEMPLATES)
