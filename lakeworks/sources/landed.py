"""Readers for landed text: fixed-width, tab- and comma-separated lines, JSON lines.

Landed files arrive as lines. A landed-lines DataFrame has one row per line
with the file it came from (``file_name``), its 1-based position
(``line_no``, where known) and the text (``line``); ``read_lines`` builds
one, without positions, from a folder of files. The cutters below turn such lines into all-string columns in a
single projection, so they run as narrow, code-generated stages.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeworks.functions.text import clean_text

TEXT_LINES = StructType([StructField("value", StringType())])


def read_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of every text file under ``path`` (sub-folders included) as (file_name, line).

    ``file_name`` is the file's path relative to ``root`` (default ``path``).
    Spark's text source reads large files in splits, so no file passes
    through one task whole. Positions within a file are not kept; readers
    of header layouts then drop a header by its text.
    """
    df = spark.read.schema(TEXT_LINES).option("recursiveFileLookup", "true").text(path)
    return df.select(name_below(root or path).alias("file_name"), F.col("value").alias("line"))


def name_below(root: str) -> Column:
    """The path below ``root`` of the file that a row was read from."""
    base = root.split("://", 1)[1] if "://" in root else root.split(":", 1)[-1]
    return F.element_at(F.split(F.col("_metadata.file_path"), re.escape("/" + base.strip("/") + "/")), -1)


def cut_fixed_width(lines: DataFrame, layout: list[tuple[str, int, int]], line_col: str = "line",
                    keep: list[str] | None = None) -> DataFrame:
    """Cut each line at 1-based (start, length) positions; fields past the line end are null."""
    line = F.col(line_col)
    fields = [
        F.when(F.length(line) >= start, F.substring(line, start, length)).alias(name)
        for name, start, length in layout
    ]
    return lines.select(*[F.col(k) for k in (keep or [])], *fields)


def split_tabbed(lines: DataFrame, names: list[str], line_col: str = "line",
                 keep: list[str] | None = None) -> DataFrame:
    """Split each line on tabs; columns map by position, missing ones are null."""
    parts = F.split(F.col(line_col), "\t", -1)
    return lines.select(*[F.col(k) for k in (keep or [])], *[
        F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)
    ])


def _field_count(line: Column, sep: str) -> Column:
    """Number of fields: separators outside double-quoted spans, plus one."""
    bare = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit(""))) + 1


def split_quoted_csv(lines: DataFrame, names: list[str], line_col: str = "line",
                     keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Split each line on separators outside double quotes and remove the quotes.

    Spark's CSV parser does the split in one linear pass. It reads an
    unquoted empty field as null; such fields are given back as empty
    strings (so hygiene checks can count them), while fields past the end
    of a short line stay null.
    """
    line = F.col(line_col)
    schema = ", ".join(f"`{n}` string" for n in names)
    parsed = F.from_csv(line, schema, {"sep": sep, "quote": '"', "escape": '"', "nullValue": "\u0000"})
    n = _field_count(line, sep)
    return lines.select(*[F.col(k) for k in (keep or [])], *[
        F.when(F.lit(i + 1) <= n, F.coalesce(parsed[c], F.lit(""))).alias(c) for i, c in enumerate(names)
    ])


def clean_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Trim the named text fields on both sides; '' and 'null' become null."""
    return df.select(*[clean_text(c).alias(c) if c in names else F.col(c) for c in df.columns])


def parse_json_lines(lines: DataFrame, schema: StructType | str, line_col: str = "line",
                     keep: list[str] | None = None) -> DataFrame:
    """Parse each line as a JSON object against a declared schema; bad lines give nulls."""
    return lines.select(*[F.col(k) for k in (keep or [])],
                        F.from_json(F.col(line_col), schema).alias("_j")).select(
        *(keep or []), "_j.*")
