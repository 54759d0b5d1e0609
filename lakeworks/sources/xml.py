"""XML ingestion: one row for each element of a tag, attributes as ``_name`` fields.

An element may run over many lines, and over the borders between the parts in
which a large file is read. Lines are kept apart in blocks. Inside each block, and
from a small table of the blocks before it, every piece of text learns which
element it belongs to; then the pieces of each element meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Lines in one block, where lines are numbered through.
BLOCK_LINES = 100_000


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``line``, with the split they were read in (``block``) and their order in it (``line_no``).

    Large files are read in splits, so no file passes through one task whole.
    """
    return spark.read.text(path).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def _latest(pieces: DataFrame, name: str, value: Column, before: bool = False) -> DataFrame:
    """``pieces`` with the last ``value`` that is not null up to each piece, or before it, in any block."""
    pieces = pieces.withColumn("_value", value)
    ends = pieces.groupBy("block").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("line_no", "part"))).alias("_value"))
    earlier = F.last("_value", ignorenulls=True).over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    here = Window.partitionBy("block").orderBy("line_no", "part").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return (pieces.withColumn("_here", F.last("_value", ignorenulls=True).over(here))
            .join(ends.select("block", earlier.alias("_earlier")), "block")
            .withColumn(name, F.coalesce("_here", "_earlier")).drop("_value", "_here", "_earlier"))


def xml_elements(lines: DataFrame, row_tag: str) -> DataFrame:
    """The text of every ``row_tag`` element in ``lines`` read as one document, as ``element``.

    ``lines`` has ``line`` and ``line_no``, and ``block`` where numbers hold only
    inside a block. Elements in comments are left out, and so is one without an
    end. Elements of the tag must not lie in one another.
    """
    if "block" not in lines.columns:
        lines = lines.withColumn("block", F.expr(f"line_no div {BLOCK_LINES}"))
    begin, end = rf"<{row_tag}(?=[\s/>]|$)", f"</{row_tag}>"
    pieces = lines.select("block", "line_no", F.posexplode(
        F.split("line", f"(?=<!--|{begin})|(?<=-->|{end})", -1)).alias("part", "text"))
    text = F.col("text")
    pieces = _latest(pieces, "commented", F.when(text.endswith("-->"), False).when(text.startswith("<!--"), True), before=True)
    pieces = pieces.filter(~text.startswith("<!--") & ~F.coalesce("commented", F.lit(False)))
    begins = text.rlike(f"^{begin}")
    pieces = _latest(pieces, "first", F.when(begins, F.struct("block", "line_no", "part")))
    # What follows an end belongs to no element.
    pieces = _latest(pieces, "ended", F.when(text.endswith(end), True).when(begins, False), before=True)
    inside = pieces.filter(F.col("first").isNotNull() & (begins | ~F.coalesce("ended", F.lit(False))))
    own = F.struct("block", "line_no", "part", F.when(F.col("part") == 0, F.concat(F.lit("\n"), text)).otherwise(text).alias("text"))
    whole = inside.groupBy("first").agg(F.array_join(F.array_sort(F.collect_list(own))["text"], "").alias("text"))
    closed = rf"(?s)^\s*(<{row_tag}(?:[^>]*/>|.*?{end}))"
    return whole.select(F.regexp_extract("text", closed, 1).alias("element")).filter("element <> ''")


def parse_xml_elements(lines: DataFrame, row_tag: str, schema: StructType | str) -> DataFrame:
    """The fields of every ``row_tag`` element, see ``xml_elements``; attributes are prefixed with ``_``."""
    return xml_elements(lines, row_tag).select(
        F.from_xml("element", schema, {"ignoreSurroundingSpaces": "false"}).alias("_x")).select("_x.*")
