"""Mixing sources to target weights with a low-discrepancy schedule.

A mix is a sequence of slots. Multiples of the golden ratio, taken modulo one,
fill the unit interval evenly at every length; mapped through the sources'
cumulative weights they say which source each slot draws from, so every stretch
of the mix has the sources in about their target shares. A source's documents
are shuffled, laid end to end and cut into blocks of equal size. The source's
n-th slot takes its n-th block, starting anew when the line of documents ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.groups import cut_lineage
from lakeworks.tables import load

GOLDEN = 0.6180339887498949
#: Words in a slot of the mix, about.
BLOCK_WORDS = 4096
#: Rows that one task orders at once, about.
RUN_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; zero for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source``, its number ``source_no``, its size ``source_size`` and its ``target`` size.

    Sources in the order of their names, null last, get ``weights`` in turn and
    divide ``share`` times the size of all by weight. A target stops at ``most``
    times its source's size; what is over goes to the others by weight, until
    none is above. Sources are few next to documents: one task orders them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    weighed = numbered.withColumn("weight", weight.cast("double")).withColumn("bound", most * F.col("source_size"))
    # As the common level rises, sources reach their bounds in the order of bound / weight.
    before = Window.orderBy(F.col("bound") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = weighed.withColumn("level", level)
    # The first source that stays below its bound, which has the highest level, fixes the level of all that follow.
    fixed = F.max(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))).over(everything)
    target = F.least(F.col("bound"), F.coalesce(fixed * F.col("weight"), F.col("bound")))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def total_before(rows: DataFrame, run: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the source's earlier rows.

    Sums go over runs of rows and then over the runs, so that a source with most
    of the rows is still spread over many tasks. ``run`` must rise with ``order``.
    """
    dealt = rows.withColumn("_run", run).withColumn("_value", value)
    until = Window.unboundedPreceding, -1
    ends = dealt.groupBy("source_no", "_run").agg(F.sum("_value").alias("_sum"))
    begins = ends.select("source_no", "_run", F.sum("_sum").over(
        Window.partitionBy("source_no").orderBy("_run").rowsBetween(*until)).alias("_begin"))
    inside = F.sum("_value").over(Window.partitionBy("source_no", "_run").orderBy(*order).rowsBetween(*until))
    return (dealt.withColumn("_inside", inside).join(begins, ["source_no", "_run"])
            .withColumn(name, F.coalesce("_begin", F.lit(0)) + F.coalesce("_inside", F.lit(0)))
            .drop("_run", "_value", "_inside", "_begin"))


def schedule(targets: DataFrame) -> DataFrame:
    """``slot`` (its place in the mix), ``source_no`` and ``rank``, the number of the source's earlier slots.

    A source too small for any point to meet gets one slot, at its own place in the weights.
    """
    ranges = (targets.filter("target >= 1")
              .withColumn("high", F.sum("target").over(Window.orderBy("source_no")))
              .withColumn("low", F.col("high") - F.col("target")).select("source_no", "low", "high"))
    total, count = ranges.agg(F.coalesce(F.max("high"), F.lit(1.0)), F.count(F.lit(1))).first()
    slots = round(total / BLOCK_WORDS)

    def cell(place: str) -> Column:
        """Coarse place of a point or range end, on which points and ranges are joined."""
        return F.floor(F.col(place) / total * 8 * count)

    points = targets.sparkSession.range(slots).select(
        F.col("id").cast("double").alias("slot"), (F.col("id") * GOLDEN % 1 * total).alias("point"))
    met = (points.withColumn("cell", cell("point"))
           .join(ranges.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high")))), "cell")
           .filter("low <= point and point < high").select("slot", "source_no"))
    missed = ranges.join(met.select("source_no").distinct(), "source_no", "left_anti").select(
        (F.col("low") / total * slots).alias("slot"), "source_no")
    return total_before(met.union(missed), F.floor(F.col("slot") / RUN_ROWS), ["slot"], F.lit(1), "rank")


def mixed_pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """The mix: pieces of documents with their ``slot``.

    ``placed`` has documents with their size, their place ``at`` on the source's
    line, source_size and target. Adds ``copy`` (0 when a document is first
    taken), ``first_word`` and ``words`` of the piece to its columns.
    """
    counts = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("_slots"))
    taken = F.floor("target")
    border = F.floor(F.col("rank") * taken / F.col("_slots")), F.floor((F.col("rank") + 1) * taken / F.col("_slots"))
    begin = F.col("at") + F.col("copy") * F.col("source_size")
    end = begin + F.col("size")
    last = F.col("_slots") - 1

    def slot_of(word: Column) -> Column:
        return F.floor(word * F.col("_slots") / taken)

    low, high = F.greatest(begin, border[0]), F.least(end, border[1])
    return (placed.filter("size > 0 and target >= 1").join(counts, "source_no")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((taken - 1) / F.col("source_size")).cast("int"))))
            .filter(begin < taken)
            .withColumn("rank", F.explode(F.sequence(
                F.greatest(slot_of(begin) - 1, F.lit(0)), F.least(slot_of(end) + 1, last))))
            .withColumn("first_word", low - begin).withColumn("words", high - low).filter("words > 0")
            .join(slots, ["source_no", "rank"]).drop("_slots"))


def place_documents(docs: DataFrame, weights: list[float], share: float, most: float, seed: int) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``size``, and the source's number, size, target and place of the document."""
    sizes = cut_lineage(docs.select("doc_id", "source", F.xxhash64("text").alias("digest"),
                                    word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, share, most)
    known = sizes.withColumnRenamed("source", "_s").join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s", "source")
    runs = max(1, sizes.count() // RUN_ROWS)
    order = F.xxhash64("doc_id", "digest", F.lit(seed))
    # The run is the order's leading part, so it rises with the order.
    run = F.floor((F.col("order") / 2.0 ** 64 + 0.5) * runs)
    return cut_lineage(total_before(known.withColumn("order", order), run, ["order", "size"], F.col("size"), "at").drop("order"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Documents placed on their sources' lines, and the pieces of them that make up the mix.

    ``docs`` has doc_id, text and source; other columns are not read. Size is
    counted in words. Sources take turns in ``weights`` by name, null last, and
    the mix has ``share`` times the words of all documents; no document is taken
    more than ``most`` times. Each source gives its target to within a word.
    Null texts and texts without words have no pieces. Equal input gives an
    equal mix.
    """
    placed = place_documents(docs, weights, share, most, seed)
    targets = placed.groupBy("source_no").agg(F.first("target").alias("target"))
    return placed, mixed_pieces(placed, cut_lineage(schedule(targets)))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                    seed: int = 17) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them; where it takes a part, with those words only."""
    _, pieces = mix(docs, weights, share, most, seed)
    copies = pieces.groupBy("doc_id", "digest", "copy", "size").agg(
        F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                                (F.col("_first") + 1).cast("int"), F.col("_words").cast("int")), " ")
    chosen = copies.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"),
                           (F.col("words") == F.col("size")).alias("_whole"), F.col("first_word").alias("_first"),
                           F.col("words").alias("_words"))
    return (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest")))
            .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(part))
            .select(*docs.columns))


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    placed, pieces = mix(load(spark, tables_dir, "documents"), [5.0, 2.0, 1.0])
    taken = pieces.groupBy("source_no", "at").agg(F.sum("words").alias("taken"))
    own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return placed.join(taken, ["source_no", "at"], "left").select(
        "doc_id", "size", "source_size", "target", own.alias("taken"))
