"""Physical layout: balanced output files, partition skew, file profiles, compaction, clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def balanced(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Exactly ``n`` partitions: a round-robin shuffle balances rows; without a
    shuffle partitions are only merged (``coalesce``), which can only reduce the count."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Rows per in-memory partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def file_profile(df: DataFrame, partition_col: str) -> DataFrame:
    """Files, bytes and rows per partition value of a table read from files."""
    per_file = df.select(
        partition_col, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s")
    ).groupBy(partition_col, "_f", "_s").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_s").alias("bytes"), F.sum("_n").alias("rows"))


def compacted(df: DataFrame, partition_col: str, max_rows: int = 1_000_000,
              spread: list[str] | None = None) -> DataFrame:
    """Rows arranged so that a partitioned write gives one file per partition value,
    or ``ceil(rows / max_rows)`` similar files for a larger value.

    Per-value row counts (one small aggregate) decide how many
    tasks a value is spread over; rows are spread by a hash of ``spread``
    columns (default: all columns). Write with ``maxRecordsPerFile = max_rows``
    so that no file exceeds it even when a hash bucket runs over.
    """
    counts = df.groupBy(partition_col).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(max_rows))).cast("int").alias("_nb"))
    cols = spread or [c for c in df.columns if c != partition_col]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_nb"))
    arranged = df.join(counts, partition_col, "left").withColumn("_b", bucket)
    return arranged.repartition(F.col(partition_col), F.col("_b")).drop("_nb", "_b")


def _interleave(a: Column, b: Column, bits: int) -> Column:
    """Morton code of two non-negative ``bits``-bit integers (a takes the odd bits)."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("long"), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("long"), 2 * i))
    return z


def _bucket(value: Column, bounds: list) -> Column:
    """Number of ``bounds`` (sorted, literal) below ``value``, as a balanced
    decision tree of literal comparisons: log2(len) comparisons per row,
    fully code-generated."""
    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(bounds[mid]), node(mid + 1, hi)).otherwise(node(lo, mid))
    return F.when(value.isNull(), F.lit(0)).otherwise(node(0, len(bounds))) if bounds else F.lit(0)


def zorder(df: DataFrame, first: str, second: str, rows_per_file: int = 1_000_000, least_files: int = 8, bits: int = 8,
           sample_rows: int = 20_000) -> DataFrame:
    """Rows ordered along a Z-curve of two columns, range-partitioned into one part for each ``rows_per_file`` rows.

    There are ``least_files`` parts at least, so that a small table's files can be skipped too.

    Each column is mapped to ``2**bits`` buckets at approximate quantiles
    found from a bounded sample, so the mapping is monotone in each column
    and independent of its type; the bucket numbers are then interleaved.
    Written files then each cover a narrow range of both columns, and a
    filter on either column skips most files by their min/max statistics.
    """
    n = 1 << bits
    total = df.count()
    frac = min(1.0, sample_rows / max(total, 1))
    sample = df.select(first, second).sample(False, frac, seed=17).cache()
    bounds = {}
    for c in (first, second):
        # Rank the bounded sample in one task and keep n-1 cut points.
        ranked = sample.select(c).filter(F.col(c).isNotNull()).withColumn(
            "_r", F.percent_rank().over(Window.orderBy(c)))
        cuts = ranked.groupBy(F.floor(F.col("_r") * n).alias("_k")).agg(F.min(c).alias("_v"))
        bounds[c] = [r[0] for r in cuts.orderBy("_k").select("_v").collect()][1:]
    # Buckets are computed once as columns; the interleaving reads each bit of them.
    with_buckets = df.withColumn("_ba", _bucket(F.col(first), bounds[first])).withColumn(
        "_bb", _bucket(F.col(second), bounds[second]))
    return (
        with_buckets.withColumn("_z", _interleave(F.col("_ba"), F.col("_bb"), bits)).drop("_ba", "_bb")
        .repartitionByRange(max(least_files, -(-total // rows_per_file)), "_z", first, second)
        .sortWithinPartitions("_z", first, second)
        .drop("_z")
    )
