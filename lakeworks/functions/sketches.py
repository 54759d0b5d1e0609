"""Distinct-count estimates with a mergeable sketch.

The estimate uses Spark's DataSketches HLL aggregate. Its sketch keeps
exact hash coupons while a group is small and switches to HLL registers as
it grows, so small groups (a handful of users in one hour) are counted
essentially exactly, and large ones within the requested relative error.
The sketch is a fixed-size binary buffer, so it merges map-side and in
streaming state like any other aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard error of an HLL sketch with 2**lg_k registers is about 1.04 / sqrt(2**lg_k).
HLL_ERROR_CONSTANT = 1.04


def lg_k_for(rsd: float) -> int:
    """Smallest register-count exponent whose relative standard error is at most ``rsd``."""
    lg = math.ceil(math.log2((HLL_ERROR_CONSTANT / rsd) ** 2))
    return max(4, min(21, lg))


def distinct_estimate(col: str | Column, rsd: float = 0.02) -> Column:
    """Estimated number of distinct non-null values, with relative standard error ``rsd``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k_for(rsd)))
