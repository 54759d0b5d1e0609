"""User-defined functions in their three forms: row-at-a-time, vectorised and SQL.

A Python function can reach Spark row by row, as an Arrow-batched
vectorised function, or registered by name for SQL. The built-in
``substring`` does the same work inside the JVM and is what a job should
use in a hot path; these forms serve callers that need a named SQL
function, and all three give the same answer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def first_char(text: str | None) -> str | None:
    """The first Unicode character of a text; '' for ''; None for None."""
    if text is None:
        return None
    return text[:1]


first_char_udf = F.udf(first_char, StringType(), useArrow=True)


@F.pandas_udf(StringType())
def first_char_vectorized(texts: pd.Series) -> pd.Series:
    return texts.str.slice(0, 1)


def register_first_char(spark: SparkSession, name: str = "first_letter") -> str:
    """Register the vectorised form so SQL can call ``name(col)``."""
    spark.udf.register(name, first_char_vectorized)
    return name
