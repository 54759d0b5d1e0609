"""Delimited and JSON files, read with an inferred or a declared schema, and JSON-lines output.

Inferring a schema costs an extra pass over the data; jobs that read the
same layout repeatedly infer it once (``infer_json_schema`` on a sample
file) and then read with the declared schema, which also lets streams
read the layout.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JSON_TIMES = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: StructType | str | None = None) -> DataFrame:
    """Tab-, comma- or colon-separated text; with no schema the column types are inferred."""
    r = spark.read.option("sep", sep).option("header", header)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def infer_json_schema(spark: SparkSession, sample_path: str) -> str:
    """The nested schema of a sample of JSON lines, as a DDL string to declare later reads with."""
    return spark.read.json(sample_path).schema.toDDL()


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; with a declared schema, fields missing from a line are null."""
    r = spark.read.option("timestampFormat", JSON_TIMES)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """One JSON object per row; times keep their microseconds, and ``read_json`` gives the same rows back."""
    df.write.mode(mode).option("timestampFormat", JSON_TIMES).json(path)
    return path


def inline_dimension(spark: SparkSession, rows: pd.DataFrame | list, schema: StructType | str | None = None) -> DataFrame:
    """A small literal or pandas lookup as a DataFrame marked for broadcast joins.

    Only for lookups whose size is fixed by their definition (a handful of
    codes or labels); data that grows belongs in a table.
    """
    return F.broadcast(spark.createDataFrame(rows, schema))
