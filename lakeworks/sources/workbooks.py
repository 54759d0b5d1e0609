"""Reading a named sheet from a folder of spreadsheet workbooks (.xlsx).

Each workbook is a zip of XML parts. Spark lists and reads the files
(``binaryFile``), spreading workbooks over tasks; a small per-file helper
opens the zip, finds the named sheet and emits one row per non-empty cell
(shared strings resolved). The cells are then turned into table rows with
Spark: keep the block from the start cell on, take the header row (or a
declared schema) for names, and gather each data row's cells by column.
Empty and missing cells are null.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = "file string, row int, col int, value string"


def cell_position(ref: str) -> tuple[int, int]:
    """'B3' -> (3, 2): 1-based row and column of an A1-style reference."""
    m = re.fullmatch(r"([A-Za-z]+)([0-9]+)", ref)
    if not m:
        raise ValueError(f"not a cell reference: {ref!r}")
    col = 0
    for ch in m.group(1).upper():
        col = col * 26 + (ord(ch) - ord("A") + 1)
    return int(m.group(2)), col


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _sheet_cells(content: bytes, sheet: str) -> Iterator[tuple[int, int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in book.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship") if r.get("Id") == rid)
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{{{_NS['m']}}}si")]
        for _, el in ET.iterparse(io.BytesIO(z.read(part))):
            if el.tag != f"{{{_NS['m']}}}c":
                continue
            row, col = cell_position(el.get("r"))
            kind = el.get("t")
            v = el.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(el)
            else:
                value = v.text if v is not None else None
            el.clear()
            if value is not None and value != "":
                yield row, col, value


def workbook_cells(files: DataFrame, sheet: str) -> DataFrame:
    """Non-empty cells (file, row, col, value) of ``sheet`` in each workbook of a binaryFile DataFrame."""
    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [(p, r, c, v) for p, content in zip(pdf["path"], pdf["content"])
                   for r, c, v in _sheet_cells(bytes(content), sheet)]
            yield pd.DataFrame(out, columns=["file", "row", "col", "value"])

    return files.select("path", "content").mapInPandas(unzip, CELL_SCHEMA)


def typed_cell(value: Column, kind: DataType) -> Column:
    """A cell's text as a value of ``kind``, null if it does not fit; whole numbers may be written as 11.0 or 1.1E1."""
    plain, number = value.try_cast(kind), value.try_cast("double")
    return F.coalesce(plain, F.when(number % 1 == 0, number.try_cast(kind))) if isinstance(kind, IntegralType) else plain


def read_workbooks(spark: SparkSession, path: str, sheet: str, start_cell: str = "A1", header: bool = True,
                   schema: StructType | None = None) -> DataFrame:
    """Rows of ``sheet`` in every .xlsx workbook under ``path``, from ``start_cell`` on.

    With ``header`` the first row of the block names the columns (or is
    skipped when ``schema`` is given); values are cast to the schema's types,
    text that does not fit giving null. Each row carries its workbook path
    in ``_file``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true").load(path)
    r0, c0 = cell_position(start_cell)
    cells = workbook_cells(files, sheet).filter((F.col("row") >= r0) & (F.col("col") >= c0))
    if schema is None:
        # Header names come from the first workbook's header row (one row of cells).
        first = files.select(F.min("path")).first()[0]
        head = (cells.filter((F.col("file") == first) & (F.col("row") == r0))
                .orderBy("col").select("col", "value").collect())
        schema = StructType([StructField(h.value, StringType()) for h in head])
        positions = [h.col for h in head]
    else:
        positions = [c0 + i for i in range(len(schema.fields))]
    data = cells.filter(F.col("row") > r0) if header else cells
    rows = data.groupBy("file", "row").agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("_c"))
    return rows.select(
        F.col("file").alias("_file"),
        *[typed_cell(F.try_element_at("_c", F.lit(pos)), f.dataType).alias(f.name) for pos, f in zip(positions, schema.fields)],
    )
