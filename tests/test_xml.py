"""XML elements over several lines, blocks and files."""

from __future__ import annotations

import pytest

from lakeworks.sources import xml

# A made-up catalogue.
CATALOGUE = """<?xml version="1.0"?>
<items><item id="1"><name>one</name></item><item id="2"/>
<items-note>no item</items-note>
<item
  id="3"
><name>three
lines</name>
</item> text <item id="4"><name/></item><!-- <item id="5"/> --><item id="6"><!-- inside --><name>six</name></item>
<!--
<item id="7"><name>seven</name></item>
<item id="8"> -->
<item id="9">
<name>nine</name>


</item>
</items>
<item id="10"><name>never closed</name>"""
WANTED = [("1", "one"), ("2", None), ("3", "three\nlines"), ("4", None), ("6", "six"), ("9", "nine")]


def found(lines):
    parsed = xml.parse_xml_elements(lines, "item", "_id string, name string").collect()
    return sorted((r["_id"], r["name"] or None) for r in parsed)


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_elements_over_lines_and_blocks(spark, monkeypatch, block_lines):
    monkeypatch.setattr(xml, "BLOCK_LINES", block_lines)
    rows = list(enumerate(CATALOGUE.split("\n"), 1))
    assert found(spark.createDataFrame(rows[::-1], "line_no long, line string").repartition(4)) == WANTED


def test_elements_of_a_split_file(spark, tmp_path):
    (tmp_path / "catalogue.xml").write_text(CATALOGUE)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "90")
    try:
        lines = xml.read_ordered_lines(spark, str(tmp_path / "catalogue.xml"))
        assert lines.select("block").distinct().count() > 3
        assert found(lines) == WANTED
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
