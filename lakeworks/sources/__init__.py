"""Readers and writers: landed text layouts, XML, workbooks, databases, Parquet tables."""
