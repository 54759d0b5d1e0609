"""Named jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs that write tables or run streams put them in a new folder under the
session's shared checkpoint folder and return the final table as read back.
"""
