"""lakeworks: lakehouse ETL and analytics as Spark DataFrame jobs.

The package turns landed raw data (text lines, delimited and fixed-width
files, JSON, XML, spreadsheets, database tables) into bronze, silver and
gold tables in batch or as streams, checks data quality, repairs and
erases records, keeps versioned tables, and answers web-shop, sensor,
order and game questions.

Layout:
  sources    readers and writers for files, tables and databases
  functions  column-level helpers (time, text, user-defined functions)
  operators  reusable DataFrame -> DataFrame transformations
  plans      the business pipelines and queries built from operators
  streaming  Structured Streaming sources, sinks and stream jobs
  jobs       one function per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
