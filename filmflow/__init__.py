"""filmflow: rating analytics and web access-log jobs on Spark DataFrames.

The package is organised by role:

* ``sources``   – typed readers and writers: Parquet tables, delimited text,
  keyed and document stores, JDBC, warehouse tables and views.
* ``functions`` – column expressions (dates, rounding, text, log parsing).
* ``operators`` – reusable DataFrame building blocks (rating statistics,
  global ranking, top-k, upserts, line validation, sketches, sessions).
* ``plans``     – the end-to-end reports built from those blocks.
* ``streaming`` – Structured Streaming jobs over spool folders.
* ``jobs``      – one entry point per report taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
