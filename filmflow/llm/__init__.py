"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to a folder of Parquet
tables.  Nothing else in the library depends on this subpackage.
"""
