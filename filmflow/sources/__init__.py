"""Readers and writers for tables, text files, stores and databases."""
