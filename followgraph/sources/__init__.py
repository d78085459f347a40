"""Readers and writers: Parquet tables, raw text-line tables and headerless text files."""
