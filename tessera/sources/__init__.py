"""Readers and writers: Parquet tables, delimited text and tab-separated output sets."""
