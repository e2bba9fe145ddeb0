"""Readers and writers: raw extracts, CSV text, the Parquet lake, tables, serving upserts and extracts."""
