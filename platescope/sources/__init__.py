"""Readers and writers: Parquet tables, landed rows, workbooks, stored outputs."""
