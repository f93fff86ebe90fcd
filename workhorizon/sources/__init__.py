"""Readers and writers: Parquet tables, CSV lookups, XLSX workbooks and output folders."""
