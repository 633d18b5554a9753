"""Readers and writers: Parquet tables, CSV and mask files, and JDBC."""
