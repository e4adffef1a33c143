"""Readers for Parquet tables, folders of text files and zip archives, all with explicit schemas."""
