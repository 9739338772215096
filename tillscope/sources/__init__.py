"""Readers for invoice files, order messages and folders of Parquet tables."""
