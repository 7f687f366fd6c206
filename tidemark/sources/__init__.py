"""Readers and writers for the shop's Parquet feeds and exported folders."""

from tidemark.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
