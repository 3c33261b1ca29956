"""Typed table reads and file sinks."""

from partsflow.sources.tables import TABLE_SCHEMAS, read_table, read_tables

__all__ = ["TABLE_SCHEMAS", "read_table", "read_tables"]
