"""Declared schemas, table readers, and CSV / JDBC input and output."""

from cardwatch.sources.tables import read_table

__all__ = ["read_table"]
