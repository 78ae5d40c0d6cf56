"""Schemas, readers, writers and keyed tables."""

from tessera.sources.tables import read_table, snapshot, table_path, write_parquet

__all__ = ["read_table", "snapshot", "table_path", "write_parquet"]
