"""Sources and sinks: declared schemas, Parquet tables, CSV snapshots, triangle files."""

from tessera.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
