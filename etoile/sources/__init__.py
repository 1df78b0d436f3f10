"""Sources: the school extract tables, JDBC scans and typed reads."""

from etoile.sources.tables import SOURCE_SCHEMAS, FrameSources, Sources, read_table, source_schema

__all__ = ["SOURCE_SCHEMAS", "FrameSources", "Sources", "read_table", "source_schema"]
