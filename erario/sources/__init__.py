from erario.sources.tables import RAW_SCHEMAS, read_table, read_tables

__all__ = ["RAW_SCHEMAS", "read_table", "read_tables"]
