"""Reading the raw feeds and writing results: Parquet tables, CSV extracts, SQL views."""

from procura.sources.tables import RawTables, load_raw_tables, table_path

__all__ = ["RawTables", "load_raw_tables", "table_path"]
