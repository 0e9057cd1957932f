"""Table readers and writers: Parquet tables, streams and the text cost ledger."""

from voltaic.sources.tables import (PROJECT_TABLES, TELEMETRY_COLUMNS, from_records, read_table,
                                    save_table, scan, stream_path, stream_table, table_path)

__all__ = ["PROJECT_TABLES", "TELEMETRY_COLUMNS", "from_records", "read_table", "save_table",
           "scan", "stream_path", "stream_table", "table_path"]
