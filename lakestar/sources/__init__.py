"""Source tables: declared schemas, Parquet and CSV readers, and the extract-line parser."""
