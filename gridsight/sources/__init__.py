"""Raw feed schemas, Parquet and CSV readers, and table storage."""
