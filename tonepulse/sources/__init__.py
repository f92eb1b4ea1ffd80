"""Sources and sinks: parquet tables, the message bus and the post store."""
