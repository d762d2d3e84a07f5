"""Output sinks: Parquet tables, report workbooks and the notification outbox."""
