"""Data sources: ingested Parquet tables, workbook folders and CSV snapshots."""
