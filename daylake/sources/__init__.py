"""Readers: landed export files (CSV and JSON), Parquet tables, connector sources."""
