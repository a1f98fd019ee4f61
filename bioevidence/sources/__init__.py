"""Scans and sinks: landed tables, Parquet and CSV writers, panel files and API responses."""
