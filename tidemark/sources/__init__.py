"""Scans: landed Parquet tables, delivered CSV files with lineage, header checks."""
