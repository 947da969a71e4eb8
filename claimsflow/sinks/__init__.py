"""Sinks: CSV snapshots, Parquet outputs, published copies and named tables."""
