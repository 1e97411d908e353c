"""Typed scans of the landed tables, forecast blocks and the partitioned Parquet sink."""
