"""Readers and writers for JSON Lines exports, Parquet and gold datasets, keyed tables and the catalog."""
