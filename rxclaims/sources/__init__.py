"""Readers: Parquet tables, catalog tables, CSV deliveries and JSON documents."""
