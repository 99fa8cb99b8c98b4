"""Readers and writers for deliveries: directory trees, JSON Lines, delimited text and Parquet."""
