"""Storage layer: Parquet tables, JSON exports and scratch folders."""
