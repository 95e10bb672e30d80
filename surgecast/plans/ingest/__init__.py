"""Ingestion of landed documents and archive files into bronze."""
