"""Queries that populate the serving tables and export records."""
