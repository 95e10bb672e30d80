"""Cleaned, typed and deduplicated tables."""
