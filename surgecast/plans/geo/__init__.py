"""Geospatial queries on storm tracks, their buffers and nearby refineries."""
