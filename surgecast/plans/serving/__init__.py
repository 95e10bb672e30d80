"""Serving queries for the dashboard."""
