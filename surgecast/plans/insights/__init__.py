"""Analyses of how signals and storms relate to prices."""
