"""Restartable batch jobs that read and write lakehouse tables."""
