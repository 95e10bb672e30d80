"""Predefined queries, each a function that takes a SparkSession and a directory of input tables.

Read-only queries build a single lazy plan over the inputs. Queries that wrap a job run it in a
temporary lakehouse and return its output. A ``.sql`` file next to a query holds its reference
implementation in plain DuckDB SQL, which the tests compare the query against.
"""
