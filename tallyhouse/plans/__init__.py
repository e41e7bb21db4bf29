"""Batch jobs, one package per domain.

In each package, ``queries`` applies the domain's functions to the tables in a data directory, and ``sql``
provides independent DuckDB reference queries that the tests compare against.
"""
