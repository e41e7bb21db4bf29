"""Domain-agnostic DataFrame transformations that can be chained with ``DataFrame.transform``.

Column names with a leading underscore are reserved for the operators' temporary columns.
"""
