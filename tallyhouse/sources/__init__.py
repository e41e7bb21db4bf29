"""Readers and writers. Paths and connection settings always come from the caller."""
