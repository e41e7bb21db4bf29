"""Batch profiling of uploaded CSV files with arbitrary encodings and schemas."""
