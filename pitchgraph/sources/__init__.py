"""Readers and writers: Parquet tables, N-Triples text, semicolon CSV and saved models."""
