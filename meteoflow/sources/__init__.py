"""Readers of landed inputs: Parquet tables, observation files and fixed-width lists."""
