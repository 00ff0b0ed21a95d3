"""Readers for every zone: CSV, Parquet, partitioned Parquet and raw text lines."""
