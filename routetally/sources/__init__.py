"""Batch and streaming readers for CSV directories, raw text and Parquet tables."""
