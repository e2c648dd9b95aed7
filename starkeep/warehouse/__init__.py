"""Parquet tables with atomic multi-table commits."""
