"""Inputs: parquet tables, topic-shaped records, text lines and their stream forms."""
