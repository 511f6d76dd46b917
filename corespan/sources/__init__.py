"""Inputs: parquet tables, raw text files, order-line and point-file parsers."""
