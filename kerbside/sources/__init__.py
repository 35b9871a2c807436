"""Landed text and ZIP archives, the Parquet lake, its tables and incremental changes."""
