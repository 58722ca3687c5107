"""Readers and writers: spreadsheet grids, person files, Parquet and CSV."""
