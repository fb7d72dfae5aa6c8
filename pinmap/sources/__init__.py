"""Readers and writers: delimited text, shapefiles, Parquet tables and shared scratch space."""
