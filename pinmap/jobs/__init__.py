"""Batch job entry points that take input and output paths."""
