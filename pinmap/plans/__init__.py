"""Resumable job pipelines whose stages exchange data through files."""
