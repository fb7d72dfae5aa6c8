"""Incident and post analyses, implemented as DataFrame transformations."""
