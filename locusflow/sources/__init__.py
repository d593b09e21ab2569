"""Readers and writers: landed delimited files, seeds and published tables."""
