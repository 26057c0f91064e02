"""Readers for the raw feeds, criteria presets, allow-lists and delimited files."""
