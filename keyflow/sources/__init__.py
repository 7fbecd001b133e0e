"""Readers for the raw feeds, as bounded tables and as streams."""
