"""Readers for the landed tables and writers for stage outputs."""
