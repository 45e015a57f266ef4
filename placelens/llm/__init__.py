"""Preparing text documents as training data: filtering, duplicates, mixing, token files."""
