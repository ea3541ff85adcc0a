"""Readers for input tables, plain files and URLs."""
