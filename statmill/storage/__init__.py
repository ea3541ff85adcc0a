"""Append-only storage for job results. Output from earlier runs is never overwritten or deleted."""
