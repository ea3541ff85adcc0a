"""Sentiment model scoring, evaluation, training and versioning."""
