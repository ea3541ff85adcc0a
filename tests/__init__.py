"""Tests for the statmill package."""
