"""Tests for the corpus operators, using brute-force reference implementations and synthetic data."""
