"""Shared test fixtures, synthetic tables and brute-force reference implementations."""
