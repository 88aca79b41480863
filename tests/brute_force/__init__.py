"""Brute-force Python reference implementations of the jobs, processing one row or company at a time."""
