"""Batch jobs that compose operators, persist state and publish output files."""
