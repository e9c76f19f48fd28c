"""Batch jobs that modify stored data. Each takes its paths as arguments and is safe to rerun."""
