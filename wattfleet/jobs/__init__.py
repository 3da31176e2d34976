"""Batch jobs that read from and write to given paths. Each job is safe to interrupt at any point and rerun."""
