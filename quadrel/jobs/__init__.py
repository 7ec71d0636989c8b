"""Batch jobs that take paths, run several operators and publish their outputs."""
