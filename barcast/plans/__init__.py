"""Batch jobs. Each reads from given locations, writes to given locations and is safe to re-run."""
