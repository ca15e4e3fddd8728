"""Storage-independent DataFrame transformations used by the jobs."""
