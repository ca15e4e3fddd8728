"""Spark runtime utilities shared by all layers: scratch storage, file system access and concurrent jobs."""
