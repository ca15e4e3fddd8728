"""Training, persistence, scoring and explanation of boosted tree models."""
