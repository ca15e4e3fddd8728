"""Exceptions raised by barcast jobs."""


class BarcastError(Exception):
    """Base class for errors raised explicitly by this library."""


class SourceError(BarcastError):
    """An input table is missing or lacks a declared column."""


class ModelError(BarcastError):
    """A model is missing, malformed, or does not reproduce its training-time scores."""


class TrainingError(BarcastError):
    """There are too few rows or dates to fit and evaluate a model."""


class PublishError(BarcastError):
    """A run could not publish its insights."""
