"""Exceptions that report invalid input early, before Spark fails with a less helpful message."""


class SchemaError(ValueError):
    """A column is missing or has the wrong type."""


class FitError(ValueError):
    """The requested model cannot be fitted to the input data."""


class TooLargeError(ValueError):
    """An aggregate that should be bounded by the model size grows with the input data instead."""
