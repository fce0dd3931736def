"""Exceptions for errors that the caller can fix."""


class InputError(ValueError):
    """Raised when an input, path or setting is invalid. The message says which one and why."""
