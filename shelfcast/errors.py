"""Exceptions raised when a job's input or output fails validation."""


class InputError(ValueError):
    """Raised when an input is missing or malformed."""


class CheckError(RuntimeError):
    """Raised when a result fails a check and is not published."""
