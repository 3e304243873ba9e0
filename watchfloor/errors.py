"""Exceptions for errors the caller can fix. The CLI prints them without a traceback."""


class WatchfloorError(Exception):
    """Base class for all watchfloor exceptions."""


class InvalidRequest(WatchfloorError, ValueError):
    """Raised when job arguments are malformed, conflicting or unsafe."""


class UnusableInput(WatchfloorError):
    """Raised when required input data is missing or has an unexpected structure."""
