"""Exceptions that callers are expected to handle."""


class TillsiftError(Exception):
    """Base class for errors caused by data or configuration rather than by a bug."""


class InputError(TillsiftError, ValueError):
    """Raised when an input cannot be loaded. `cause` is a short, stable error code."""

    def __init__(self, cause: str, message: str):
        super().__init__(f"{cause}: {message}")
        self.cause = cause


class UnusableDataError(TillsiftError, ValueError):
    """Raised when the data is readable but the requested result is undefined for it."""


class VerificationError(TillsiftError):
    """Raised when a result fails a cross-check and must not be used."""


class SetupError(TillsiftError):
    """Raised when the Spark session is missing required configuration."""
