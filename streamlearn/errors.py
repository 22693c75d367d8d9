"""Errors that callers are expected to handle."""


class TrainingDataError(ValueError):
    """Raised when the requested model cannot be trained from the given data."""


class RoundTripError(RuntimeError):
    """Raised when newly written data fails read-back verification."""
