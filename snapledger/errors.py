"""Custom exceptions raised by jobs."""

from collections.abc import Iterable


class PermanentError(Exception):
    """Base class for non-retryable failures. Steps that raise it are not retried."""


class MissingSettings(PermanentError):
    """Required settings are unset or empty."""

    def __init__(self, names: Iterable[str]):
        self.names = list(names)
        super().__init__(f"missing settings: {', '.join(self.names)}")


class ColumnMismatchError(PermanentError):
    """A table or its incoming rows do not have the expected columns."""


class QualityCheckError(PermanentError):
    """A table failed its post-load data quality check."""


class LoadRefused(PermanentError):
    """A snapshot, file or batch was rejected as incomplete or invalid."""


class ConcurrentWriteError(Exception):
    """Another job published a version of the table after this one opened it."""


class DatabaseError(Exception):
    """A database connection or statement failed. The message contains no credentials."""
