"""Exceptions raised by jobs."""


class StarloomError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SourceError(StarloomError):
    """A source file is missing, empty or malformed."""


class SchemaMismatchError(StarloomError):
    """The input columns don't match the target table's schema."""


class LoadError(StarloomError):
    """A load was rejected or failed."""
