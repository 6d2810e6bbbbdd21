"""Exceptions caused by bad data, as opposed to cluster failures or bugs."""


class DataError(Exception):
    """Base class for data errors. Retrying with the same input will fail again."""


class MalformedInputError(DataError):
    """Raised when a strict load encounters lines it cannot parse."""


class QualityCheckError(DataError):
    """Raised when a table is empty or violates an integrity constraint."""


class IncompleteTableError(DataError):
    """A table that a job needs was never written, or its write was stopped midway."""
