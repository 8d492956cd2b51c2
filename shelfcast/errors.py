"""Exceptions for user-actionable job failures."""


class ShelfcastError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(ShelfcastError):
    """A required table or model has not been written yet."""


class NotEnoughDataError(ShelfcastError):
    """There are no rows to fit a model on."""


class NotConvergedError(ShelfcastError):
    """An iterative fit did not converge to within its tolerance."""


class ConflictingWriteError(ShelfcastError):
    """A concurrent writer modified a table while this job was working on it."""


class ConfigurationError(ShelfcastError):
    """The session or catalog is misconfigured for the job, or the data exceeds a limit."""
