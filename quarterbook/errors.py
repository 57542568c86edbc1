"""Exceptions that abort a job. Individual bad files or rows never do; they are quarantined instead."""


class JobError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(JobError):
    """A required table, folder or column is missing or empty."""


class IntegrityError(JobError):
    """The operation would violate a warehouse key constraint."""


class NotFoundError(JobError):
    """The requested record does not exist in the warehouse."""


class BadRequestError(JobError, ValueError):
    """A query argument is out of range."""
