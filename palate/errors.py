"""Exceptions raised when a job cannot process its input."""


class MissingColumnsError(ValueError):
    """A source table is missing required columns."""


class SizeLimitExceededError(ValueError):
    """An input that must be small, such as a stop word list or class set, exceeds its limit."""


class NothingToFitError(ValueError):
    """The training set has no rows."""


class NotPublishedError(LookupError):
    """Nothing has been published under the requested name."""


class StaleStageError(ValueError):
    """A published stage was built from a different source or with different settings."""


class UnseenCategoryError(ValueError):
    """A row contains a category that was not seen during fitting."""


class NotConvergedError(RuntimeError):
    """A fit that requires convergence reached its iteration limit."""
