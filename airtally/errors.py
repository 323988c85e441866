"""Exception types that let callers distinguish between job failures."""


class AirtallyError(Exception):
    """Base class for this package's custom exceptions."""


class PeriodError(AirtallyError, ValueError):
    """A date range ends before it starts."""


class NoFeedFilesError(AirtallyError):
    """No file in the feed directory matches the feed filename pattern."""


class NoUsableRowsError(AirtallyError):
    """Feed files exist, but all are too small, empty or unreadable."""


class LookupFileError(AirtallyError):
    """A required lookup file is missing or lacks a required column."""


class LayoutError(AirtallyError):
    """A table or uploaded file does not match the expected schema."""


class ForeignOutputError(AirtallyError):
    """An output path contains files not written by this package and will not be overwritten."""


class NothingPublishedError(AirtallyError):
    """A versioned table was read before its first version was committed."""


class RowCountError(AirtallyError):
    """A job's input and output row counts do not reconcile."""


class ConvergenceError(AirtallyError):
    """An iterative fit did not converge within its tolerance."""
