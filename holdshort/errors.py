"""Exceptions raised by jobs for problems the caller can act on."""


class HoldshortError(Exception):
    """Base class for this library's exceptions."""


class MissingTableError(HoldshortError):
    """A table was read before its first commit."""


class SchemaMismatchError(HoldshortError):
    """Input rows or files do not match the target schema."""


class ConcurrentWriteError(HoldshortError):
    """A concurrent writer modified the table first. Nothing was committed; retry the job."""


class ChangedLoadError(HoldshortError):
    """A named load was resumed with rows that differ from those it stored. Nothing was written."""


class StrictLoadError(HoldshortError):
    """A strict load encountered values that could not be parsed. Nothing was written."""


class TooManyRowsError(HoldshortError):
    """A result that must be small, such as a model's categories, exceeded its row limit."""


class TrainingDataError(HoldshortError):
    """The training data cannot support the requested model, e.g. because a class is missing."""


class MissingModelError(HoldshortError):
    """A model was requested before one had been trained and saved."""
