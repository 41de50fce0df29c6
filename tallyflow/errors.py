"""Exceptions raised by tallyflow."""


class TallyflowError(Exception):
    """Base class for all tallyflow errors."""


class DocumentError(TallyflowError, ValueError):
    """A metadata document or its parameters are invalid."""


class MissingColumnsError(TallyflowError, ValueError):
    """A dataset is missing a column required by an operator."""


class WriteRejectedError(TallyflowError):
    """A write was rejected and the target is unchanged."""


class MergeConflictError(WriteRejectedError):
    """Several incoming rows match one stored row, so the result would be arbitrary."""


class SchemaConflictError(WriteRejectedError):
    """A source column is incompatible with the target column of the same name."""


class OutputExistsError(WriteRejectedError):
    """The target already exists and the save mode does not allow modifying it."""


class TableNotFound(TallyflowError):
    """The table has never been written."""


class TableUnreadableError(TallyflowError):
    """The table path contains data that is not a readable table."""


class OutOfOrderError(TallyflowError):
    """A job that requires ordered input received a new row that sorts before rows it has already processed."""


class UnreadableInputError(TallyflowError):
    """An input file cannot be read without altering or losing some of its text."""


class AmbiguousLoadError(TallyflowError):
    """Multiple runs share a load date, so their rows cannot be distinguished."""
