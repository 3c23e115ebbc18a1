"""Exceptions raised by the library. Spark and database errors propagate unchanged."""


class KeyloomError(Exception):
    """Base class for all keyloom errors."""


class SchemaError(KeyloomError, ValueError):
    """Columns are missing, unknown, ambiguous or of an incompatible type."""


class UnsupportedFormatError(KeyloomError, ValueError):
    """No reader exists for a file's format."""


class KeyViolationError(KeyloomError):
    """A primary key is null or duplicated."""


class MissingKeyError(KeyloomError):
    """The target table of an upsert has no declared primary key."""


class TableNotFoundError(KeyloomError):
    """A table, or the requested version of it, was never committed."""


class WriteConflictError(KeyloomError):
    """A write cannot be committed because the table state has changed since the write started."""


class OutOfOrderError(KeyloomError):
    """Loading an older date would overwrite data already loaded for a newer date."""
