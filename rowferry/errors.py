"""Exceptions raised for invalid or failed requests."""


class RequestError(ValueError):
    """A pull or push references an unknown table, column or mode, or contains a value that cannot be converted."""


class PushRefused(RequestError):
    """An atomic push was rejected because an input line failed. Nothing was written."""


class VerificationError(RuntimeError):
    """A written table does not match its expected contents."""


class DatabaseError(RuntimeError):
    """The database rejected a statement and the transaction was rolled back."""
