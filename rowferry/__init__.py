"""Pull, push, validate and reconcile relational tables with Spark."""

from rowferry.errors import DatabaseError, PushRefused, RequestError, VerificationError
from rowferry.model import Catalog, ColumnSpec, Relation, TableSpec
from rowferry.operators.changes import ChangeSet
from rowferry.operators.pull import Pull, pull
from rowferry.operators.push_log import PushLog
from rowferry.session import build_session
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder

__all__ = [
    "Catalog",
    "ChangeSet",
    "ColumnSpec",
    "Database",
    "DatabaseError",
    "OutputFolder",
    "Pull",
    "PushLog",
    "PushRefused",
    "Relation",
    "RequestError",
    "TableSpec",
    "VerificationError",
    "build_session",
    "pull",
]
