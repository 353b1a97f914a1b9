"""Output directory management for a single job run."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import RequestError
from rowferry.functions.sql import column_refs
from rowferry.session import side_by_side
from rowferry.sources.ndjson import to_json_lines, read_rows
from rowferry.sources.storage import SharedPath, get_checkpoint_dir

# Gzip is not splittable, so each file is read by a single task and should stay small.
LINES_PER_GZIP_FILE = 100_000


class OutputFolder:
    """A directory of named outputs that are published atomically and never overwritten.

    Each output is written under ``_staging`` and renamed into place. Rerunning an interrupted job with
    the same directory therefore skips completed outputs. A run with different input needs a new
    directory. If ``root`` is omitted, one is created under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else f"{get_checkpoint_dir(spark)}/rowferry-run-{uuid.uuid4().hex}"
        )

    @classmethod
    def reserved(
        cls, spark: SparkSession, root: str | None, *job_signature: object
    ) -> OutputFolder:
        """Reserve a directory for a job and its arguments. Raise ``RequestError`` if it has another job's outputs."""
        folder = cls(spark, root)
        if root:
            folder.reserve(repr(job_signature))
        return folder

    def reserve(self, job_signature: str) -> None:
        """Reserve the directory for ``job_signature``. Raise ``RequestError`` if it has another job's outputs."""
        digest = hashlib.sha256(job_signature.encode()).hexdigest()[:16]
        markers = self.names_in("_purpose")
        if markers and markers[-1].endswith(digest):
            return
        if set(self.names_in(".")) - {"_purpose", "_staging"}:
            raise RequestError(f"{self.root} holds the results of another run")
        self.document(f"_purpose/{len(markers):06}-{digest}", {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self.path(name)).exists()

    def names_in(self, name: str) -> list[str]:
        return SharedPath(self.spark, self.path(name)).child_names()

    def staging_path(self) -> str:
        return self.path(f"_staging/{uuid.uuid4().hex}")

    def adopt(self, staged_path: str, name: str) -> None:
        """Commit a completed write by moving ``staged_path`` to the output ``name``."""
        SharedPath(self.spark, staged_path).move_to(
            SharedPath(self.spark, self.path(name))
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write the output ``name`` with ``write_fn`` unless it already exists, and return its path."""
        if not self.has(name):
            staged_path = self.staging_path()
            write_fn(staged_path)
            self.adopt(staged_path, name)
        return self.path(name)

    def table(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Write a Parquet table and read it back as a DataFrame."""
        path = self.publish(name, df.write.partitionBy(*partition_cols).parquet)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .selectExpr(*column_refs(df.columns))
        )

    def revise(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the Parquet table ``name``, archiving any previous version under ``_superseded``."""
        staged_path = self.staging_path()
        df.write.parquet(staged_path)
        if self.has(name):
            self.adopt(
                self.path(name),
                f"_superseded/{name}/{len(self.names_in(f'_superseded/{name}')):06}",
            )
        self.adopt(staged_path, name)

    def tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent Parquet tables concurrently."""
        return side_by_side(
            self.spark, lambda name: self.table(name, tables[name]), tables
        )

    def lines(
        self,
        name: str,
        df: DataFrame,
        *partition_cols: str,
        only: str | None = None,
        gzip: bool = False,
    ) -> str:
        """Write ``df`` as NDJSON, optionally gzipped, and return the path. See ``to_json_lines`` for ``only``."""
        writer = to_json_lines(df, *partition_cols, only=only).write.partitionBy(
            *partition_cols
        )
        if gzip:
            writer = writer.options(
                compression="gzip", maxRecordsPerFile=LINES_PER_GZIP_FILE
            )
        return self.publish(name, writer.text)

    def ndjson(self, name: str, df: DataFrame, gzip: bool = False) -> DataFrame:
        """Write all columns of ``df`` as NDJSON and read the output back as a DataFrame."""
        return read_rows(self.spark, self.lines(name, df, gzip=gzip), df.schema)

    def document(self, name: str, content: object) -> str:
        """Write a small JSON document, such as table metadata."""
        text = json.dumps(content, ensure_ascii=False, indent=2) + "\n"
        return self.publish(
            name, lambda path: SharedPath(self.spark, path).write_text(text)
        )
