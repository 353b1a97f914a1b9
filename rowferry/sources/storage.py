"""Shared cluster storage, including intermediate tables persisted there to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_active_scratch_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


class SharedPath:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create a small binary file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self._path.toString()} to {target._path.toString()}"
            )


class ScratchFolder(SharedPath):
    """A temporary directory for intermediate tables. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession):
        self.path = f"{get_checkpoint_dir(spark)}/rowferry-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")
        self._files.deleteOnExit(self._path)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Make this the active scratch directory within the block, so a long-running job can clean up early."""
        token = _active_scratch_folder.set(self.path)
        try:
            yield
        finally:
            _active_scratch_folder.reset(token)

    def close(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the active scratch directory, falling back to an application-scoped one."""
    with _scratch_lock:
        cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = ScratchFolder(spark).path
    return f"{_active_scratch_folder.get() or _scratch_folders[cache_key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given.

    Writing to Parquet truncates lineage like a checkpoint does. Unlike a checkpoint, it supports
    column pruning and gives the planner real size statistics for choosing join strategies.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like ``materialize``, but partitioned by ``partition_col`` to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def releases_scratch(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
        with closing(ScratchFolder(rows.sparkSession)) as scratch:
            with scratch.in_use():
                result = compute(rows, *args, **kwargs)
            return materialize(result)

    return wrapper
