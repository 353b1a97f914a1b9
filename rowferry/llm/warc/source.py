"""The ``warc`` data source. Paths are opened with PyArrow, so they may be local, ``hdfs:``, ``s3:`` or ``gs:``."""

from __future__ import annotations

import io
import json
import operator
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from rowferry.llm.warc.records import Record, WarcError, serialize_record, read_records

COLUMNS = (
    "file string, offset long, record_type string, record_id string, date string, target_uri string, "
    "content_type string, content_length long, payload_digest string, refers_to string, "
    "headers map<string, string>, http_status int, payload binary"
)

_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_INDEX_STEP_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 18
_OPEN_COST_BYTES = 1 << 20
_COLUMN_GETTERS: dict[str, Callable[[str, Record], Any]] = {
    "file": lambda file, _: file,
    "offset": lambda _, record: record.offset,
    "record_type": lambda _, record: record.headers.get("warc-type"),
    "headers": lambda _, record: record.headers,
    "http_status": lambda _, record: record.http_status,
    "payload": lambda _, record: record.payload,
}
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcSource(ds.DataSource):
    """Reads plain or gzipped WARC archives from a file or directory tree, and writes gzipped archives to a directory.

    The read schema defaults to ``COLUMNS``. In a user-specified schema, any other column maps to a header, with or
    without the ``WARC-`` prefix: ``ip_address`` maps to ``WARC-IP-Address``. Missing headers are null. Payloads are
    decoded only if the schema includes ``payload``. A corrupt record fails the read with an error naming its file.

    Writes require the columns ``headers`` (map) and ``block`` (binary); null is treated as empty for both.

    Options: ``split_bytes`` (bytes per read task), ``file_bytes`` (output file rollover size) and ``level`` (gzip
    compression level).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise WarcError("archives are never overwritten; use the mode append")
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    file: str
    size: int
    start: int
    end: int


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path = options["path"]
        self._split_bytes = int(options.get("split_bytes", 128 << 20))
        self._schema, self._filters = schema, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down header filters and return the unsupported ones.

        HTTP status filters run last because they require reading the start of the block.
        """
        self._filters = sorted(
            filter(_pushdown_column, filters),
            key=lambda test: _pushdown_column(test) == "http_status",
        )
        return [predicate for predicate in filters if not _pushdown_column(predicate)]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Split files that have a record offset index, and bin-pack small files into partitions."""
        split_groups, partition_bytes = [[]], 0
        for split in self._stretches():
            cost_bytes = split.end - split.start + _OPEN_COST_BYTES
            if partition_bytes and partition_bytes + cost_bytes > self._split_bytes:
                split_groups.append([])
                partition_bytes = 0
            split_groups[-1].append(split)
            partition_bytes += cost_bytes
        return [ds.InputPartition(splits) for splits in split_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        getters = {field.name: _column_getter(field) for field in self._schema}
        predicates = [
            (predicate, getters[_pushdown_column(predicate)])
            for predicate in self._filters
        ]
        filesystem, _ = _resolve_filesystem(self._path)
        for split in partition.value:
            rows = (
                [getter(split.file, record) for getter in getters.values()]
                for record in _read_split_records(filesystem, split)
                if all(
                    _evaluate_filter(predicate, getter(split.file, record))
                    for predicate, getter in predicates
                )
            )
            try:
                yield from _to_record_batches(rows, to_arrow_schema(self._schema))
            except WarcError as error:
                raise WarcError(f"{split.file}: {error}") from error

    def _stretches(self) -> Iterator[_FileSplit]:
        filesystem, root = _resolve_filesystem(self._path)
        file_infos = filesystem.get_file_info([root, _index_path(root)])
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        file_sizes = {
            info.path: info.size for info in file_infos if info.is_file and info.size
        }
        for path, size in sorted(file_sizes.items()):
            if not any(
                part.startswith(("_", "."))
                for part in path.removeprefix(root).split("/")
            ):
                step = self._split_bytes if _index_path(path) in file_sizes else size
                yield from (
                    _FileSplit(path, size, start, min(start + step, size))
                    for start in range(0, size, step)
                )


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    files: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt. On job commit, only files from accepted attempts are renamed."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._level = int(options.get("level", 6))
        self._file_bytes = int(options.get("file_bytes", 10**9))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        members = (
            serialize_record(headers, block or b"", self._level)
            for batch in iterator
            for headers, block in zip(
                _iter_map_entries(batch["headers"]),
                batch["block"].to_pylist(),
                strict=True,
            )
        )
        output_paths = []
        for first_member in members:
            output_paths.append(
                f"{output_dir}/part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
            )
            filesystem.create_dir(output_dir)
            self._fill(filesystem, output_paths[-1], chain([first_member], members))
        return _WarcCommitMessage(output_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.files for message in messages):
            filesystem.move(_pending_path(path), path)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, members: Iterable[bytes]
    ) -> None:
        offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            _pending_path(path), compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for member in members:
                if bytes_written - offsets[-1] >= _INDEX_STEP_BYTES:
                    offsets.append(bytes_written)
                bytes_written += archive.write(member)
                if bytes_written >= self._file_bytes:
                    break
        with filesystem.open_output_stream(_index_path(path)) as index:
            index.write(json.dumps(offsets).encode())


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path, accepting Hadoop's ``s3a://`` as an alias for ``s3://``."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).rstrip("/"))


def _pending_path(path: str) -> str:
    return "{}/_{}.pending".format(*posixpath.split(path))


def _index_path(path: str) -> str:
    return "{}/_{}.starts".format(*posixpath.split(path))


def _iter_map_entries(maps: pa.MapArray) -> Iterator[list[tuple[str, str | None]]]:
    entries = list(
        zip(
            *(
                array.to_numpy(zero_copy_only=False)
                for array in (maps.keys, maps.items)
            ),
            strict=True,
        )
    )
    return (entries[start:end] for start, end in pairwise(maps.offsets.to_pylist()))


def _read_split_records(
    filesystem: fs.FileSystem, split: _FileSplit
) -> Iterator[Record]:
    """Yield a split's records. For a partial file, both boundaries are rounded up to an indexed offset or EOF."""
    start, end = split.start, split.end
    if end - start < split.size:
        with filesystem.open_input_stream(_index_path(split.file)) as index:
            offsets = [*json.loads(index.read()), split.size]
        start, end = (
            offsets[bisect_left(offsets, boundary)] for boundary in (start, end)
        )
    with io.BufferedReader(
        filesystem.open_input_file(split.file), _BUFFER_BYTES
    ) as file:
        yield from read_records(file, start, end)


def _column_getter(field: StructField) -> Callable[[str, Record], Any]:
    header_name = field.name.lower().replace("_", "-")
    is_integral = isinstance(field.dataType, IntegralType)

    def get_header(_: str, record: Record) -> str | int | None:
        value = record.headers.get(
            f"warc-{header_name}", record.headers.get(header_name)
        )
        if is_integral and value is not None:
            return int(value) if value.removeprefix("-").isdecimal() else None
        return value

    return _COLUMN_GETTERS.get(field.name, get_header)


def _pushdown_column(test: ds.Filter) -> str | None:
    """Return the filter's column if it can be pushed down and evaluated without the payload, otherwise None."""
    if isinstance(test, ds.Not):
        return _pushdown_column(test.child)
    is_supported = isinstance(
        test, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return (
        test.attribute[0]
        if is_supported and test.attribute[0] not in ("headers", "payload")
        else None
    )


def _evaluate_filter(test: ds.Filter, value: Any) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    match test:
        case ds.Not():
            return (
                None
                if (child_result := _evaluate_filter(test.child, value)) is None
                else not child_result
            )
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == test.value
    return (
        None
        if value is None or test.value is None
        else _COMPARISONS[type(test)](value, test.value)
    )


def _to_record_batches(
    rows: Iterator[list], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for first_row in rows:
        batch, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            batch_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
                break
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=schema)
