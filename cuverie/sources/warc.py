"""A Spark data source named ``warc`` for reading and writing directories of WARC files.

Each task streams whole files one record at a time, so files can be any size; small files share a task. Files are not
splittable, because only a read from the start can distinguish a real record from one quoted in a page. Tasks access
storage through PyArrow, which supports local and mounted disks, HDFS, S3, Google Cloud Storage and Azure storage.
"""

import gzip
import json
import re
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StructType

from cuverie.folders import Folder
from cuverie.functions import warc_records
from cuverie.schemas import BYTES, INT, LONG, TEXT, record
from cuverie.sources.tables import read_file_metadata_stream
from cuverie.workspace import get_parallelism

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WARC_RECORD_SCHEMA = record(
    file_name=TEXT,
    file_bytes=LONG,
    offset=LONG,
    record_type=TEXT,
    headers=MapType(TEXT, TEXT),
    http_status=INT,
    http_headers=MapType(TEXT, TEXT),
    charset=TEXT,
    payload_bytes=LONG,
    payload=BYTES,
    text=TEXT,
    problem=TEXT,
)

_WARC_SUFFIXES = (".warc", ".warc.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_TASK_BYTES, _FILE_BYTES, _BATCH_BYTES, _CHUNK_BYTES = (
    128 << 20,
    1 << 30,
    4 << 20,
    1 << 18,
)
_BYTES_PER_ROW = 1024

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and set this thread's active session, which Spark uses to look up the format."""
    spark.dataSource.register(WarcSource)
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def read_warc(
    spark: SparkSession, path: str, as_text: bool = False, skip: Iterable[Sequence] = ()
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` recursively, one ``WARC_RECORD_SCHEMA`` row per record.

    Header names are lowercased. ``payload`` is the body for HTTP responses and the whole block otherwise; with
    ``as_text`` it is decoded into ``text`` instead, using its declared ``charset``. Corrupt records have no payload and
    a ``problem`` of 'truncated' or 'malformed'. Files whose (file_name, file_bytes) are in ``skip`` aren't opened.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {path}")
    register(spark)
    options = {
        "as_text": as_text,
        "skip": json.dumps(list(skip)),
        "tasks": get_parallelism(spark),
    }
    return spark.read.load(
        folder.full_path(),
        format=WarcSource.name(),
        schema=WARC_RECORD_SCHEMA,
        **options,
    )


def read_warc_stream(
    spark: SparkSession, inbox: str, as_text: bool = False
) -> DataFrame:
    """Stream the same rows as ``read_warc`` from archives arriving anywhere under ``inbox``.

    The checkpoint tracks processed files, so each is read only once. Write files with a leading underscore or a
    different suffix, such as ``.warc.gz.open``, and rename them when complete.
    """
    reader = _Reader(Folder(spark, inbox).full_path(), as_text, skip=set(), tasks=1)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_metadata = (
            file.values() for batch in batches for file in batch.to_pylist()
        )
        files = (
            (path.removeprefix(reader.location).lstrip("/"), size)
            for path, size in file_metadata
        )
        return reader.read(
            InputPartition([file for file in files if _is_warc_file(file[0])])
        )

    return read_file_metadata_stream(spark, reader.location).mapInArrow(
        read_archives, WARC_RECORD_SCHEMA
    )


def write_warc(
    records_df: DataFrame,
    path: str,
    compressed: bool = True,
    file_bytes: int = _FILE_BYTES,
) -> None:
    """Append (headers, block) rows to ``path`` as new WARC files, preserving the order within each partition.

    Each file starts with a warcinfo record and rolls over at about ``file_bytes``. Records are compressed individually
    so that an index can point into a file. Files become visible only after all tasks have succeeded.
    """
    spark = records_df.sparkSession
    register(spark)
    writer = records_df.selectExpr(
        "headers", "coalesce(binary(block), X'') AS block"
    ).write.format(WarcSource.name())
    writer.save(
        Folder(spark, path).full_path(),
        mode="append",
        compressed=compressed,
        file_bytes=file_bytes,
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow filesystem and a path within it."""
    scheme, host, path = re.fullmatch(
        r"(?:(\w+):)?(//[^/]*)?(.*)", location, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{host}{quote(path)}"
    )


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return WARC_RECORD_SCHEMA

    def reader(self, schema: StructType) -> "_Reader":
        options = self.options
        skip = {tuple(file) for file in json.loads(options.get("skip", "[]"))}
        return _Reader(
            options["path"],
            options.get("as_text") == "true",
            skip,
            int(options.get("tasks", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "_Writer":
        if overwrite:
            raise ValueError("archives are only added to; write in the mode append")
        compressed = self.options.get("compressed") != "false"
        file_bytes = self.options.get("file_bytes", _FILE_BYTES)
        return _Writer(self.options["path"], compressed, int(file_bytes))


@dataclass
class _Reader(DataSourceReader):
    location: str
    as_text: bool
    skip: set[tuple[str, int]]
    tasks: int

    def partitions(self) -> list[InputPartition]:
        filesystem, root = resolve_filesystem(self.location)
        file_infos = (
            info
            for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if info.is_file
        )
        candidate_files = {
            (info.path.removeprefix(root).lstrip("/"), info.size) for info in file_infos
        } - self.skip
        warc_files = sorted(
            (file for file in candidate_files if _is_warc_file(file[0])),
            key=lambda file: (-file[1], file[0]),
        )
        target_bytes = min(
            _TASK_BYTES, sum(size for _, size in warc_files) / self.tasks
        )
        groups, group_bytes = [[]], 0
        for name, size in warc_files:
            if groups[-1] and group_bytes + size / 2 > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append((name, size))
            group_bytes += size
        return [InputPartition(group) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (filesystem, root), schema = resolve_filesystem(self.location), to_arrow_schema(
            WARC_RECORD_SCHEMA
        )
        rows, buffered_bytes = [], 0
        for name, size in partition.value:
            for warc_record in _read_file_records(filesystem, f"{root}/{name}"):
                rows.append(
                    {
                        "file_name": name,
                        "file_bytes": size,
                        **self._columns(warc_record),
                    }
                )
                buffered_bytes += _BYTES_PER_ROW + rows[-1].get("payload_bytes", 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _columns(self, warc_record: warc_records.Record) -> dict:
        record_type = warc_record.headers.get("warc-type", "").strip().lower() or None
        columns = {
            "offset": warc_record.offset,
            "record_type": record_type,
            "headers": warc_record.headers,
            "problem": warc_record.problem,
        }
        if warc_record.problem:
            return columns
        payload_headers = warc_record.headers
        payload = warc_record.block
        if record_type in ("response", "revisit") and (
            response := warc_records.parse_http_response(warc_record.block)
        ):
            columns |= {
                "http_status": response.status,
                "http_headers": response.headers,
            }
            payload_headers = response.headers
            payload = response.body
        charset = warc_records.parse_charset(payload_headers.get("content-type", ""))
        content = (
            {"text": warc_records.decode_body(payload, charset)}
            if self.as_text
            else {"payload": payload}
        )
        return columns | {"charset": charset, "payload_bytes": len(payload)} | content


def _is_warc_file(name: str) -> bool:
    return name.lower().endswith(_WARC_SUFFIXES) and not any(
        part.startswith(("_", ".")) for part in name.split("/")
    )


def _read_file_records(
    filesystem: fs.FileSystem, path: str
) -> Iterator[warc_records.Record]:
    """Yield a file's records, plus an extra truncated record if decompression fails between two records."""
    decompressed_bytes, is_intact, last_record = 0, True, None

    def read_chunks() -> Iterator[bytes]:
        nonlocal decompressed_bytes, is_intact
        with filesystem.open_input_file(path) as file:
            compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            read = gzip.GzipFile(fileobj=file).read1 if compressed else file.read
            try:
                while chunk := read(_CHUNK_BYTES):
                    decompressed_bytes += len(chunk)
                    yield chunk
            except (EOFError, zlib.error, gzip.BadGzipFile):
                is_intact = False

    for last_record in warc_records.read_records(read_chunks()):
        yield last_record
    if not (is_intact or last_record and last_record.problem):
        yield warc_records.Record(decompressed_bytes, {}, problem="truncated")


@dataclass
class _WarcCommitMessage(WriterCommitMessage):
    names: list[str]


@dataclass
class _Writer(DataSourceArrowWriter):
    """Write separate hidden files per task attempt, and publish only those of successful attempts on commit."""

    location: str
    compressed: bool
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        (filesystem, root), names = resolve_filesystem(self.location), []
        rows = (
            row
            for batch in batches
            for row in zip(batch["headers"].to_pylist(), batch["block"].to_pylist())
        )
        for first_row in rows:
            name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{_WARC_SUFFIXES[self.compressed]}"
            names.append(name)
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/_{name}", compression=None, buffer_size=_CHUNK_BYTES
            ) as file:
                bytes_written = file.write(self._packed(*_build_warcinfo(name)))
                for row in chain([first_row], rows):
                    bytes_written += file.write(self._packed(*row))
                    if bytes_written >= self.file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = resolve_filesystem(self.location)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = resolve_filesystem(self.location)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{root}/_{name}")

    def _packed(self, headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
        serialized = warc_records.serialize_record(headers, block)
        return (
            gzip.compress(serialized, compresslevel=4, mtime=0)
            if self.compressed
            else serialized
        )


def _build_warcinfo(file_name: str) -> tuple[Iterable[tuple[str, str]], bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return headers.items(), b"software: cuverie\r\nformat: WARC File Format 1.1\r\n"
