"""Read and write web archives (WARC, ISO 28500) as DataFrames.

Each record is a row with ``head`` (the raw header lines) and ``block`` (the content). Records are
compressed individually, as expected by tools that need random access to archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.support import file_sets
from tidemark.llm.support.workers import map_batches

_VERSION = b"WARC/1.1\r\n"
_BATCH_BYTES = 1 << 21
_RECORD_BATCH_SIZE = 256
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d+)[^\n]*", re.IGNORECASE
)
_BLOCK_DIGEST_PATTERN = re.compile(
    rb"\nWARC-Block-Digest:[ \t]*([\w-]+):(\S*)[^\n]*", re.IGNORECASE
)

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "series": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
        "intact": pa.bool_(),
    }
)


def header(name: str, head: Column | str = "head") -> Column:
    """Extract the value of the first ``name`` header (case-insensitive), or null if missing."""
    value = F.regexp_extract(
        head, rf"(?i)(?:^|\n){re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def format_headers(fields: Mapping[str, Column]) -> Column:
    """Build a ``head`` from the non-null fields, replacing line breaks in values with spaces."""
    lines = [
        F.concat(
            F.lit(f"{name}: "),
            F.replace(
                F.replace(value, *_space_replacement("\r")), *_space_replacement("\n")
            ),
        )
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", *lines)


def record_id(*parts: Column) -> Column:
    """Build a deterministic record id from ``parts``."""
    hex_digest = F.md5(F.concat_ws("\n", *parts))
    uuid = F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_archives(
    records: DataFrame, folder: str, compression: str = "gz", file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``records`` to a new ``folder`` on shared storage and return the manifest.

    No shuffle is needed: each task writes its own files for each ``series`` value, such as
    ``warc.wet``. File names end in ``.<series>.<compression>``, where ``compression`` is ``gz`` or
    ``zst``. Each file starts with a warcinfo record and rolls over once it reaches ``file_bytes``.
    The content length and block digest of each record are computed on write. A null head or block
    is treated as empty, and a null series defaults to ``warc``.
    """
    if compression not in ("gz", "zst"):
        raise ValueError(f"compression must be gz or zst, not {compression}")
    normalized_records = records.select(
        F.coalesce("series", F.lit("warc")),
        F.coalesce(F.col("head").cast("binary"), F.lit(b"")),
        F.coalesce(F.col("block").cast("binary"), F.lit(b"")),
    ).toDF("series", "head", "block")
    uri = file_sets.qualify_path(records.sparkSession, folder)
    write_partition = partial(
        _write_files, folder=uri, compression=compression, file_bytes=file_bytes
    )
    return file_sets.publish(
        map_batches(normalized_records, write_partition, _MANIFEST_SCHEMA), folder
    )


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by :func:`write_archives`, expanding ``file`` to a full path."""
    prefix = F.lit(f"{file_sets.qualify_path(spark, folder)}/")
    return file_sets.read_manifest(spark, folder).withColumn(
        "file", F.concat(prefix, "file")
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the full path of each ``file`` in a folder or matching a glob, e.g. crawler output."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.col("path").alias("file"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read each record's ``file``, ``head`` and ``block`` from plain, gzip or Zstandard ``files``.

    Each file is streamed by one task. ``intact`` indicates whether the block matches its declared
    digest, and is null if the digest is missing or uses an unsupported algorithm. A truncated or
    non-WARC file fails the read.
    """
    return file_sets.map_files(
        files.select("file").dropna(), _read_file, _RECORD_SCHEMA
    )


def _space_replacement(character: str) -> tuple[Column, Column]:
    return F.lit(character), F.lit(" ")


@dataclass
class _ArchiveWriter:
    """Writes records to a single WARC file and tracks its record and byte counts."""

    file: str
    series: str
    stream: pa.NativeFile
    compress: Callable[[bytes], bytes]
    n_records: int = 0
    n_bytes: int = 0

    def add(self, head: bytes, block: bytes) -> None:
        base_headers = _BLOCK_DIGEST_PATTERN.sub(
            b"", _CONTENT_LENGTH_PATTERN.sub(b"", _VERSION + head)
        ).rstrip(b"\r\n")
        computed_headers = f"\r\nWARC-Block-Digest: {digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
        record = self.compress(
            b"".join([base_headers, computed_headers.encode(), block, b"\r\n\r\n"])
        )
        self.stream.write(record)
        self.n_records, self.n_bytes = self.n_records + 1, self.n_bytes + len(record)

    def introduce(self) -> None:
        head = (
            f"WARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid4().urn}>\r\n"
            f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"
            f"WARC-Filename: {self.file}\r\nContent-Type: application/warc-fields"
        )
        self.add(
            head.encode(), b"software: tidemark\r\nformat: WARC File Format 1.1\r\n"
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, compression: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    compress = {
        "gz": partial(gzip.compress, compresslevel=4, mtime=0),
        "zst": zstandard.ZstdCompressor(level=1, write_checksum=True).compress,
    }[compression]
    open_writers: dict[str, _ArchiveWriter] = {}
    all_writers: list[_ArchiveWriter] = []
    with ExitStack() as stack:
        for series, head, block in _rows(batches):
            if series not in open_writers:
                file_name = (
                    f"{file_sets.task_attempt_file_name()}.{series}.{compression}"
                )
                stream = stack.enter_context(file_sets.create(f"{folder}/{file_name}"))
                open_writers[series] = _ArchiveWriter(
                    file_name, series, stream, compress
                )
                open_writers[series].introduce()
                all_writers.append(open_writers[series])
            open_writers[series].add(head, block)
            if open_writers[series].n_bytes >= file_bytes:
                open_writers.pop(series).stream.close()
    yield pa.RecordBatch.from_pylist(
        [vars(writer) for writer in all_writers], _MANIFEST_SCHEMA
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _RECORD_BATCH_SIZE):
            columns = batch.slice(start, _RECORD_BATCH_SIZE).columns
            yield from zip(
                *[column.to_numpy(zero_copy_only=False) for column in columns]
            )


def _read_file(file: str) -> Iterator[pa.RecordBatch]:
    file_system, path = file_sets.resolve_filesystem(file)
    with io.BufferedReader(file_system.open_input_stream(path), _BATCH_BYTES) as stream:
        rows, buffered_bytes = [], 0
        for head, block in _iter_records(stream, file):
            headers = head.partition(b"\n")[2].rstrip().decode(errors="replace")
            rows.append((file, headers, block, _verify_block_digest(head, block)))
            buffered_bytes += len(head) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _iter_records(
    stream: io.BufferedReader, file: str
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header, including the version line, and its content block."""
    header_lines = []
    for line in stream:
        if not line.isspace():
            if not header_lines and not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{file} has something other than a record: {line[:40]!r}"
                )
            header_lines.append(line)
        elif header_lines:
            head = b"".join(header_lines)
            length_match = _CONTENT_LENGTH_PATTERN.search(head)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            yield head, block
            header_lines = []
    if header_lines:
        raise ValueError(f"{file} has a record that is cut short or has no length")


def _verify_block_digest(head: bytes, block: bytes) -> bool | None:
    digest_match = _BLOCK_DIGEST_PATTERN.search(head)
    algorithm = digest_match and digest_match[1].decode().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, block).digest()
    expected = digest_match[2].upper().rstrip(b"=")
    return expected == base64.b32encode(actual).rstrip(
        b"="
    ) or expected == base64.b16encode(actual)
