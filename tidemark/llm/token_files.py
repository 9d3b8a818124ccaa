"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

::

    <folder>/part-....tfrecord   framed records: doc_id (8 bytes), then the ids (2 or 4 bytes each)
    <folder>/part-....index      per record: doc_id, byte offset, length and in-file token offset
    <folder>/manifest            Parquet: each file's name, id width, counts and first_token

All integers are little-endian, and index fields are 8 bytes each. A null ``doc_id`` is stored as
the minimum 64-bit integer. Only files listed in the manifest are part of the dataset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.support import file_sets
from tidemark.llm.support.framing import (
    CorruptRecordError,
    encode_records,
    decode_records,
)
from tidemark.llm.support.words import sizes_to_offsets
from tidemark.llm.support.workers import SLICE_BYTES, map_batches, slice_by_size
from tidemark.llm.tokens import TOKEN_ID_DTYPE, Encoder

_NULL_ID = -(2**63)
_READ_BYTES = 1 << 21
_INDEX_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "offset", "length", "start")]
)

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "id_bytes": pa.int32(),
        "n_records": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "id_bytes": pa.int32(),
        **dict.fromkeys(_INDEX_ENTRY_DTYPE.names, pa.int64()),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder | None = None
) -> DataFrame:
    """Write one record per row, in ascending ``doc_id`` order, and return the manifest.

    Writes one file per shuffle partition. ``folder`` must be on shared storage and must not
    already contain a dataset. Each text becomes one record regardless of length; a null or empty
    text produces only the end-of-document id. Null ids sort first, ties are broken by a hash of
    the text, and duplicate rows are preserved. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    encoder = encoder or Encoder()
    # The input partition id is the last sort key so that duplicate rows can be split across files.
    sort_keys = ["doc_id", "digest", "origin"]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .withColumns({"digest": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_file,
        folder=file_sets.qualify_path(spark, folder),
        encoder=spark.sparkContext.broadcast(encoder),
        id_bytes=encoder.id_bytes,
    )
    # An unpartitioned window is safe here because there is only one row per file.
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest = map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA)
    return file_sets.publish(manifest.withColumn("first_token", first_token), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``n_tokens``, packed ``ids`` and ``start``.

    ``start`` is the record's global token offset. Files are read sequentially. A corrupt or
    missing record fails the read.
    """
    read_file = partial(_read_file, folder=file_sets.qualify_path(spark, folder))
    return file_sets.map_files(
        _list_token_files(spark, folder), read_file, _RECORD_SCHEMA
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset`` and ``length``, without reading the data files."""
    read_file_index = partial(
        _read_file_index, folder=file_sets.qualify_path(spark, folder)
    )
    entries = file_sets.map_files(
        _list_token_files(spark, folder), read_file_index, _INDEX_SCHEMA
    )
    return entries.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID)))


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by the given :func:`read_index` rows, preserving row order."""
    fetch_batches = partial(
        _fetch_record_batches,
        folder=file_sets.qualify_path(entries.sparkSession, folder),
    )
    return map_batches(
        entries.select(*_INDEX_SCHEMA.names), fetch_batches, _RECORD_SCHEMA
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Read all records in a pseudorandom order set by ``seed``, shuffling only index entries."""
    entries = read_index(spark, folder).orderBy(
        F.xxhash64(F.lit(seed), "start"), "start"
    )
    return fetch_records(entries, folder)


def _list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    return file_sets.read_manifest(spark, folder).drop("n_tokens")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Broadcast, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = file_sets.task_attempt_file_name()
    n_records = n_bytes = n_tokens = 0
    with (
        file_sets.create(f"{folder}/{file_name}.tfrecord") as data_file,
        file_sets.create(f"{folder}/{file_name}.index") as index_file,
    ):
        for doc_ids, texts in _iter_document_slices(chain([first_batch], batches)):
            token_ids = [
                np.frombuffer(packed, TOKEN_ID_DTYPE)
                for packed in encoder.value.encode(texts)
            ]
            records = encode_records(
                [
                    _encode_payload(*document, id_bytes)
                    for document in zip(doc_ids, token_ids)
                ]
            )
            byte_offsets = n_bytes + sizes_to_offsets(list(map(len, records)))
            token_offsets = n_tokens + sizes_to_offsets(list(map(len, token_ids)))
            index_columns = [
                doc_ids,
                byte_offsets[:-1],
                np.diff(byte_offsets),
                token_offsets[:-1],
            ]
            data_file.write(b"".join(records))
            index_file.write(
                np.rec.fromarrays(index_columns, _INDEX_ENTRY_DTYPE).tobytes()
            )
            n_records, n_bytes, n_tokens = (
                n_records + len(records),
                byte_offsets[-1],
                token_offsets[-1],
            )
    yield pa.record_batch(
        [[file_name], [id_bytes], [n_records], [n_tokens]], schema=_MANIFEST_SCHEMA
    )


def _iter_document_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], list[bytes]]]:
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(_NULL_ID)
        texts = batch["text"].fill_null(b"")
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            yield doc_ids[row_slice].to_pylist(), texts[row_slice].to_pylist()


def _encode_payload(doc_id: int, token_ids: np.ndarray, id_bytes: int) -> bytes:
    return (
        doc_id.to_bytes(8, "little", signed=True)
        + token_ids.astype(f"<u{id_bytes}").tobytes()
    )


def _decode_record_batch(
    records: Sequence[bytes], token_offsets: np.ndarray, id_bytes: int, source: str
) -> pa.RecordBatch:
    payloads = decode_records(records, source)
    doc_ids = np.frombuffer(b"".join(payload[:8] for payload in payloads), "<i8")
    token_ids = [
        np.frombuffer(payload, f"<u{id_bytes}", offset=8) for payload in payloads
    ]
    columns = [
        pa.array(doc_ids, mask=doc_ids == _NULL_ID),
        token_offsets,
        list(map(len, token_ids)),
        [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in token_ids],
    ]
    return pa.record_batch(columns, schema=_RECORD_SCHEMA)


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = file_sets.resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _iter_index_chunks(
    path_prefix: str, n_records: int, first_token: int
) -> Iterator[np.ndarray]:
    """Yield a file's index entries in chunks whose records are small enough for a single read."""
    with _open_input_file(f"{path_prefix}.index") as index_file:
        if index_file.size() != n_records * _INDEX_ENTRY_DTYPE.itemsize:
            raise CorruptRecordError(
                f"{path_prefix}.index does not list {n_records} records"
            )
        while chunk := index_file.read(_READ_BYTES):
            entries = np.frombuffer(chunk, _INDEX_ENTRY_DTYPE).copy()
            entries["start"] += first_token
            yield from (
                entries[row_slice]
                for row_slice in slice_by_size(entries["length"], _READ_BYTES)
            )


def _read_file(
    folder: str, file: str, id_bytes: int, n_records: int, first_token: int
) -> Iterator[pa.RecordBatch]:
    with _open_input_file(f"{folder}/{file}.tfrecord") as data_file:
        for entries in _iter_index_chunks(f"{folder}/{file}", n_records, first_token):
            offsets = sizes_to_offsets(entries["length"]).tolist()
            chunk = data_file.read_at(offsets[-1], entries["offset"][0])
            records = [chunk[start:end] for start, end in zip(offsets, offsets[1:])]
            yield _decode_record_batch(
                records, entries["start"], id_bytes, f"{folder}/{file}.tfrecord"
            )


def _read_file_index(
    folder: str, file: str, id_bytes: int, n_records: int, first_token: int
) -> Iterator[pa.RecordBatch]:
    for entries in _iter_index_chunks(f"{folder}/{file}", n_records, first_token):
        file_columns = [[file] * len(entries), [id_bytes] * len(entries)]
        yield pa.record_batch(
            file_columns + [entries[name] for name in _INDEX_ENTRY_DTYPE.names],
            _INDEX_SCHEMA,
        )


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy(), _READ_BYTES):
            entries = batch[row_slice].to_pandas()
            records = [b""] * len(entries)
            for file, file_entries in entries.groupby("file"):
                with _open_input_file(f"{folder}/{file}.tfrecord") as data_file:
                    for row_index, offset, length in file_entries[
                        ["offset", "length"]
                    ].itertuples():
                        records[row_index] = data_file.read_at(length, offset)
            yield _decode_record_batch(
                records, entries["start"].to_numpy(), entries["id_bytes"][0], folder
            )
