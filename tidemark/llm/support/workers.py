"""Running this package's array code in Spark's Python workers."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tidemark.sources.files import Folder
from tidemark.sources.scratch import scratch_folder

# Texts are worked on in slices of about this size, so that the arrays made from them stay small.
SLICE_BYTES = 1 << 19

_PACKAGE_DIR = Path(__file__).resolve().parents[2]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w", strict_timestamps=False) as files:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            files.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = scratch_folder(spark, "code")
    name = f"{_PACKAGE_DIR.name}-workers.zip"
    Folder(spark, folder).add(name, archive.getvalue())
    context.addPyFile(f"{folder}/{name}")
    _shipped_app_ids.add(context.applicationId)


def map_arrays(
    function: Callable[..., pa.Array], result: pa.DataType, *columns: Column | str
) -> Column:
    """A column that ``function`` computes from Arrow arrays of ``columns``.

    It is declared non-deterministic only to keep the optimizer from copying it into filters,
    which would compute it twice.
    """
    ship_package(SparkSession.active())

    def batch(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    batch.__name__ = _get_function_name(function)
    return F.arrow_udf(batch, from_arrow_type(result)).asNondeterministic()(*columns)


def map_texts(
    function: Callable[..., pa.Array | list],
    result: pa.DataType,
    text: Column,
    *more: Column,
) -> Column:
    """A column that ``function`` computes from lists of UTF-8 texts, a slice at a time.

    A null text arrives empty, and no text is ever cut. The ``more`` columns follow as Arrow arrays.
    """

    def sliced(texts: pa.Array, *others: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        parts = [pa.array([], result)]
        for rows in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            part = function(texts[rows].to_pylist(), *[other[rows] for other in others])
            parts.append(part if isinstance(part, pa.Array) else pa.array(part, result))
        return pa.concat_arrays(parts)

    sliced.__name__ = _get_function_name(function)
    return map_arrays(sliced, result, text.cast("binary"), *more)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """The rows that ``function`` makes from the record batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame,
    group: Column,
    function: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """The rows that ``function`` makes from each ``group``. The caller bounds the groups' size."""
    ship_package(rows.sparkSession)

    def whole(table: pa.Table) -> pa.Table:
        return function(table)

    whole.__name__ = _get_function_name(function)
    groups = rows.withColumn("group", group).groupBy("group")
    return groups.applyInArrow(whole, from_arrow_schema(schema))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive runs of items that stay under ``limit`` in total, apart from their last item."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return [slice(*ends) for ends in zip(starts, [*starts[1:], len(sizes)])]


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists at ``bounds``, which has one entry more than there are lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _get_function_name(function: Callable) -> str:
    return getattr(function, "func", function).__name__.lstrip("_")
