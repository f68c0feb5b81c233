"""Helpers for running this package's Python code on executors in size-bounded batches."""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shopgauge import files
from shopgauge.session import new_checkpoint_path

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "shopgauge-tasks.zip"
_SHIP_PACKAGE_LOCK = Lock()
_SLICE_SIZE = 1 << 19


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_checkpoint_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))


class _LazyValue:
    def __init__(self, factory: Callable) -> None:
        self._build = factory

    @cached_property
    def built(self):
        return self._build()


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for tasks that evaluates `factory(*args)` once per worker process."""
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(_LazyValue(partial(factory, *args)))
    return lambda: broadcast.value.built


def slice_by_length(lengths: Sequence[int], slice_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose `lengths` sum to roughly `slice_size`."""
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // slice_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def iter_slices(values: pa.Array, slice_size: int = _SLICE_SIZE) -> Iterator[slice]:
    """Batch texts or lists into slices of roughly `slice_size` bytes or items, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_length(length_func(values).fill_null(0).to_numpy(), slice_size)


def map_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | Sequence],
    column: Column,
    return_type: str,
    slice_size: int = _SLICE_SIZE,
) -> Column:
    """Apply `func` to slices of `column` in an Arrow UDF, producing a `return_type` column."""
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield pa.array(func(batch[row_slice]), arrow_type)

    # Marked nondeterministic only to stop the optimizer re-evaluating it in each filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(column)


def map_elements(
    spark: SparkSession, func: Callable, column: Column, return_type: str
) -> Column:
    """Like `map_slices`, but apply `func` to one Python value at a time."""
    return map_slices(
        spark, lambda batch: list(map(func, batch.to_pylist())), column, return_type
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
