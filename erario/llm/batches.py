"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.session import add_package_to_worker_path

# Intermediate arrays are about 20x the size of the input text, so tasks process each batch in slices of this size.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_count(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.row_count), self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(bounds, bounds[1:])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row ranges of at most ``max_size`` values. An oversized row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def as_byte_view(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in a string or binary array. The array must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, (offsets - offsets[0]).astype(np.int64))


def as_binary(rows: RaggedArray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each row."""
    offsets_buffer = pa.array(
        rows.offsets * rows.values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), rows.row_count, [None, offsets_buffer, pa.py_buffer(rows.values)]
    )


def as_lists(rows: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(rows.offsets, pa.int32()), pa.array(rows.values)
    )


def matrix_as_binary(matrix: np.ndarray) -> pa.Array:
    return as_binary(
        RaggedArray(
            np.ascontiguousarray(matrix).ravel(),
            np.arange(len(matrix) + 1) * matrix.shape[1],
        )
    )


def apply_in_slices(
    transform: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform`` to a non-null string or array column, about ``slice_size`` bytes or elements at a time."""

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _release_memory_per_batch(batches):
            lengths = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for start, stop in chunk_bounds(
                lengths_to_offsets(lengths.to_numpy()), slice_size
            ):
                yield transform(batch[start:stop])

    _configure_batch_size(SparkSession.active())
    return F.arrow_udf(transform_slices, result_type)(column)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    _configure_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_per_batch(transform(batches)), schema
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. The caller must limit the group size."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _configure_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. The JVM and worker each hold several copies of a batch."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory_per_batch[T](batches: Iterable[T]) -> Iterator[T]:
    """Release unused memory after each batch. Workers are reused, and their allocators would retain peak memory."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
