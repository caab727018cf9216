"""Utilities for vectorised processing of Arrow batches of documents in bounded memory."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SLICE_SIZE = 1 << 22
SLICE_ROWS = 1 << 15

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", weight: int = 1
) -> Batches:
    """Split batches on row boundaries into slices of about `SLICE_SIZE` bytes of `column`.

    `column` must not contain nulls. For list columns, each element counts as `weight` bytes.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) * weight
        start = 0
        while start < len(batch):
            limit = SLICE_SIZE + (end_offsets[start - 1] if start else 0)
            n_rows = int(
                np.clip(
                    np.searchsorted(end_offsets, limit, "right") - start, 1, SLICE_ROWS
                )
            )
            yield batch.slice(start, n_rows)
            start += n_rows


def broadcast_to_workers(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for the Python worker's local copy.

    Each worker reuses its copy across tasks, including any state the copy has cached.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        cache = broadcast.value
        if "copy" not in cache:
            cache["copy"] = pickle.loads(cache.pop("pickled"))
        return cache["copy"]

    return get_worker_copy


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of `values` between consecutive `offsets` into one binary value."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into (values, offsets), reversing `pack`. Nulls become empty runs."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(packed) + 1, 8 * packed.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
