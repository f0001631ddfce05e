"""Helpers for running Python text processing inside Spark tasks with bounded memory."""

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time. Parsed words and nodes use many times the memory of their source text.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
ArrayFunction = Callable[[pa.Array], pa.Array]


def compute_slice_bounds(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `size` bytes or items over a string, binary or list array. Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((np.cumsum(lengths) - lengths) // size).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def slice_batches(batches: Batches, column: str, size: int = SLICE_BYTES) -> Batches:
    """Split record batches so that each holds about `size` bytes of `column`."""
    for batch in batches:
        for bounds in compute_slice_bounds(batch[column], size):
            yield batch[bounds]
        release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]


def make_arrow_udf(
    init_fn: Callable[[], ArrayFunction], data_type: str, slice_size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from the array function returned by `init_fn`, which is called once per task."""

    def apply_in_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        array_fn = init_fn()
        for array in arrays:
            for bounds in compute_slice_bounds(array, slice_size):
                yield array_fn(array[bounds])
                pa.default_memory_pool().release_unused()
        del array_fn
        release_memory()

    # Marking the UDF nondeterministic stops the optimizer from inlining it into every expression that uses its result.
    return F.arrow_udf(apply_in_slices, data_type).asNondeterministic()


class BoundedCache(dict):
    """Memoizes a function for short string keys. The cache is cleared when it is full."""

    def __init__(
        self,
        function: Callable[[str], object],
        entries: int = 500_000,
        key_length: int = 40,
    ):
        self.function = function
        self.entries = entries
        self.key_length = key_length

    def __missing__(self, key: str):
        result = self.function(key)
        if len(key) <= self.key_length:
            if len(self) >= self.entries:
                self.clear()
            self[key] = result
        return result
