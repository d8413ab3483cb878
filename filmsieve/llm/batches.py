"""Run NumPy and Arrow code over a column in slices of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from filmsieve.session import apply_default_settings

Kernel = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 1024 * 1024

# Lower Spark's 64 MB default, since the JVM and Python hold several copies of each batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


def iter_slices(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of the batch, each at most ``max_bytes`` unless it is a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from iter_slices(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def map_column(
    values: Column, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel to a column slice by slice, creating the kernel once per task.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    apply_default_settings(SparkSession.active(), _ARROW_BATCH_CONF)

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield from map(kernel, iter_slices(batch))
        kernel = batch = None
        _release_unused_memory()

    return apply_kernel(values)


def _release_unused_memory() -> None:
    """Return unused memory to the OS so that Spark's idle Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
