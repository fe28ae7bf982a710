"""Utilities to reduce the executor memory that Python workers use outside the JVM heap."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowBatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing_memory(task: ArrowBatchTransform) -> ArrowBatchTransform:
    """Wrap a ``mapInArrow`` function to release unused worker memory before and after it runs.

    Spark reuses Python workers, and both the Arrow and C allocators retain freed memory. Without this,
    each operator's allocations would add to the memory retained from the previous operator.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        yield from task(batches)
        release_unused_memory()

    return wrapper


def release_unused_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
