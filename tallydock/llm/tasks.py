"""Utilities for running this package's array code inside Spark tasks."""

import ctypes
import gc
import io
import weakref
import zipfile
from collections.abc import Callable, Hashable
from functools import cache
from importlib import resources
from typing import Any, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import chunk_ranges, flatten_bytes
from tallydock.runtime.scratch import create_scratch_folder

# Array code uses tens of bytes of memory per input byte, so text is processed in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class WorkerCache:
    """A single-entry cache that a Python worker reuses across tasks. It outlives the job and shares executor memory."""

    def __init__(self) -> None:
        self._kept: dict[Hashable, Any] = {}
        self._was_used = False

    def keep(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the value for ``key``, calling ``factory`` on a miss. It stays cached while consecutive tasks use it."""
        if key not in self._kept:
            self._kept.clear()
            self._kept[key] = factory()
        self._was_used = True
        return self._kept[key]

    def end_task(self) -> None:
        """Evict the entry if this task did not use it, and make the allocators release freed memory to the OS."""
        if self._kept and not self._was_used:
            self._kept.clear()
            gc.collect()
        self._was_used = False
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)


@cache
def worker_memory() -> WorkerCache:
    return WorkerCache()


def to_valid_utf8(column: Column | str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    streamed: bool = True,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes whole texts to ``func`` as bytes, one bounded slice of rows at a time.

    A ``streamed`` UDF yields each slice's results immediately, but needs a separate Python worker for each column it
    is applied to. Non-streamed UDFs share one worker.
    """
    ship_package(spark)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_ranges(flatten_bytes(texts)[1], SLICE_BYTES):
                yield func(texts[start:end])

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_slices(batches)
        worker_memory().end_task()

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(process_slices([texts])))

    udf = F.arrow_udf(process_partition if streamed else process_batch, return_type)
    return lambda column: udf(to_valid_utf8(column).cast("binary"))


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        stack = [("tallydock", resources.files("tallydock"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder = create_scratch_folder(spark)
    folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").path)
    _contexts_with_package.add(spark.sparkContext)
