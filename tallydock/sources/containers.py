"""Opening the binary content of landed files on the executors.

Spark has no reader for zips, tar bundles or workbooks. So each, or each share of a large zip, is
opened by one task, which only streams out its bytes or rows in bounded batches; all further work is
done, and spread again, by Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.runtime import task_files

BATCH_BYTES = 16 * 1024 * 1024


def register_pickle_by_value(*modules: str) -> None:
    """Have the code of some modules travel with the tasks that use it, so that executors need not have this package."""
    for module in modules:
        cloudpickle.register_pickle_by_value(sys.modules[module])


def get_source_column(files: DataFrame) -> str:
    """The column to open ``files`` by. One that has a ``path`` need never be held as a single value."""
    return "path" if "path" in files.columns else "content"


def unpack_files(
    files: DataFrame,
    opener: Callable[..., Iterable[tuple]],
    schema: str,
    *arguments: str,
    source: str = "content",
) -> DataFrame:
    """One row per tuple of ``schema`` that ``opener(source, *arguments)`` yields for a file.

    The file's other columns are repeated on each. The opener's module is sent along with the tasks, so of this
    package it may use only ``task_files``.
    """
    register_pickle_by_value(__name__, task_files.__name__, opener.__module__)
    carried = [
        field for field in files.schema if field.name not in (source, *arguments)
    ]
    names = [field.name for field in carried]
    output = StructType([*carried, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output)

    def to_batch(
        source: pa.RecordBatch, owners: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        made = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), list(arrow_schema)[len(names) :])
        ]
        return pa.RecordBatch.from_arrays(
            [*source.select(names).take(owners).columns, *made], schema=arrow_schema
        )

    def open_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows, size = [], [], 0
            for owner, inputs in enumerate(
                zip(*batch.select([source, *arguments]).columns)
            ):
                for row in opener(*(value.as_py() for value in inputs)):
                    owners.append(owner)
                    rows.append(row)
                    size += _estimate_row_bytes(row)
                    if size >= BATCH_BYTES:
                        yield to_batch(batch, owners, rows)
                        owners, rows, size = [], [], 0
            if rows:
                yield to_batch(batch, owners, rows)

    return files.mapInArrow(open_all, output)


def _estimate_row_bytes(row: tuple) -> int:
    sized = [value for value in row if isinstance(value, (bytes, str, list))]
    return 256 + sum(
        len(value) * (64 if isinstance(value, list) else 1) for value in sized
    )
