"""Write Parquet files for many small partitions to a mounted file system from Spark tasks.

On such file systems Hadoop sets permissions on every directory, data file and checksum file, and without its native
library it spawns a process for each. That overhead far exceeds the cost of writing a small file. Here Spark distributes
and sorts the rows as usual, and Arrow writes them. This module is shipped to the executors with the tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.runtime import task_files
from tallydock.sources.containers import register_pickle_by_value

# Characters that Spark escapes as %XX in partition directory names, and its placeholder for null or empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_small_files(df: DataFrame, url: str, partition_by: Sequence[str]) -> int:
    """Write ``df`` to a new directory with Hive-style partitioning and return the row count.

    The write is not atomic, so the directory must not be read until this function returns.
    """
    register_pickle_by_value(__name__, task_files.__name__)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "row_count": [
                    write_task_files(
                        batches, url, partition_by, TaskContext.get().partitionId()
                    )
                ]
            }
        )

    string_keyed_df = df.withColumns(
        {key: F.col(key).cast("string") for key in partition_by}
    )
    task_counts = string_keyed_df.sortWithinPartitions(*partition_by).mapInArrow(
        write, "row_count bigint"
    )
    return sum(row.row_count for row in task_counts.collect())


def write_task_files(
    batches: Iterable[pa.RecordBatch],
    url: str,
    partition_by: Sequence[str],
    task_id: int,
) -> int:
    """Write one task's rows, which must be sorted by partition, and return the row count.

    Each file is written under a hidden name and then renamed using the task id, so retries do not duplicate rows.
    """
    (file_system, root), row_count = task_files.resolve_filesystem(url), 0
    temp_name = f".part-{uuid.uuid4().hex}"
    final_name = f"part-{task_id:05d}.snappy.parquet"
    for folder, group in groupby(
        _split_by_partition(batches, partition_by), itemgetter(0)
    ):
        partition_batches = map(itemgetter(1), group)
        first_batch = next(partition_batches)
        path = f"{root}/{folder}"
        file_system.create_dir(path)
        with (
            file_system.open_output_stream(f"{path}/{temp_name}") as stream,
            pq.ParquetWriter(
                stream, first_batch.schema, store_schema=False, write_page_checksum=True
            ) as writer,
        ):
            for batch in chain([first_batch], partition_batches):
                writer.write_batch(batch)
                row_count += batch.num_rows
        file_system.move(f"{path}/{temp_name}", f"{path}/{final_name}")
    return row_count


def escape_partition_value(value: str) -> str:
    """Escape a value for use in a partition directory name."""
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield (partition path, slice without the partition columns)."""
    for batch in batches:
        data_batch = batch.select(
            [name for name in batch.schema.names if name not in keys]
        )
        boundaries = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        for start, end in pairwise(sorted({0, *boundaries})):
            path_parts = (
                f"{key}={escape_partition_value(batch[key][start].as_py() or _HIVE_DEFAULT_PARTITION)}"
                for key in keys
            )
            yield "/".join(path_parts), data_batch[start:end]
