"""Write streams to the lake with exactly-once semantics.

If a job stops before a micro-batch is committed, Spark replays it with the same rows and batch ID. Every
sink here is idempotent: a replayed batch overwrites its own earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.lake.store import Batch, Lake
from tallydock.runtime.scratch import scratch_scope


def process_available_batches(
    stream: DataFrame, lake: Lake, name: str, sink: Callable[[DataFrame, int], None]
) -> None:
    """Pass all data that has arrived since the last call to ``sink``, checkpointing in the lake under ``name``.

    If the stream has never produced a row, the sink is called with one empty batch so that its tables exist.
    """

    def process_batch(batch_df: DataFrame, number: int) -> None:
        with scratch_scope(lake.spark):
            sink(batch_df, number)

    checkpoint_dir = lake.root / "streams" / name
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if not checkpoint_dir.glob("commits/[0-9]*"):
        sink(lake.spark.createDataFrame([], stream.schema), -1)


class MicroBatch:
    """Stages one micro-batch's writes to any number of tables and publishes them keyed by its ID, ``micro_batch``."""

    def __init__(self, lake: Lake, number: int):
        self._lake = lake
        self._key = F.lit(number).cast("bigint").alias("micro_batch")
        self._written: list[Batch] = []

    def append(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Stage ``df`` for a table and return the written rows."""
        batch = self._lake.table(table_name).write(
            df.select("*", self._key), partition_by, keys=["micro_batch"]
        )
        self._written.append(batch)
        return batch.rows

    def publish(self) -> None:
        batch_key_df = self._lake.spark.range(1, numPartitions=1).select(self._key)
        self._lake.publish(*(batch.replacing(batch_key_df) for batch in self._written))
