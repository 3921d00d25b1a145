"""Frequent phrase mining with dynamic itemset counting (Brin et al., 1997).

The corpus is hash-partitioned into a few shards, which are scanned round-robin, one per step. Single words are counted
from the first step. A longer phrase becomes active one step after both of its subphrases reach the threshold, without
waiting for their final counts, and stays active until every shard has been scanned once. Phrases of all lengths
therefore share the scans, and a phrase with an infrequent subphrase is never shuffled.

Active counters are stored in buckets on the cluster. Tasks only receive a bounded-size *mark table*, a hash table
whose cells record the step from which a phrase is known to be frequent. Hash collisions can start a count early but
never corrupt it. If the table saturates, counts remain exact and only pruning becomes less effective.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallydock.llm.arrays import chunk_ranges, flatten_bytes
from tallydock.llm.phrase_counters import (
    NEVER_ACTIVE,
    SHUFFLE_BLOCK_SCHEMA,
    get_cell_indices,
    count_active_phrases,
    merge_counters,
    pack,
    to_shuffle_blocks,
    read_shuffle_blocks,
)
from tallydock.llm.routing import Hop, plan_hops
from tallydock.llm.tasks import SLICE_BYTES, ship_package, to_valid_utf8
from tallydock.runtime.scratch import (
    PARQUET_OPTIONS,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

# Bytes of input text per bucket, sized so that a bucket's counters fit in memory even if no phrase is pruned.
BUCKET_TEXT_BYTES = 8 * 1024 * 1024

# Number of counters a task buffers before merging and flushing them.
MAX_BUFFERED_COUNTERS = 1 << 20

_TEXT_BYTES_PER_CELL = 16
_SHARD_OPTIONS = {
    **PARQUET_OPTIONS,
    "parquet.block.size": str(8 * 1024 * 1024),
    "compression": "zstd",
}
_COUNT_COLUMNS = ("key", "count")
_STEP_RESULT_SCHEMA = f"{SHUFFLE_BLOCK_SCHEMA}, cells array<bigint>, finished array<struct<key binary, count bigint>>"


def frequent_phrases(
    docs: DataFrame,
    group: Column | str,
    min_count: int,
    max_words: int,
    shards: int = 3,
    max_cells: int = 1 << 25,
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times in a group.

    Returns the columns ``group``, ``phrase`` and ``count``. ASCII letters are lowercased. The ``text`` is split into
    clauses on line breaks and ``.,;:!?``, and clauses into words on spaces and tabs. Phrases never cross clauses, and
    their occurrences may overlap. The empty phrase holds its group's total word count.

    A null text or group is treated as empty. Duplicate rows are each counted. Very long texts are processed whole,
    using about 40 bytes of memory per input byte. Other columns are ignored, and empty input gives an empty result.

    Args:
        shards: More shards activate longer phrases sooner, but active counters are merged once per step.
        max_cells: Maximum size of the mark table in each task, in bytes. Neither setting affects the result.
    """
    if (
        min(min_count, max_words, shards, max_cells) < 1
        or (max_words + 1) * shards >= NEVER_ACTIVE
    ):
        raise ValueError(
            f"all settings must be positive, and (max_words + 1) * shards below {NEVER_ACTIVE}"
        )
    spark = docs.sparkSession
    ship_package(spark)
    sharded_df, text_bytes = _partition_by_shard(docs, group, shards)
    counter = _PhraseCounter(
        min_count, max_words, shards, plan_hops(text_bytes // BUCKET_TEXT_BYTES + 1)
    )
    marks = np.full(
        min(text_bytes // _TEXT_BYTES_PER_CELL + 1, max_cells), NEVER_ACTIVE, np.uint8
    )

    output_dir = create_scratch_folder(spark) / "finished"
    with scratch_scope(spark):
        buckets_df, step, last_step = None, 0, shards - 1
        while step <= last_step:
            broadcast_marks = spark.sparkContext.broadcast(_MarkTable(marks))
            buckets_df = materialize(
                counter.step(
                    step,
                    sharded_df.where(f"shard = {step % shards}"),
                    buckets_df,
                    broadcast_marks,
                )
            ).frame
            broadcast_marks.destroy()
            buckets_df.select(F.inline("finished")).write.parquet(
                (output_dir / f"step={step}").path
            )
            if step < (max_words - 1) * shards and _mark_frequent_cells(
                marks, buckets_df, step + 1
            ):
                last_step = step + shards
            step += 1
    key_parts = F.split(F.col("key").cast("string"), "\n", 2)
    return spark.read.parquet(output_dir.path).select(
        key_parts[1].alias("group"), key_parts[0].alias("phrase"), "count"
    )


@dataclass(frozen=True)
class _MarkTable:
    """Wrapper that LZ4-compresses the mark table when it is pickled for broadcast."""

    steps: np.ndarray

    def __getstate__(self) -> tuple[bytes, int]:
        return pa.compress(self.steps, "lz4", asbytes=True), len(self.steps)

    def __setstate__(self, state: tuple[bytes, int]) -> None:
        vars(self)["steps"] = np.frombuffer(pa.decompress(*state, "lz4"), np.uint8)


@dataclass(frozen=True)
class _PhraseCounter:
    min_count: int
    max_words: int
    cycle: int
    hops: list[Hop]

    def step(
        self,
        step: int,
        shard: DataFrame,
        buckets_df: DataFrame | None,
        marks: Broadcast[_MarkTable],
    ) -> DataFrame:
        """Merge a shard's phrase counts into the active counters in ``buckets_df``.

        Returns one row per bucket with the counters that remain active, the mark table ``cells`` of frequent phrases,
        and the frequent counters that have ``finished`` a full pass over the shards.
        """

        def merge_bucket(blocks):
            counters = merge_counters(read_shuffle_blocks(blocks["parcel"]))
            frequent = counters.filter(
                pc.greater_equal(counters["count"], self.min_count)
            )
            finished = frequent.filter(pc.equal(frequent["last_step"], step))
            structs = pa.StructArray.from_arrays(
                [finished[name].combine_chunks() for name in _COUNT_COLUMNS],
                _COUNT_COLUMNS,
            )
            return pa.table(
                {
                    "station": blocks["station"][:1],
                    "parcel": [
                        pack(counters.filter(pc.greater(counters["last_step"], step)))
                    ],
                    "cells": [
                        get_cell_indices(
                            frequent["key"], len(marks.value.steps), self.max_words
                        )
                    ],
                    "finished": pa.ListArray.from_arrays([0, len(finished)], structs),
                }
            )

        blocks_df = shard.mapInArrow(
            lambda batches: self._scan(batches, step, marks.value.steps),
            SHUFFLE_BLOCK_SCHEMA,
        )
        for hop in self.hops[1:]:
            blocks_df = blocks_df.groupBy("station").applyInArrow(
                _make_forwarder(hop), SHUFFLE_BLOCK_SCHEMA
            )
        if buckets_df is not None:
            blocks_df = blocks_df.union(buckets_df.select(*blocks_df.columns))
        return blocks_df.groupBy("station").applyInArrow(
            merge_bucket, _STEP_RESULT_SCHEMA
        )

    def _scan(
        self, batches: Iterable[pa.RecordBatch], step: int, marks: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        def to_shuffle_batches(counters: list[pa.Table]) -> list[pa.RecordBatch]:
            return to_shuffle_blocks(
                merge_counters(counters), self.hops[0], TaskContext.get().partitionId()
            ).to_batches()

        buffer = []
        for batch in batches:
            for start, end in chunk_ranges(
                flatten_bytes(batch["text"])[1], SLICE_BYTES
            ):
                rows = batch[start:end]
                buffer += count_active_phrases(
                    rows["text"], rows["group"], marks, step, self.cycle, self.max_words
                )
                if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTERS:
                    yield from to_shuffle_batches(buffer)
                    buffer = []
        if buffer:
            yield from to_shuffle_batches(buffer)


def _make_forwarder(hop: Hop):
    return lambda blocks: to_shuffle_blocks(
        merge_counters(read_shuffle_blocks(blocks["parcel"])),
        hop,
        blocks["station"][0].as_py(),
    )


def _partition_by_shard(
    docs: DataFrame, group: Column | str, shards: int
) -> tuple[DataFrame, int]:
    """Write the texts partitioned by ``shard`` so each step reads only one, and return them with their size in bytes."""
    shards_dir = create_scratch_folder(docs.sparkSession) / "shards"
    observation = Observation()
    texts_df = docs.select(
        *(to_valid_utf8(column).cast("binary") for column in (group, "text"))
    ).toDF("group", "text")
    sharded_df = texts_df.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    observed_df = sharded_df.observe(
        observation, F.expr("coalesce(sum(octet_length(text)), 0) AS size")
    )
    observed_df.write.options(**_SHARD_OPTIONS).parquet(
        shards_dir.path, partitionBy="shard"
    )
    return (
        docs.sparkSession.read.schema(sharded_df.schema).parquet(shards_dir.path),
        observation.get["size"],
    )


def _mark_frequent_cells(marks: np.ndarray, buckets_df: DataFrame, step: int) -> bool:
    """Set the unmarked cells of frequent phrases to ``step`` in place, and return whether any cell changed.

    The cells are collected as a bitmap, which never exceeds a quarter of the table's size.
    """
    grouped_cells = buckets_df.select(F.explode("cells").alias("cell")).groupBy(
        F.expr("cell div 64 AS word")
    )
    word_indices, bits = (
        column.to_numpy()
        for column in grouped_cells.agg(F.expr("bit_or(1L << int(cell % 64))"))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(len(marks) // 64 + 1, "<i8")
    bitmap[word_indices] = bits
    is_new = np.unpackbits(
        bitmap.view(np.uint8), count=len(marks), bitorder="little"
    ).view(bool) & (marks == NEVER_ACTIVE)
    marks[is_new] = step
    return bool(is_new.any())
