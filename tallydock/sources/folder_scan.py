"""Listing a tree of folders, and reading the listed files, on the executors. No path ever reaches Spark's driver."""

from collections.abc import Sequence
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.runtime import task_files
from tallydock.runtime.scratch import materialize
from tallydock.sources.archives import split_chunk_into_lines
from tallydock.sources.containers import (
    BATCH_BYTES,
    register_pickle_by_value,
    unpack_files,
)

_FILE_ENTRY_SCHEMA = "path string, size_bytes bigint, modified bigint"
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|lz4|zst)\z"


def list_files(spark: SparkSession, root: str, levels: Sequence[str]) -> DataFrame:
    """The ``path``, ``size_bytes`` and time ``modified`` (in microseconds) of the files below ``root``, empty ones too.

    ``levels`` has a regular expression for the names at each of the first levels; other branches are not entered. The
    folders of a level are dealt out anew, down to the one below the last. Store the result before using it twice.
    """
    entries = spark.sql(
        "SELECT ? AS path, bigint(NULL) AS size_bytes, bigint(NULL) AS modified", [root]
    )
    for depth, name in enumerate([*levels, None, None]):
        dealt = (
            entries.repartition(spark.sparkContext.defaultParallelism, "path")
            if depth
            else entries
        )
        asked = dealt.withColumn("to_the_end", F.lit(depth > len(levels)))
        entries = unpack_files(
            asked,
            task_files.descend,
            _FILE_ENTRY_SCHEMA,
            "size_bytes",
            "modified",
            "to_the_end",
            source="path",
        )
        if name:
            entries = entries.where(
                F.substring_index("path", "/", -1).rlike(rf"(?s)\A(?:{name})\z")
            )
    return entries


def read_file_lines(files: DataFrame) -> DataFrame:
    """``file_id``, ``line_no`` from 1 and ``line`` for files with a ``path``, ``size_bytes`` and ``encoding``.

    Lines are as in :func:`tallydock.sources.text_files.read_lines`. A file is read once, in ranges of
    ``spark.sql.files.maxPartitionBytes`` that any task may take. A compressed one is read by one task.
    """
    spark = files.sparkSession
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    step = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    splittable = ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    starts = F.sequence(
        F.lit(0), F.when(splittable, F.col("size_bytes") - 1).otherwise(0), F.lit(step)
    )
    filled = files.where("size_bytes > 0").select(
        "file_id", "path", "size_bytes", "encoding"
    )
    cut = filled.withColumn("start", F.explode(starts))
    ranges = materialize(
        cut, size=f"coalesce(sum(least(size_bytes - start, {step})), 0)"
    )

    tasks = max(spark.sparkContext.defaultParallelism, ranges.figures["size"] // step)
    asked = ranges.frame.repartition(tasks).withColumn(
        "end", F.when(splittable, F.col("start") + step)
    )
    schema = "offset bigint, breaks bigint, chunk string"
    arguments = ("start", "end", "encoding")
    chunks = materialize(
        unpack_files(
            asked.drop("size_bytes"),
            task_files.line_chunks,
            schema,
            *arguments,
            source="path",
        )
    )

    before = (
        F.sum("breaks").over(Window.partitionBy("file_id").orderBy("offset"))
        - F.col("breaks")
    ).alias("before")
    placed = materialize(chunks.frame.select("file_id", "offset", before))
    numbered = chunks.frame.join(placed.broadcast_if_small(), ["file_id", "offset"])
    lines = numbered.select(
        "file_id",
        "before",
        F.posexplode(split_chunk_into_lines("chunk")).alias("index", "line"),
    )
    return lines.selectExpr("file_id", "before + index + 1 AS line_no", "line")


def read_file_content(path: Column) -> Column:
    """The bytes of the file at a ``path``; null for null. A query that does not use them opens no file."""
    register_pickle_by_value(task_files.__name__)

    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for contents in task_files.read_in_batches(paths.to_pylist(), BATCH_BYTES):
                yield pa.array(contents, pa.binary())

    return F.arrow_udf(fetch, "binary")(path)
