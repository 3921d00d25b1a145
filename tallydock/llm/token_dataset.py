"""Write a tokenized corpus as files that a training job can memory-map, and read it back.

Each task attempt writes its own uniquely named files. A file is only part of the dataset once it is listed in the
manifest, which Spark commits, so failed or duplicate task attempts are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    binary_array,
    chunk_ranges,
    flatten_bytes,
    flatten_values,
    list_array,
)
from tallydock.llm.tasks import SLICE_BYTES, ship_package, to_valid_utf8
from tallydock.llm.token_shards import ShardLayout, ShardReader, ShardWriter
from tallydock.llm.tokenizer_files import TokenizerFile, library_encoder
from tallydock.runtime.folders import Folder

_WRITTEN_FILES_SCHEMA = "task bigint, part bigint, file string, n_tokens bigint, batch_offsets array<bigint>"
_MANIFEST_SCHEMA = """file string, first_token bigint, n_tokens bigint, first_sequence bigint, n_sequences bigint,
    batch_offsets array<bigint>"""


@dataclass(frozen=True)
class TokenDataset:
    """A dataset folder written by ``write_tokens``. See ``token_shards`` for the file format."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return one row per file, with its global token and sequence offsets."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def sequence(self, index: int) -> pa.RecordBatch:
        """Return one sequence and its masks, reading only the batch that contains it."""
        local_index = F.lit(index) - F.col("first_sequence")
        shard = (
            self.manifest()
            .where((local_index >= 0) & (local_index < F.col("n_sequences")))
            .first()
        )
        if shard is None:
            raise IndexError(index)
        with ShardReader(f"{self.path}/{shard.file}", shard.batch_offsets) as reader:
            return reader.sequence(index - shard.first_sequence)

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Read the documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        With ``packed``, the ids are little-endian unsigned 32-bit integers in a binary column, not an array.
        """
        ship_package(self.spark)
        path = self.path
        build_column = binary_array if packed else list_array

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                start = shard["first_token"]
                with ShardReader(f"{path}/{shard['file']}") as reader:
                    for doc_ids, token_ids, offsets in reader.documents():
                        doc_spans = {
                            "doc_id": doc_ids,
                            "start": start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                        }
                        yield pa.record_batch(
                            {
                                **doc_spans,
                                "token_ids": build_column(
                                    token_ids.astype("<i4"), offsets
                                ),
                            }
                        )
                        start += len(token_ids)

        files = self.manifest().select("file", "first_token")
        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        return files.repartition(max(1, files.count())).mapInArrow(read_files, schema)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    sequence_length: int = 2048,
    batch_rows: int = 256,
    file_tokens: int = 1 << 28,
) -> TokenDataset:
    """Tokenize ``text``, append ``eos_id`` to each document, and pack the tokens into sequences in ``doc_id`` order.

    Null text is treated as empty and yields only the EOS token. Null ids sort last; rows with duplicate ids are all
    written, with ties broken by text hash. Empty input gives a dataset with no shards. Other columns are ignored.

    Args:
        path: The output folder. It must not exist yet, and both Spark and PyArrow need access from every executor.
        tokenizer_path: Path to a ``tokenizers`` or ``sentencepiece`` file. Ids use 16 bits if they fit, else 32.
        file_tokens: A task rolls over to a new file once the current one reaches this many tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_file = TokenizerFile.read(spark, tokenizer_path)
    fits_uint16 = (
        max(tokenizer_file.built(library_encoder).id_count - 1, eos_id) < 1 << 16
    )
    layout = ShardLayout(
        sequence_length, batch_rows, pa.uint16() if fits_uint16 else pa.uint32()
    )
    path = Folder(spark, path).create().path

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            for start, end in chunk_ranges(
                flatten_bytes(batch["text"])[1], SLICE_BYTES
            ):
                token_ids, offsets = flatten_values(
                    tokenizer_file.built(library_encoder).encode(
                        batch["text"][start:end]
                    )
                )
                ids_with_eos = list_array(
                    np.insert(token_ids, offsets[1:], eos_id),
                    offsets + np.arange(len(offsets)),
                )
                yield batch["doc_id"][start:end], ids_with_eos

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = tokenize_batches(batches)
        for part, first_slice in enumerate(slices):
            file_name = (
                f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.arrows"
            )
            with ShardWriter(f"{path}/{file_name}", layout) as writer:
                writer.add(*first_slice)
                while writer.n_tokens < file_tokens and (
                    next_slice := next(slices, None)
                ):
                    writer.add(*next_slice)
            metadata = {
                "n_tokens": writer.n_tokens,
                "batch_offsets": writer.batch_offsets,
            }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "file": file_name, **metadata}]
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        to_valid_utf8("text").cast("binary").alias("text"),
    )
    sort_key = F.col("doc_id").asc_nulls_last()
    sorted_texts = texts.repartitionByRange(
        sort_key, F.xxhash64("text")
    ).sortWithinPartitions(sort_key, F.xxhash64("text"))
    _add_file_offsets(
        sorted_texts.mapInArrow(write_files, _WRITTEN_FILES_SCHEMA), sequence_length
    ).write.parquet(f"{path}/manifest")
    return TokenDataset(spark, path)


def _add_file_offsets(written_files: DataFrame, sequence_length: int) -> DataFrame:
    """Add global token and sequence offsets. The unpartitioned window only processes one small row per file."""
    cumulative_window = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_tokens = F.col("n_tokens")
    n_sequences = F.expr(f"(n_tokens + {sequence_length - 1}) div {sequence_length}")
    return written_files.select(
        "file",
        (F.sum(n_tokens).over(cumulative_window) - n_tokens).alias("first_token"),
        n_tokens,
        (F.sum(n_sequences).over(cumulative_window) - n_sequences).alias(
            "first_sequence"
        ),
        n_sequences.alias("n_sequences"),
        "batch_offsets",
    )
