"""Shard format for token datasets: Arrow IPC streams with one fixed-length sequence per row.

Each row has ``input_ids``, ``attention_mask`` (false on padding) and ``start_mask`` (true on the first token of a
document) as fixed-size lists, plus the ``doc_ids`` of the documents that start in it. Documents can span rows but
not files, so only the last row of a file is padded. Files are uncompressed, and all batches except the last have
the same number of rows, so any row can be read with a single seek given the batch byte offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallydock.llm.arrays import flatten_values


@dataclass(frozen=True)
class ShardLayout:
    sequence_length: int
    batch_rows: int
    id_type: pa.DataType

    @property
    def schema(self) -> pa.Schema:
        mask_type = pa.list_(pa.bool_(), self.sequence_length)
        input_ids_type = pa.list_(self.id_type, self.sequence_length)
        fields = {
            "input_ids": input_ids_type,
            "attention_mask": mask_type,
            "start_mask": mask_type,
            "doc_ids": pa.list_(pa.int64()),
        }
        return pa.schema(fields, {"batch_rows": str(self.batch_rows)})


class ShardWriter:
    """Packs documents into a new shard, buffering less than one batch. Each document needs at least one token."""

    def __init__(self, path: str, layout: ShardLayout):
        filesystem, file_path = _resolve_filesystem(path)
        self._layout = layout
        self._sink = filesystem.open_output_stream(file_path, compression=None)
        self._sink.write(layout.schema.serialize())
        self._ids = np.empty(0, np.int32)
        self._starts = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self.n_tokens = 0
        self.batch_offsets: list[int] = []

    def __enter__(self) -> ShardWriter:
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._sink:
            if not exc_type:
                if len(self._ids):
                    self._write_batch(len(self._ids))
                self._sink.write(_END_OF_STREAM)

    def add(self, doc_ids: pa.Array, token_id_lists: pa.ListArray) -> None:
        token_ids, offsets = flatten_values(token_id_lists)
        start_mask = np.zeros(len(token_ids), bool)
        start_mask[offsets[:-1]] = True
        self._ids, self._starts = np.concatenate(
            [self._ids, token_ids]
        ), np.concatenate([self._starts, start_mask])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_tokens += len(token_ids)
        tokens_per_batch = self._layout.sequence_length * self._layout.batch_rows
        while len(self._ids) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        input_ids, attention_mask, start_mask = (
            np.pad(values[:n_tokens], (0, -n_tokens % seq_len))
            for values in (self._ids, np.ones(n_tokens, bool), self._starts)
        )
        doc_offsets = np.searchsorted(
            np.flatnonzero(start_mask), np.arange(0, len(input_ids) + 1, seq_len)
        )
        flat_arrays = (
            pa.array(input_ids, self._layout.id_type),
            pa.array(attention_mask),
            pa.array(start_mask),
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(values, seq_len) for values in flat_arrays
        ]
        columns.append(
            pa.ListArray.from_arrays(
                pa.array(doc_offsets, pa.int32()), self._doc_ids[: doc_offsets[-1]]
            )
        )
        self.batch_offsets.append(self._sink.tell())
        self._sink.write(
            pa.record_batch(columns, schema=self._layout.schema).serialize()
        )
        self._ids, self._starts, self._doc_ids = (
            self._ids[n_tokens:],
            self._starts[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )


class ShardReader:
    """Reads one shard. Local or mounted files are memory-mapped for zero-copy row access."""

    def __init__(self, path: str, batch_offsets: Sequence[int] = ()):
        filesystem, file_path = _resolve_filesystem(path)
        self._file = filesystem.open_input_file(file_path)
        self._schema = pa.ipc.open_stream(self._file).schema
        self._batch_offsets = batch_offsets

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def sequence(self, index: int) -> pa.RecordBatch:
        """Return the row at ``index`` within the file. Requires the file's ``batch_offsets``."""
        batch_index, row_index = divmod(
            index, int(self._schema.metadata[b"batch_rows"])
        )
        self._file.seek(self._batch_offsets[batch_index])
        return pa.ipc.read_record_batch(
            pa.ipc.read_message(self._file), self._schema
        ).slice(row_index, 1)

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield chunks of complete documents in order, as (document ids, flattened tokens, token offsets)."""
        self._file.seek(0)
        pending_id = pa.array([], pa.int64())
        pending_tokens = []
        for batch in pa.ipc.open_stream(self._file):
            n_tokens = batch["attention_mask"].flatten().true_count
            tokens = batch["input_ids"].flatten().to_numpy()[:n_tokens]
            starts = np.flatnonzero(
                batch["start_mask"].flatten().to_numpy(zero_copy_only=False)
            )
            if not len(starts):
                pending_tokens.append(tokens)
                continue
            doc_ids = pa.concat_arrays([pending_id, batch["doc_ids"].flatten()])
            offsets = np.concatenate(
                [
                    np.zeros(len(pending_id), np.int64),
                    starts + sum(map(len, pending_tokens)),
                ]
            )
            yield doc_ids[:-1], np.concatenate(
                [*pending_tokens, tokens[: starts[-1]]]
            ), offsets
            pending_id = doc_ids[-1:]
            pending_tokens = [tokens[starts[-1] :]]
        if pending_tokens:
            yield pending_id, np.concatenate(pending_tokens), np.array(
                [0, sum(map(len, pending_tokens))]
            )


# Arrow IPC end-of-stream marker: a continuation indicator followed by a message length of zero.
_END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(path)
