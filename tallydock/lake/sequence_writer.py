"""Write Hadoop SequenceFiles with text values and empty keys from Spark tasks.

Hadoop's writer produces one file per task in a single directory. Here each task writes to the directory of every
partition it has rows for, using hidden file names unique to the task attempt. A second job then commits the files of
the attempts that Spark accepted by renaming them. This module is shipped to the executors with the tasks.
"""

from __future__ import annotations

import bz2
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

from tallydock.runtime import task_files

WRITE_RESULT_SCHEMA = "folder string, pending string, row_count bigint"

_BLOCK_BYTES = 1024 * 1024
_SNAPPY_FRAME_BYTES = 64 * 1024
_TEXT_CLASS = b"org.apache.hadoop.io.Text"
_CODEC_PACKAGE = b"org.apache.hadoop.io.compress."


def write_files(
    batches: Iterable[pa.RecordBatch], codec: str, file_rows: int
) -> Iterator[pa.RecordBatch]:
    """Write (``folder``, binary ``value``) rows presorted by folder. Yield one ``WRITE_RESULT_SCHEMA`` row per file."""
    rows = chain.from_iterable(
        zip(batch["folder"].to_pylist(), batch["value"].to_pylist())
        for batch in batches
    )
    for folder, folder_rows in groupby(rows, itemgetter(0)):
        values = map(itemgetter(1), folder_rows)
        file_system, path = task_files.resolve_filesystem(folder)
        file_system.create_dir(path)
        for first_value in values:
            temp_name = f"_part-{uuid.uuid4().hex}"
            row_count = 0
            with file_system.open_output_stream(f"{path}/{temp_name}") as stream:
                for count, content in _encode_blocks(
                    chain([first_value], islice(values, file_rows - 1)), codec
                ):
                    stream.write(content)
                    row_count += count
            yield pa.record_batch(
                {"folder": [folder], "pending": [temp_name], "row_count": [row_count]}
            )


def commit_file(folder: str, pending: str) -> Iterator[tuple[str]]:
    """Rename a pending file and yield its final name. Idempotent, as an earlier attempt may have renamed it."""
    file_system, path = task_files.resolve_filesystem(folder)
    final_name = pending.removeprefix("_")
    if not file_system.get_file_info(f"{path}/{final_name}").is_file:
        file_system.move(f"{path}/{pending}", f"{path}/{final_name}")
    yield (final_name,)


def _encode_blocks(values: Iterable[bytes], codec: str) -> Iterator[tuple[int, bytes]]:
    """Yield (record count, encoded bytes) for the file header and then for each block."""
    sync_marker, (codec_class, compress) = uuid.uuid4().bytes, _CODECS[codec]
    compression_header = (
        b"\1\1" + _length_prefixed(_CODEC_PACKAGE + codec_class)
        if compress
        else b"\0\0"
    )
    yield 0, b"SEQ\6" + 2 * _length_prefixed(_TEXT_CLASS) + compression_header + bytes(
        4
    ) + sync_marker
    for texts in _blocks(map(_length_prefixed, values)):
        if compress:
            buffers = (
                b"\1" * len(texts),
                bytes(len(texts)),
                b"".join(_number(len(t)) for t in texts),
                b"".join(texts),
            )
            body = _number(len(texts)) + b"".join(
                _length_prefixed(compress(buffer)) for buffer in buffers
            )
        else:
            body = b"".join(
                (len(text) + 1).to_bytes(4) + (1).to_bytes(4) + b"\0" + text
                for text in texts
            )
        yield len(texts), b"\xff" * 4 + sync_marker + body


def _blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        if (size := size + len(text)) >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _number(value: int) -> bytes:
    """Encode a non-negative integer in Hadoop's variable-length (VInt) format."""
    num_bytes = (value.bit_length() + 7) // 8
    return (
        bytes([value])
        if value < 128
        else bytes([144 - num_bytes]) + value.to_bytes(num_bytes)
    )


def _length_prefixed(content: bytes) -> bytes:
    return _number(len(content)) + content


def _snappy_frames(content: bytes) -> bytes:
    chunks = [
        content[start : start + _SNAPPY_FRAME_BYTES]
        for start in range(0, len(content), _SNAPPY_FRAME_BYTES)
    ]
    frames = [pa.compress(chunk, "snappy", asbytes=True) for chunk in chunks]
    return b"".join(
        len(chunk).to_bytes(4) + len(frame).to_bytes(4) + frame
        for chunk, frame in zip(chunks, frames)
    )


_CODECS = {
    "none": (None, None),
    "bzip2": (b"BZip2Codec", bz2.compress),
    "zlib": (b"DefaultCodec", zlib.compress),
    "snappy": (b"SnappyCodec", _snappy_frames),
}
