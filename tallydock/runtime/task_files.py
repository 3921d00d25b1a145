"""URL-based file access for Spark tasks, using PyArrow file systems.

Supports mounted disks, HDFS, S3, GCS and Azure, with credentials from the executor's environment. This module is
pickled by value with the tasks that use it, so it must not import anything from this package.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow.fs

_BUFFER_BYTES = 1024 * 1024
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


class StorageReadError(Exception):
    """A file could not be read from storage. Unlike corrupt content, this must fail the task so Spark retries it."""


def resolve_filesystem(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style URL (not percent-encoded)."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", url
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = pyarrow.fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _filesystem_cache[root_uri]
    return file_system, base_path.rstrip("/") + path


def open_binary_stream(source: bytes | str | None) -> IO[bytes]:
    """Open a seekable stream over in-memory bytes or a file URL. Files are fetched lazily with range reads."""
    return (
        io.BufferedReader(_RangeReader(source), _BUFFER_BYTES)
        if isinstance(source, str)
        else io.BytesIO(source)
    )


def read_in_batches(
    urls: Iterable[str | None], batch_bytes: int
) -> Iterator[list[bytes | None]]:
    """Yield file contents in batches of at most ``batch_bytes``, or one oversized file. Null URLs give ``None``."""
    batch, size = [], 0
    for url in urls:
        content = url and _RangeReader(url).readall()
        if batch and size + len(content or b"") > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(content)
        size += len(content or b"")
    if batch:
        yield batch


def descend(
    url: str, size: int | None, modified: int | None, to_the_end: bool
) -> Iterator[tuple]:
    """Expand a directory (``size`` is ``None``) into its entries' URL, size and modification time in microseconds.

    Files pass through unchanged, and ``to_the_end`` makes the listing recursive. As in Spark, names that start with
    a dot or an underscore mark in-progress uploads and are skipped.
    """
    if size is not None:
        yield url, size, modified
        return
    file_system, path = resolve_filesystem(url)
    for entry in file_system.get_file_info(
        pyarrow.fs.FileSelector(path, allow_not_found=True, recursive=to_the_end)
    ):
        relative_path = entry.path.removeprefix(path)
        if re.search(r"/[._]|\._COPYING_$", relative_path):
            continue
        if entry.is_file:
            yield url + relative_path, entry.size, entry.mtime_ns // 1_000_000 * 1000
        elif not to_the_end:
            yield url + relative_path, None, None


def line_chunks(
    url: str, start: int, end: int | None, encoding: str
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(offset, newline count, text)`` chunks for the lines that start within a byte range of a file.

    If ``end`` is ``None``, the whole file is read, and decompressed if its extension indicates compression.
    """
    if end is None:
        file_system, path = resolve_filesystem(url)
        stream = io.BufferedReader(file_system.open_input_stream(path))
        end = 1 << 62
    else:
        stream = open_binary_stream(url)
    with stream:
        if start:
            start = stream.seek(start - 1) + len(stream.readline(end - start + 1))
        while start < end and (chunk := stream.read(min(_BUFFER_BYTES, end - start))):
            chunk += b"" if chunk.endswith(b"\n") else stream.readline()
            text = (chunk if start else chunk.removeprefix(b"\xef\xbb\xbf")).decode(
                encoding, "replace"
            )
            yield start, chunk.count(b"\n"), text
            start += len(chunk)


class _RangeReader(io.RawIOBase):
    def __init__(self, url: str):
        file_system, path = resolve_filesystem(url)
        self._file = self._fetched(file_system.open_input_file, path)
        self._size = self._fetched(self._file.size)
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (0, self._place, self._size)[whence] + offset
        if position < 0:
            raise OSError("cannot seek before the start")
        self._place = position
        return position

    def readinto(self, buffer) -> int:
        data = self._next(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        """Read the rest of the file in one request. The inherited method would request a few kilobytes at a time."""
        return self._next(self._size)

    def _next(self, most: int) -> bytes:
        num_bytes = min(most, self._size - self._place)
        data = (
            self._fetched(self._file.read_at, num_bytes, self._place)
            if num_bytes > 0
            else b""
        )
        self._place += len(data)
        return data

    @staticmethod
    def _fetched(func, *args):
        try:
            return func(*args)
        except OSError as error:
            raise StorageReadError(str(error)) from error
