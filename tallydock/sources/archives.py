"""Extract numbered lines from files, read from either their ``content`` column or their ``path``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.sources.containers import get_source_column, unpack_files
from tallydock.sources.openers import CHUNK_SCHEMA, Chunk, zip_chunks
from tallydock.sources.zip_index import ZipIndex


def split_chunk_into_lines(chunk_column: str) -> Column:
    """Split a chunk into lines on LF or CRLF. An unterminated last line is included."""
    return F.split(F.regexp_replace(chunk_column, r"\r?\n\z", ""), r"\r?\n", -1)


class UnpackedFiles:
    """Files unpacked once and materialized as chunks of lines that any task can read."""

    def __init__(self, files: DataFrame, opener: Callable[..., Iterable[Chunk]]):
        source_column = get_source_column(files)
        self._columns = [name for name in files.columns if name != source_column]
        if opener is zip_chunks and source_column == "path":
            self._chunks = ZipIndex(files).chunks()
        else:
            self._chunks = materialize(
                unpack_files(files, opener, CHUNK_SCHEMA, source=source_column)
            ).frame

    def files(self) -> DataFrame:
        """Return one row per file, with its ``readable`` flag."""
        return self._chunks.where("member IS NULL").select(*self._columns, "readable")

    def members(self) -> DataFrame:
        """Return one row per ``member`` of the readable files, including empty members."""
        return self._chunks.where("lines_before = member_base").select(
            *self._columns, "member", "member_base"
        )

    def chunks(self) -> DataFrame:
        """Return each chunk's ``lines`` and its position within the member (see ``openers.CHUNK_SCHEMA``)."""
        return (
            self._chunks.where("chunk != ''")
            .withColumn("lines", split_chunk_into_lines("chunk"))
            .drop("readable", "chunk")
        )

    def lines(self) -> DataFrame:
        """Return one row per ``line`` of each ``member``, with ``line_no`` starting at ``member_base`` + 1."""
        exploded = self.chunks().selectExpr("*", "posexplode(lines) AS (index, line)")
        return exploded.selectExpr(
            *self._columns,
            "member",
            "member_base",
            "lines_before + index + 1 AS line_no",
            "line",
        )
