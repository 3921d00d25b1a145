"""Read directories of arbitrarily large text files into numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize

_BYTE_ORDER_MARK_BYTES = 3


def read_lines(
    spark: SparkSession,
    path: str,
    path_pattern: str = "",
    byte_pattern: str | None = None,
) -> DataFrame:
    """Return ``path``, 1-based ``position`` and ``line`` for every line of the UTF-8 files under ``path``.

    Lines are split on LF only. A single CR directly before the LF is stripped; other CRs are preserved.
    A leading byte-order mark is dropped. Large files are read in parallel: each task numbers the lines of
    its own split, and the numbers are then offset by the line counts of the preceding splits. Files whose
    path does not match the regex ``path_pattern`` are not opened. Files whose path matches ``byte_pattern``
    may use any ASCII-compatible charset and are decoded as one character per byte.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    decode_as_latin1 = (
        F.col("_metadata.file_path").rlike(byte_pattern)
        if byte_pattern
        else F.lit(False)
    )
    value = F.col("value")
    scanned_df = raw_df.where(F.col("_metadata.file_path").rlike(path_pattern)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("serial"),
        (F.octet_length("value") + 1).alias("stored_size"),
        F.when(decode_as_latin1, F.decode(value.cast("binary"), "ISO-8859-1"))
        .otherwise(value)
        .alias("value"),
    )
    # Materialize the scan because the generated IDs are only consistent within a single evaluation.
    lines = materialize(scanned_df).frame

    file_window = Window.partitionBy("path")
    cumulative_lines = F.sum("lines").over(file_window.orderBy("split"))
    # Counting one LF per line overestimates the file size by one byte if there is no trailing newline.
    size_diff = F.sum("stored_size").over(file_window) - F.col("file_size")
    splits = materialize(
        lines.groupBy("path", "split", "file_size")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("serial").alias("last"),
            F.sum("stored_size").alias("stored_size"),
        )
        .select(
            "path",
            "split",
            (cumulative_lines - F.col("last")).alias("shift"),
            F.when(
                size_diff.isin(1, 1 - _BYTE_ORDER_MARK_BYTES),
                F.sum("lines").over(file_window),
            ).alias("unterminated"),
        )
    )

    position = F.col("serial") + F.col("shift")
    ends_in_crlf = F.col("value").endswith("\r") & ~position.eqNullSafe(
        F.col("unterminated")
    )
    line = F.when(ends_in_crlf, F.expr("left(value, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return lines.join(splits.broadcast_if_small(), ["path", "split"]).select(
        "path", position.alias("position"), line.alias("line")
    )
