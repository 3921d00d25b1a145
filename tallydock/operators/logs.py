"""Parse log lines into rows using one regular expression per field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches
from tallydock.functions.sql import with_column_computed_once
from tallydock.runtime.scratch import materialize

# A line containing this pattern (timestamp, thread and log level) starts a new application log entry.
ENTRY_START = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}.\d{3} \[.*] (DEBUG|INFO|WARN|ERROR)"


def is_entry_start(line: Column, start_pattern: str = ENTRY_START) -> Column:
    return line.rlike(_case_insensitive(start_pattern))


def join_entries(
    chunks: DataFrame, keys: Sequence[str], start_pattern: str = ENTRY_START
) -> DataFrame:
    """Merge each multi-line log entry, such as a stack trace, into a single ``entry``.

    Each log is identified by ``keys`` and split into ``chunks`` with ``lines``, a ``lines_before`` offset and an
    ``is_last`` flag. A line matching ``start_pattern`` starts an entry and sets its ``line_no``; other lines
    are appended, separated by a space. Lines before the first entry are dropped.

    Entries are assembled within each chunk. Only the two fragments at its boundaries are shuffled for merging.
    """
    passthrough_columns = [
        name
        for name in chunks.columns
        if name not in ("lines", "lines_before", "is_last")
    ]
    start_indices = F.array_compact(
        F.transform(
            "lines", lambda line, i: F.when(is_entry_start(line, start_pattern), i)
        )
    )
    indexed_df = with_column_computed_once(
        with_column_computed_once(chunks, "lines", F.col("lines")),
        "openings",
        start_indices,
    )
    split_sql = """zip_with(array_prepend(openings, -1), array_append(openings, size(lines)), (first, past) -> struct(
        lines_before + greatest(first, 0) + 1 AS line_no,
        past - greatest(first, 0) AS line_count,
        array_join(slice(lines, greatest(first, 0) + 1, past - greatest(first, 0)), ' ') AS entry,
        first >= 0 AS opens,
        first >= 0 AND (is_last OR past < size(lines)) AS is_whole))"""
    fragments = materialize(
        indexed_df.selectExpr(*passthrough_columns, f"inline({split_sql})").where(
            "line_count > 0"
        ),
        unfinished="count_if(opens AND NOT is_whole)",
    )
    complete_df = fragments.frame.where("is_whole").select(
        *passthrough_columns, "line_no", "line_count", "entry"
    )
    if not fragments.figures["unfinished"]:
        return complete_df
    entry_no = F.max(F.when(F.col("opens"), F.col("line_no"))).over(
        Window.partitionBy(*keys).orderBy("line_no")
    )
    boundary_df = (
        fragments.frame.where("NOT is_whole")
        .withColumn("entry_no", entry_no)
        .where("entry_no IS NOT NULL")
    )
    merged_df = boundary_df.groupBy(*passthrough_columns, "entry_no").agg(
        F.sum("line_count").cast("int"),
        F.expr(
            "array_join(sort_array(collect_list(struct(line_no, entry))).entry, ' ')"
        ),
    )
    return complete_df.union(merged_df)


def extract_full_matches(text: Column, feeds: Sequence[Feed]) -> Column:
    """Return one cell per field of the row's feed: the first full regex match, or an empty string."""
    cells = F.lit(None).cast("array<string>")
    for feed in feeds:
        matches = [
            F.regexp_extract(text, _case_insensitive(field.regex or ""), 0)
            for field in feed.fields
        ]
        cells = F.when(feed_matches([feed]), F.array(*matches)).otherwise(cells)
    return cells


def extract_last_groups(spark: SparkSession, text: Column, feed: Feed) -> list[Column]:
    """Return one column per field: the last capture group of the first regex match, or an empty string."""
    columns = []
    compile_regex = getattr(spark._jvm, "java.util.regex.Pattern").compile
    for field in feed.fields:
        regex = _case_insensitive(field.regex or "")
        group_count = compile_regex(regex).matcher("").groupCount()
        columns.append(F.regexp_extract(text, regex, group_count).alias(field.column))
    return columns


def folder_date(folder: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of a folder name, returning null if it is missing or invalid."""
    return F.when(
        folder.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"),
        folder.substr(1, 10).try_cast("date"),
    )


def folder_hour(folder: Column) -> Column:
    """Extract the two-digit hour from a folder named yyyy-MM-dd-HH, returning null for any other name."""
    return F.when(
        folder.rlike(r"\A\d{4}-\d\d-\d\d-(?:[01]\d|2[0-3])\z"), folder.substr(12, 2)
    )


def traffic_metrics() -> list[Column]:
    """Return aggregates for parsed access logs: lines, unparsed lines, server errors and bytes sent."""
    status = F.col("http_status")
    bytes_sent = F.when(
        F.col("bytes_sent") != "", F.col("bytes_sent").try_cast("bigint")
    )
    return [
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(status == "").alias("unparsed"),
        F.count_if(status.startswith("5")).alias("server_errors"),
        F.coalesce(F.sum(bytes_sent), F.lit(0)).alias("bytes_total"),
    ]


def traffic_rollup_metrics() -> list[Column]:
    """Return aggregates that roll up the output of :func:`traffic_metrics`."""
    return [
        F.sum(name).alias(name)
        for name in ("line_count", "unparsed", "server_errors", "bytes_total")
    ]


def _case_insensitive(regex: str) -> str:
    """Make ``regex`` case-insensitive, with LF as the only line terminator.

    Unicode case folding is slow, so it is enabled only for non-ASCII patterns.
    """
    return f"(?id{'' if regex.isascii() else 'u'}){regex}"
