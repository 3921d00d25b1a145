"""Read zipped application logs with multiline entries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql import named
from tallydock.operators.logs import (
    ENTRY_START,
    join_entries,
    is_entry_start,
    extract_full_matches,
)
from tallydock.sources.archives import UnpackedFiles
from tallydock.sources.containers import get_source_column
from tallydock.sources.landing import Landing
from tallydock.sources.openers import zip_chunks
from tallydock.sources.reader import (
    PreparedLoads,
    Reader,
    repartition_by_feed_site_date,
)

_MEMBER_KEY_COLUMNS = ("file_id", "member", "member_base")


@dataclass(frozen=True)
class ZippedLogReader(Reader):
    """Reads each zip member as a separate log file. Unreadable zips are rejected."""

    entry_start: str = ENTRY_START

    def prepare(self, landing: Landing) -> PreparedLoads:
        zips = landing.deliveries.frame
        unpacked = UnpackedFiles(
            zips.select(*landing.load_columns(), get_source_column(zips)), zip_chunks
        )
        loads = unpacked.files().withColumn(
            "outcome", F.when(~F.col("readable"), "unreadable")
        )
        entries = join_entries(unpacked.chunks(), _MEMBER_KEY_COLUMNS, self.entry_start)
        return PreparedLoads(
            loads,
            repartition_by_feed_site_date(entries).withColumn(
                "cells", extract_full_matches(F.col("entry"), landing.feeds)
            ),
        )


def summarize_archives(files: DataFrame, entry_start: str = ENTRY_START) -> DataFrame:
    """Return each zip's readability and its counts of members, lines, entries and lines before a log's first entry."""
    unpacked = UnpackedFiles(files, zip_chunks)
    starts_entry = is_entry_start(F.col("line"), entry_start)
    lines = unpacked.lines().select(
        *_MEMBER_KEY_COLUMNS,
        "line_no",
        F.when(starts_entry, F.col("line_no")).alias("start_no"),
    )
    lines_and_members = lines.unionByName(
        unpacked.members().select(*_MEMBER_KEY_COLUMNS), allowMissingColumns=True
    )
    member_stats = lines_and_members.groupBy(*_MEMBER_KEY_COLUMNS).agg(
        *named(
            members="count_if(line_no IS NULL)",
            lines="count(line_no)",
            records="count(start_no)",
        ),
        *named(
            dropped_lines="coalesce(min(start_no) - member_base - 1, count(line_no))"
        ),
    )
    file_stats = member_stats.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in member_stats.columns[3:]]
    )
    counts = {
        name: F.when(F.col("readable"), F.coalesce(name, F.lit(0)))
        for name in file_stats.columns[1:]
    }
    return unpacked.files().join(file_stats, "file_id", "left").withColumns(counts)
