"""Expose a drop folder of incoming files as the ``landed_files`` and ``landed_lines`` tables.

    <root>/<feed_id>/<site_id>/<yyyy-MM-dd>/<data, control, documents or archive>/[<receipt>/]<file name>

A transfer service may put each file in a *receipt* folder, ``<yyyyMMdd>T<HHmmss>[<microseconds>]_<id>``, which provides
its arrival time and ID and allows the same file name to be resent. Otherwise the ID is a hash of the path relative to
the root, and the arrival time is the modification time in UTC. Names of in-progress uploads must start with . or _.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import astuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import FLAT_LAYOUTS, Feed, feed_matches, read_feeds
from tallydock.functions.sql import regex_for
from tallydock.runtime.folders import Folder
from tallydock.runtime.scratch import materialize
from tallydock.sources.folder_scan import read_file_content, read_file_lines, list_files
from tallydock.sources.landing import SELECT_ALL, Selection
from tallydock.sources.tables import OverlaidTables, Tables, read_table

_FOLDER_PATTERN = "data|control|documents|archive"
_PATH_PATTERN = rf"(?s)\A([^/]+)/([^/]+)/(\d{{4}}-\d\d-\d\d)/({_FOLDER_PATTERN})/(?:(\d{{8}}T\d{{6,12}})_(-?\d+)/)?(.+)"
_TIMESTAMP_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\d*)"
_TEXT_LAYOUTS = (*FLAT_LAYOUTS, "CSV", "FXD2DEL")
_VISIBLE_NAME_PATTERN = "[^._]*"


def scan_drop_folder(
    spark: SparkSession,
    root: str,
    feeds: Iterable[Feed],
    selection: Selection = SELECT_ALL,
) -> dict[str, DataFrame]:
    """Return the ``landed_files`` and ``landed_lines`` tables. Folders outside ``selection`` are never listed."""
    folder = DropFolder(spark, root)
    return folder.as_tables(materialize(folder.files(selection)).frame, feeds)


def with_drop_folder(
    spark: SparkSession, tables: Tables, root: str, selection: Selection = SELECT_ALL
) -> Tables:
    """Overlay a job's input ``tables`` with the landed file tables read from a drop folder."""
    feeds = read_feeds(
        read_table(spark, tables, "feeds"), read_table(spark, tables, "feed_fields")
    )
    return OverlaidTables(
        spark, tables, scan_drop_folder(spark, root, feeds, selection)
    )


class DropFolder:
    """A read-only view of an existing drop folder. Files are never modified, moved or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        if not self.root.exists():
            raise FileNotFoundError(root)

    def files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """List files on the executors, using the ``landed_files`` schema with ``path`` in place of ``content``."""
        level_patterns = [
            regex_for(str(value)) if value else ".+" for value in astuple(selection)
        ]
        return self._described(
            list_files(self.spark, self.root.path, [*level_patterns, _FOLDER_PATTERN])
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream new files of any age, with the schema of ``files``. An empty file triggers a batch but has no row."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
            "maxFilesPerTrigger": files_per_batch,
        }
        effective_options = {name: value for name, value in options.items() if value}
        file_stream = self.spark.readStream.load(
            self._branches().path, "binaryFile", schema, **effective_options
        )
        return self._described(
            file_stream.selectExpr(
                "path", "length size_bytes", "unix_micros(modificationTime) modified"
            )
        )

    def as_tables(
        self, files: DataFrame, feeds: Iterable[Feed]
    ) -> dict[str, DataFrame]:
        """Build the ``landed_files`` and ``landed_lines`` tables from a materialized listing of ``files``.

        Control files and text-layout data files (including legacy charsets) are read as lines, with parallelism based
        on file size. Log zips and bundles are read by ``path``. All other files are read whole into ``content``.
        """
        feeds = list(feeds)
        is_data = F.col("folder") == "data"
        is_text = (F.col("folder") == "control") | is_data & feed_matches(
            feeds, lambda feed: feed.layout in _TEXT_LAYOUTS
        )
        encoding = F.when(
            is_data & feed_matches(feeds, lambda feed: feed.layout == "FXD2DEL"),
            "latin-1",
        ).otherwise("utf-8")
        content = F.when(F.col("size_bytes") == 0, b"").otherwise(
            read_file_content(F.when(~is_text, F.col("path")))
        )
        return {
            "landed_files": files.withColumn("content", content),
            "landed_lines": read_file_lines(
                files.where(is_text).withColumn("encoding", encoding)
            ),
        }

    def _branches(self) -> Folder:
        """Return a glob for the first level (feed, site or date) with enough folders for Spark to list them in one job.

        Given only the root, Spark traverses the tree on the driver and launches a task for every receipt folder.
        """
        discovery_threshold = int(
            self.spark.conf.get(
                "spark.sql.sources.parallelPartitionDiscovery.threshold"
            )
        )
        # Hadoop globbing fails on names that contain a colon.
        with suppress(IllegalArgumentException):
            for pattern in (
                "/".join([_VISIBLE_NAME_PATTERN] * depth) for depth in (1, 2, 3)
            ):
                if len(self.root.glob(pattern)) > discovery_threshold:
                    return self.root / pattern
        return self.root

    def _described(self, listing: DataFrame) -> DataFrame:
        relative_path = F.substring("path", len(self.root.path) + 2, F.length("path"))
        feed_id, site_id, biz_dt, folder, receipt_timestamp, receipt_id, file_name = (
            F.regexp_extract(relative_path, _PATH_PATTERN, group)
            for group in range(1, 8)
        )
        received_at = F.regexp_replace(
            receipt_timestamp, _TIMESTAMP_PATTERN, r"$1-$2-$3 $4:$5:$6.$7\0"
        ).try_cast("timestamp_ntz")
        modified_at = F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + modified * INTERVAL 1 MICROSECOND"
        )
        file_metadata = listing.select(
            F.coalesce(receipt_id.try_cast("bigint"), F.xxhash64(relative_path)).alias(
                "file_id"
            ),
            feed_id.alias("feed_id"),
            site_id.alias("site_id"),
            biz_dt.try_cast("date").alias("biz_dt"),
            folder.alias("folder"),
            file_name.alias("file_name"),
            "size_bytes",
            F.coalesce(received_at, modified_at).alias("arrived_at"),
            "path",
        )
        return file_metadata.where("biz_dt IS NOT NULL")
