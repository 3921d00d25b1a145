"""Watch a drop folder and load each file that matches its feed's filename pattern exactly once."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches, is_registered, read_feeds
from tallydock.columns import FEED_SITE_DATE
from tallydock.functions.text import SPACE_PLACEHOLDERS
from tallydock.lake.runs import RunLog, select_run_columns, current_time
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.plans.landing_area import load_landing
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.runtime.session import listing_in_few_tasks
from tallydock.sources.drop_folder import DropFolder
from tallydock.sources.landing import Landing, filter_by_file_pattern
from tallydock.sources.tables import Tables, read_table
from tallydock.streaming.runner import MicroBatch, process_available_batches


def watch_folder(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    folder: str = "drop",
    options: LoadOptions = DEFAULT_OPTIONS,
    files_per_batch: int | None = None,
    name: str = "drop",
) -> DataFrame:
    """Clean, load and reconcile the files added to ``folder`` since the watcher last ran.

    Files are left in place and tracked in the ``<name>.files`` table, even if their names do not match. An interrupted
    watcher is resumed by the next call. Files are applied in arrival order, regardless of which call discovers them. A
    delivery that was missing a control file, segment, bundle or documents is retried when they arrive.

    Returns every matching file so far, with the ``watch_no`` that processed it, its line count, its number of
    ``replaced`` characters, its ``status``, and its current number of typed rows.
    """
    lake = lake or Lake(spark)
    drop_folder = DropFolder(spark, folder)
    start_event = spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("folder"), current_time().alias("started_at")
    )
    watch_no = lake.journal(f"{name}.watches").append(start_event).number
    # Runs left in progress by an interrupted watcher belong to this watcher, so take them over.
    watcher = _FolderWatcher(
        lake,
        in_force(tables, lake),
        drop_folder,
        replace(options, take_over=True),
        f"{name}.files",
        watch_no,
    )
    # The stream lists each batch's files a second time, and relists the last batch's files on every restart.
    with listing_in_few_tasks(spark):
        process_available_batches(
            drop_folder.stream(files_per_batch), lake, name, watcher.take
        )
    return watcher.report()


class _FolderWatcher:
    def __init__(
        self,
        lake: Lake,
        tables: Tables,
        folder: DropFolder,
        options: LoadOptions,
        ledger_name: str,
        number: int,
    ):
        self._lake = lake
        self._folder = folder
        self._options = options
        self._number = number
        self._ledger = lake.table(ledger_name)
        self._lacks_empty_files = True
        self._feeds = read_table(lake.spark, tables, "feeds").where(is_registered())
        self._fields = read_table(lake.spark, tables, "feed_fields")

    def take(self, batch_files: DataFrame, batch_id: int) -> None:
        """Load a micro-batch before recording its files as processed. Completed loads are skipped on replay."""
        if self._lacks_empty_files:
            batch_files, self._lacks_empty_files = (
                self._folder.files().where("size_bytes = 0").unionByName(batch_files),
                False,
            )
        processed_files = batch_files.limit(0).withColumn("matches", F.lit(True))
        if self._ledger.exists():
            processed_files = (
                self._ledger.read()
                .where(F.col("micro_batch") != batch_id)
                .select(*processed_files.columns)
            )
        new_files = self._marked(
            materialize(
                _deduplicate_by_id(
                    batch_files.join(processed_files, "file_id", "left_anti")
                )
            ).frame
        )

        eligible_files = new_files.where("matches OR folder != 'data'")
        feeds = read_feeds(
            self._feeds.join(eligible_files, "feed_id", "left_semi"), self._fields
        )
        companion_files = processed_files.where("matches OR folder != 'data'").where(
            feed_matches(feeds, _is_multi_file_feed)
        )
        files = eligible_files.unionByName(
            companion_files.join(eligible_files, [*FEED_SITE_DATE], "left_semi")
        ).drop("matches")
        files, lines = self._folder.as_tables(materialize(files).frame, feeds).values()
        landing = Landing.from_catalog(self._feeds, self._fields, files, lines, "true")
        if landing.feeds:
            load_landing(landing, self._lake, self._options)

        replaced_count = F.sum(F.regexp_count("line", F.lit(SPACE_PLACEHOLDERS))).alias(
            "replaced"
        )
        file_stats = lines.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("line_count"), replaced_count
        )
        ledger_rows = new_files.join(file_stats, "file_id", "left").fillna(
            0, ["line_count", "replaced"]
        )
        batch = MicroBatch(self._lake, batch_id)
        batch.append(
            self._ledger.name,
            ledger_rows.withColumn("watch_no", F.lit(self._number)),
            ["watch_no"],
        )
        batch.publish()

    def report(self) -> DataFrame:
        spark = self._lake.spark
        run_log = RunLog(self._lake)
        files = self._ledger.read().where("matches")
        runs = (
            run_log.runs() if run_log.exists() else select_run_columns(spark.range(0))
        )

        def read_file_ids(feed: Feed) -> DataFrame:
            return self._lake.table(feed.table).read().select("file_id")

        feeds = read_feeds(
            self._feeds.join(files, "feed_id", "left_semi"), self._fields
        )
        file_id_dfs = run_concurrently(
            spark,
            [
                partial(read_file_ids, feed)
                for feed in feeds
                if self._lake.table(feed.table).exists()
            ],
        )
        published_counts = (
            reduce(DataFrame.union, file_id_dfs, spark.range(0).toDF("file_id"))
            .groupBy("file_id")
            .count()
        )
        file_outcomes = files.join(
            runs.select("feed_id", "file_id", "outcome", "loaded_rows"),
            ["feed_id", "file_id"],
            "left",
        )
        return file_outcomes.join(published_counts, "file_id", "left").selectExpr(
            "file_id",
            *FEED_SITE_DATE,
            *("watch_no", "size_bytes", "line_count", "replaced"),
            "outcome AS status",
            "loaded_rows",
            "coalesce(count, 0) AS published_rows",
        )

    def _marked(self, files: DataFrame) -> DataFrame:
        """Add a ``matches`` flag for the filename pattern. The result is bound to the lake's session, not the stream's."""
        matched_files = filter_by_file_pattern(files, self._feeds).selectExpr(
            "file_id", "true AS matches"
        )
        flagged_files = files.join(matched_files, "file_id", "left").fillna(
            False, ["matches"]
        )
        return materialize(
            self._lake.spark.createDataFrame([], flagged_files.schema)
            .limit(0)
            .union(flagged_files)
        ).frame


def _deduplicate_by_id(files: DataFrame) -> DataFrame:
    """Keep the earliest record per ``file_id``, since a transfer service may deliver the same receipt twice."""
    earliest_record = F.min_by(
        F.struct(*files.columns), F.struct("arrived_at", "path")
    ).alias("first")
    return files.groupBy("file_id").agg(earliest_record).select("first.*")


def _is_multi_file_feed(feed: Feed) -> bool:
    return (
        feed.control == "C"
        or feed.segmented
        or feed.layout == "BUNDLE"
        or bool(feed.document_hook)
    )
