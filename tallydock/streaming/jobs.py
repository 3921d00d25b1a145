"""Streaming jobs. Each call processes all available input; later calls on the same lake process only new data.

No watermarks are used: late rows are never dropped, and state is stored in lake tables rather than in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import OVERWRITE_LOAD_TYPES
from tallydock.columns import FEED_SITE_DATE, RUN_ID, SITE_DATE
from tallydock.lake.runs import RECONCILE, RunLog
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.loader import load
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.operators.logs import traffic_rollup_metrics, traffic_metrics
from tallydock.operators.outline import join_file_lines
from tallydock.operators.replacements import (
    STANDARD_REPLACEMENTS,
    Replacement,
    replace_in_lines,
)
from tallydock.plans.web_logs import (
    HOURLY_BUCKET_COLUMNS,
    WEB_FEED,
    filter_lines_with_valid_hour,
    parse_lines,
)
from tallydock.runtime.scratch import materialize
from tallydock.sources.flat_files import FlatFileReader, is_flat
from tallydock.sources.landing import Landing, read_feed
from tallydock.sources.tables import Tables, read_table, stream_table
from tallydock.streaming.runner import MicroBatch, process_available_batches


def stream_new_files(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    replacements: Sequence[Replacement] = STANDARD_REPLACEMENTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the cleaned lines of newly landed data files to ``cleaned_lines``, partitioned by feed, and return it."""
    lake = lake or Lake(spark)

    def clean_batch(lines: DataFrame, batch_id: int) -> None:
        files = (
            read_table(spark, tables, "landed_files")
            .where("folder = 'data'")
            .select("file_id", *FEED_SITE_DATE)
        )
        batch_files = materialize(
            files.join(lines.select("file_id").distinct(), "file_id")
        )
        cleaned_lines = replace_in_lines(
            join_file_lines(lines, batch_files), replacements
        )
        batch = MicroBatch(lake, batch_id)
        batch.append(
            "cleaned_lines",
            cleaned_lines.withColumnRenamed("line", "cleaned"),
            ["feed_id"],
        )
        batch.publish()

    process_available_batches(
        stream_table(spark, tables, "landed_lines", files_per_batch),
        lake,
        "new_files",
        clean_batch,
    )
    return (
        lake.table("cleaned_lines")
        .read()
        .select("file_id", "line_no", *FEED_SITE_DATE, "cleaned", "replaced")
    )


def stream_feed_loads(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load full and delta files as they land, overwriting each partition with its latest delivery.

    Returns one row per feed, site and date, with the number of ``deliveries`` and the ID, status and published row
    count of the file that determines the partition's contents. An older file seen later does not overwrite anything.
    """
    lake = lake or Lake(spark)
    feed_filter = (
        is_flat()
        & (F.col("ctrl_info") == "HT")
        & F.col("load_type").isin(*OVERWRITE_LOAD_TYPES)
    )

    def load_batch(files: DataFrame, _: int) -> None:
        current_tables = in_force(tables, lake)
        feeds, fields, lines = (
            read_table(spark, current_tables, name)
            for name in ("feeds", "feed_fields", "landed_lines")
        )
        landing = Landing.from_catalog(
            feeds, fields, files, lines, feed_filter
        ).file_by_file()
        # Runs left in progress by an interrupted stream belong to this stream, so take them over.
        load(landing, FlatFileReader(), lake, replace(options, take_over=True))

    process_available_batches(
        stream_table(spark, tables, "landed_files", files_per_batch),
        lake,
        "feed_loads",
        load_batch,
    )
    streamed_feeds = read_table(spark, in_force(tables, lake), "feeds").where(
        feed_filter
    )
    runs = RunLog(lake).runs().join(streamed_feeds, "feed_id", "left_semi")
    reconciled_run = F.when(
        F.col("last_stage") == RECONCILE,
        F.struct(RUN_ID, "file_id", "outcome", "loaded_rows"),
    )
    partitions = runs.groupBy(*FEED_SITE_DATE).agg(
        F.count(F.lit(1)).alias("deliveries"), F.max(reconciled_run).alias("last")
    )
    return partitions.selectExpr(
        *FEED_SITE_DATE,
        "deliveries",
        "last.file_id",
        "last.outcome AS status",
        "if(last.outcome = 'ok', last.loaded_rows, 0) AS published_rows",
    )


def stream_web_log_buckets(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming access logs into ``<table>_stream`` and aggregate traffic by site, date and hour.

    Each micro-batch also appends partial aggregates to ``<table>_hours``, so totals never require rescanning the lines.
    """
    lake, feed = lake or Lake(spark), read_feed(spark, tables, WEB_FEED)

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(lake, batch_id)
        written_df = batch.append(f"{feed.table}_stream", parsed_df, SITE_DATE)
        hourly_metrics = written_df.groupBy(*HOURLY_BUCKET_COLUMNS).agg(
            *traffic_metrics(), F.max("arrived_at").alias("last_arrival")
        )
        batch.append(f"{feed.table}_hours", hourly_metrics, ["biz_dt"])
        batch.publish()

    lines = filter_lines_with_valid_hour(
        stream_table(spark, tables, "web_log_lines", files_per_batch)
    )
    process_available_batches(
        parse_lines(lines, feed, HOURLY_BUCKET_COLUMNS),
        lake,
        "web_log_buckets",
        write_batch,
    )
    hourly_groups = (
        lake.table(f"{feed.table}_hours").read().groupBy(*HOURLY_BUCKET_COLUMNS)
    )
    return hourly_groups.agg(
        *traffic_rollup_metrics(), F.max("last_arrival").alias("last_arrival")
    )


def stream_run_progress(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert one row per run into ``run_progress``, with its highest stage and number of successful stages.

    Run IDs start with a timestamp and the table is published by run hour, so a micro-batch reads and rewrites
    only the affected hours. The merge uses maxima and set unions, which makes replays idempotent.
    """
    lake = lake or Lake(spark)
    table = lake.table("run_progress")
    partition_keys = ["run_month", "run_hour"]

    def upsert_batch(stages: DataFrame, _: int) -> None:
        updates = stages.select(
            F.concat(F.lit("m"), F.substring(RUN_ID, 1, 6)).alias("run_month"),
            F.substring(RUN_ID, 1, 10).alias("run_hour"),
            RUN_ID,
            F.struct("stage_id", "status", "rows_input", "rows_inserted").alias(
                "highest"
            ),
            F.expr("if(status = 'S', array(stage_id), array()) AS done"),
        )
        affected_hours = materialize(updates.select(*partition_keys).distinct()).frame
        if table.exists():
            affected_partitions = materialize(
                table.partitions().frame.join(
                    affected_hours, partition_keys, "left_semi"
                ),
                "run_hour",
            )
            updates = updates.unionByName(table.read(affected_partitions))
        merged_df = updates.groupBy(*partition_keys, RUN_ID).agg(
            F.max("highest").alias("highest"),
            F.array_distinct(F.flatten(F.collect_list("done"))).alias("done"),
        )
        lake.publish(
            table.write(merged_df, ["run_month"], keys=partition_keys).replacing(
                affected_hours
            )
        )

    process_available_batches(
        stream_table(spark, tables, "stage_log", files_per_batch),
        lake,
        "run_progress",
        upsert_batch,
    )
    runs = read_table(spark, tables, "run_log").select(RUN_ID, *FEED_SITE_DATE)
    return (
        table.read()
        .join(runs, RUN_ID, "left")
        .selectExpr(
            RUN_ID,
            *FEED_SITE_DATE,
            "highest.stage_id",
            "highest.status AS stage_status",
            "bigint(size(done)) AS stages_done",
            "highest.rows_input",
            "highest.rows_inserted",
        )
    )
