"""Jobs that ingest web access logs from folders named by date and hour.

Lines are partitioned by source folder, regardless of event time or arrival time. Reloading a time bucket
overwrites its previous run and leaves other buckets unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed
from tallydock.columns import SITE_DATE
from tallydock.functions.sql import named
from tallydock.lake.runs import FILE_LOAD_STAGES, RECONCILE, STANDARDIZE, RunLog
from tallydock.lake.store import Batch, Lake
from tallydock.operators import logs
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import materialize
from tallydock.sources.landing import Selection, read_feed
from tallydock.sources.tables import Tables, read_table

WEB_FEED = "web_access"
HOURLY_BUCKET_COLUMNS = (*SITE_DATE, "hour_run")


@dataclass(frozen=True)
class LoadedBuckets:
    """Result of a load: the written ``batch`` and the logged ``runs``, one per time bucket."""

    batch: Batch
    runs: DataFrame


def ingest_hourly_web_logs(
    spark: SparkSession,
    tables: Tables,
    site_id: str | None = None,
    biz_dt: date | None = None,
    hour: int | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Parse hourly folders into the feed's table, one run per hour, and return the written rows.

    ``biz_dt`` and ``hour`` must be given together. If both are omitted, every hourly folder is loaded.
    """
    if (biz_dt is None) != (hour is None):
        raise ValueError("an hourly run needs both a date and an hour")
    feed = read_feed(spark, tables, WEB_FEED)
    lines = Selection(site_id=site_id).apply(read_table(spark, tables, "web_log_lines"))
    if biz_dt is not None:
        lines = lines.where(F.col("folder") == f"{biz_dt}-{hour:02d}")
    result = load_buckets(
        filter_lines_with_valid_hour(lines),
        feed,
        lake or Lake(spark),
        feed.table,
        HOURLY_BUCKET_COLUMNS,
    )
    return result.batch.rows.select(
        *HOURLY_BUCKET_COLUMNS,
        "file_name",
        "line_no",
        *(field.column for field in feed.fields),
    )


def ingest_daily_web_logs(
    spark: SparkSession,
    tables: Tables,
    site_id: str | None = None,
    biz_dt: date | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Load each day's folders into ``<table>_daily`` as one run, and return metrics per site and date."""
    feed = read_feed(spark, tables, WEB_FEED)
    lines = Selection(site_id=site_id).apply(read_table(spark, tables, "web_log_lines"))
    if biz_dt is not None:
        lines = lines.where(F.col("folder").startswith(str(biz_dt)))
    result = load_buckets(
        filter_lines_with_valid_date(lines),
        feed,
        lake or Lake(spark),
        f"{feed.table}_daily",
        SITE_DATE,
    )
    file_metrics = result.batch.rows.groupBy(*SITE_DATE, "folder", "file_name").agg(
        *logs.traffic_metrics()
    )
    return file_metrics.groupBy(*SITE_DATE).agg(
        F.countDistinct("folder").alias("folders"),
        F.count(F.lit(1)).alias("files"),
        *logs.traffic_rollup_metrics(),
    )


def reload_web_log_hours(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    cutoff: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Load lines that arrived before ``cutoff``, then fully reload only the hours with late-arriving data.

    Returns one row per hour of the final table, with the load that wrote it (1 or 2), the number of rows
    replaced from the initial load, and its traffic metrics.
    """
    lake = lake or Lake(spark)
    feed = read_feed(spark, tables, WEB_FEED)
    lines = filter_lines_with_valid_hour(read_table(spark, tables, "web_log_lines"))
    is_on_time = F.col("arrived_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    initial_load = load_buckets(
        lines.where(is_on_time), feed, lake, feed.table, HOURLY_BUCKET_COLUMNS
    )
    late_hours = materialize(
        lines.where(~is_on_time).select(*HOURLY_BUCKET_COLUMNS).distinct()
    )
    load_buckets(
        join_lookup(lines, late_hours, HOURLY_BUCKET_COLUMNS, "left_semi"),
        feed,
        lake,
        feed.table,
        HOURLY_BUCKET_COLUMNS,
    )

    hourly_metrics = (
        lake.table(feed.table)
        .read()
        .groupBy(*HOURLY_BUCKET_COLUMNS, "proc_instance_id")
        .agg(*logs.traffic_metrics())
    )
    initial_runs = initial_load.runs.selectExpr(
        *HOURLY_BUCKET_COLUMNS, "proc_instance_id AS first_run", "loaded_rows"
    )
    return hourly_metrics.join(
        initial_runs, [*HOURLY_BUCKET_COLUMNS], "left"
    ).selectExpr(
        *HOURLY_BUCKET_COLUMNS,
        "if(proc_instance_id = first_run, 1, 2) AS load_no",
        "if(proc_instance_id != first_run, loaded_rows, 0) AS replaced_rows",
        *hourly_metrics.columns[4:],
    )


def filter_lines_with_valid_date(lines: DataFrame) -> DataFrame:
    """Keep lines whose folder name starts with a valid date, and add that date as ``biz_dt``."""
    return lines.withColumn("biz_dt", logs.folder_date(F.col("folder"))).where(
        "biz_dt IS NOT NULL"
    )


def filter_lines_with_valid_hour(lines: DataFrame) -> DataFrame:
    """Keep lines whose folder name is a valid date and hour, and add those as ``biz_dt`` and ``hour_run``."""
    return (
        filter_lines_with_valid_date(lines)
        .withColumn("hour_run", logs.folder_hour(F.col("folder")))
        .where("hour_run IS NOT NULL")
    )


def parse_lines(
    lines: DataFrame, feed: Feed, partition_columns: Sequence[str]
) -> DataFrame:
    """Parse each line into the feed's fields, keeping the partition and lineage columns."""
    fields = logs.extract_last_groups(lines.sparkSession, F.col("line"), feed)
    return lines.select(
        *partition_columns, "folder", "file_name", "line_no", "arrived_at", *fields
    )


def load_buckets(
    lines: DataFrame,
    feed: Feed,
    lake: Lake,
    table_name: str,
    partition_columns: Sequence[str],
) -> LoadedBuckets:
    """Parse ``lines`` and publish each partition they cover as a new, logged run."""
    with RunLog(lake).attempt(FILE_LOAD_STAGES) as attempt:
        run_columns = {
            "proc_instance_id": attempt.run_id(*partition_columns),
            "proc_ts": attempt.started_at,
        }
        attempt.enter(STANDARDIZE)
        parsed_df = parse_lines(
            lines.hint("rebalance", *partition_columns), feed, partition_columns
        )
        batch = lake.table(table_name).write(
            parsed_df.withColumns(run_columns), partition_columns, clustered=True
        )

        attempt.enter(RECONCILE)
        counts = batch.rows.groupBy(*partition_columns).agg(
            *named(rows_input="count(1)", loaded_rows="count(1)")
        )
        source_columns = {
            "feed_id": F.lit(feed.feed_id),
            "src_sys_cd": F.lit(feed.source_system),
        }
        logged_runs = attempt.record(counts.withColumns(run_columns | source_columns))
        lake.publish(batch.replacing(logged_runs))
        return LoadedBuckets(
            batch, attempt.record(logged_runs.withColumn("outcome", F.lit("ok")))
        )
