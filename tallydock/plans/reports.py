"""Operational reports built from the run log and the stage log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import FILE_LOAD, WAREHOUSE_LOAD, explode_site_ids
from tallydock.columns import FEED_SITE_DATE, RUN_ID
from tallydock.functions.dates import format_seconds
from tallydock.lake.runs import FINAL_STAGES, STAGE_NAMES
from tallydock.operators.running import with_position
from tallydock.plans.calendars import CALENDAR_KEY, is_holiday
from tallydock.sources.tables import Tables, read_table


def report_daily_status(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count succeeded, in-progress and failed file loads per business date, including reruns."""
    statuses = {"succeeded": "S", "in_progress": "I", "failed": "F"}
    return (
        _file_runs(spark, tables)
        .groupBy("biz_dt")
        .agg(
            F.count_if(F.col("status").isin(*statuses.values())).alias("total_runs"),
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in statuses.items()
            ],
        )
    )


def report_failures(spark: SparkSession, tables: Tables) -> DataFrame:
    """List failed file loads with their timestamps and failure reasons, numbered by date and file name."""
    failures = (
        _file_runs(spark, tables)
        .where("status = 'F'")
        .select(
            RUN_ID,
            "biz_dt",
            "site_id",
            "feed_id",
            "feed.file_nm",
            _report_time("started_at").alias("start_time"),
            _report_time("ended_at").alias("end_time"),
            F.col("error_txt").alias("failure_reason"),
        )
    )
    return with_position(
        failures, ["biz_dt", F.asc_nulls_last("file_nm"), RUN_ID]
    ).select("position", *failures.columns)


def report_load_completion(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each file load's target table, completion time and final row counts (zero for failed loads)."""
    final_stages = _highest_stage(
        read_table(spark, tables, "stage_log").where(
            F.col("stage_id").isin(*FINAL_STAGES)
        )
    )
    is_failed = F.col("status") == "F"
    return (
        _file_runs(spark, tables)
        .join(final_stages, RUN_ID, "left")
        .select(
            RUN_ID,
            "site_id",
            "src_sys_cd",
            "feed.file_nm",
            "feed.tbl_nm",
            "biz_dt",
            "status",
            _report_time("started_at").alias("arrival_time"),
            F.when(is_failed, "-")
            .otherwise(_report_time("stage_ended_at"))
            .alias("load_time"),
            *[
                F.when(is_failed, 0).otherwise(F.col(name)).alias(name)
                for name in ("rows_input", "rows_inserted")
            ],
        )
    )


def report_file_reception(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the start time of each file feed's latest run and the row counts of its highest stage."""
    return _latest_per_feed(
        _file_runs(spark, tables), read_table(spark, tables, "stage_log")
    ).select(
        RUN_ID,
        *FEED_SITE_DATE,
        "src_sys_cd",
        "feed.freq_cd",
        "feed.file_type",
        "file_nm",
        F.col("started_at").alias("arrived_at"),
        "rows_input",
        "rows_inserted",
    )


def report_current_stage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the current stage and status of the latest run of each file or warehouse load."""
    runs = _read_feed_runs(
        spark, tables, F.col("proc_type").isin(FILE_LOAD, WAREHOUSE_LOAD)
    )
    stage_names = F.create_map(
        *[F.lit(item) for entry in STAGE_NAMES.items() for item in entry]
    )
    return _latest_per_feed(runs, read_table(spark, tables, "stage_log")).select(
        RUN_ID,
        *FEED_SITE_DATE,
        "feed.tbl_nm",
        "started_at",
        "status",
        "stage_id",
        stage_names[F.col("stage_id")].alias("stage_name"),
        "rows_input",
        "rows_inserted",
    )


def report_missing_loads(spark: SparkSession, tables: Tables) -> DataFrame:
    """List loads that are due on the current business date but have not succeeded."""
    calendar = read_table(spark, tables, "business_calendar")
    working_days = calendar.where(
        (F.col("proc_flg") == "Y") & ~is_holiday("curr_biz_dt")
    )
    active_feeds = read_table(spark, tables, "feeds").where("feed_state = 'active'")
    expected_loads = (
        active_feeds.select("feed_id", "src_sys_cd", "freq_cd", explode_site_ids())
        .join(working_days.where("curr_biz_dt IS NOT NULL"), [*CALENDAR_KEY])
        .selectExpr("feed_id", "site_id", "curr_biz_dt AS due_dt")
    )
    daily_status = (
        read_table(spark, tables, "run_log")
        .groupBy(*FEED_SITE_DATE)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.bool_or(F.col("status") == "S").alias("succeeded"),
            F.bool_or(F.col("status") == "I").alias("running"),
        )
    )
    summary = (
        expected_loads.join(daily_status, ["feed_id", "site_id"], "left")
        .groupBy(*expected_loads.columns)
        .agg(
            F.expr(
                "max(if(biz_dt = due_dt, struct(runs, succeeded, running), NULL)) AS due"
            ),
            F.expr(
                "max(if(biz_dt < due_dt AND succeeded, biz_dt, NULL)) AS last_good_dt"
            ),
        )
    )
    return summary.where("due.succeeded IS NOT TRUE").selectExpr(
        *expected_loads.columns,
        "CASE WHEN due IS NULL THEN 'not_started' WHEN due.running THEN 'in_progress' ELSE 'failed' END AS state",
        "coalesce(due.runs, 0) AS attempts",
        "last_good_dt",
    )


def stage_duration_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the approximate median and 95th percentile duration per feed and stage, in whole seconds."""
    successful_stages = read_table(spark, tables, "stage_log").where(
        "status = 'S' AND ended_at >= started_at"
    )
    durations = successful_stages.selectExpr(
        RUN_ID, "stage_id", "(ended_at - started_at) div INTERVAL 1 SECOND AS secs"
    )
    stats = (
        durations.join(
            read_table(spark, tables, "run_log").select(RUN_ID, "feed_id"), RUN_ID
        )
        .groupBy("feed_id", "stage_id")
        .agg(
            F.count(F.lit(1)).alias("stage_count"),
            F.max("secs").alias("max_secs"),
            F.percentile_approx("secs", [0.5, 0.95], 1000).alias("quantiles"),
        )
    )
    return stats.selectExpr(
        "* EXCEPT (quantiles)", "quantiles[0] AS p50_secs", "quantiles[1] AS p95_secs"
    )


def _read_feed_runs(
    spark: SparkSession, tables: Tables, feed_filter: Column
) -> DataFrame:
    """Read the runs of feeds matching ``feed_filter``, with feed metadata in the ``feed`` struct column."""
    feeds = read_table(spark, tables, "feeds").where(feed_filter)
    feed_metadata = F.struct("file_nm", "tbl_nm", "freq_cd", "file_type").alias("feed")
    return read_table(spark, tables, "run_log").join(
        feeds.select("feed_id", feed_metadata), "feed_id"
    )


def _file_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    return _read_feed_runs(spark, tables, F.col("layout").isNotNull())


def _highest_stage(stages: DataFrame) -> DataFrame:
    return stages.groupBy(RUN_ID).agg(
        F.max("stage_id").alias("stage_id"),
        F.max_by("ended_at", "stage_id").alias("stage_ended_at"),
        *[
            F.max_by(name, "stage_id").alias(name)
            for name in ("rows_input", "rows_inserted")
        ],
    )


def _latest_per_feed(runs: DataFrame, stages: DataFrame) -> DataFrame:
    """Return each feed's latest run that has stages, joined to its highest stage. Ties on start time are kept.

    Runs are heavily skewed by feed, so the latest start times (one row per catalogued feed) are broadcast
    to avoid shuffling the runs by feed.
    """
    latest_starts = (
        runs.join(stages, RUN_ID, "left_semi")
        .groupBy("feed_id")
        .agg(F.max("started_at").alias("latest"))
    )
    latest_runs = runs.join(F.broadcast(latest_starts), "feed_id").where(
        "started_at <=> latest"
    )
    return latest_runs.join(_highest_stage(stages), RUN_ID)


def _report_time(column_name: str) -> Column:
    return F.lower(format_seconds(F.col(column_name), "dd-MMM-yyyy"))
