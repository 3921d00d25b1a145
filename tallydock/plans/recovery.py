"""Outage recovery jobs: run history, restart planning and downstream impact analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import FILE_LOAD, is_registered
from tallydock.columns import FEED_SITE_DATE, RUN_ID
from tallydock.lake.runs import FILE_LOAD_STAGES, FINAL_STAGES
from tallydock.operators.running import with_range_blocks, with_preceding_aggregates
from tallydock.runtime.scratch import materialize
from tallydock.sources.tables import Tables, read_table

# Runs that match on these columns (using null-safe equality) are attempts at the same load.
LOAD_KEY = ("feed_id", "src_sys_cd", "site_id", "biz_dt", "hour_run")


def previous_run(spark: SparkSession, tables: Tables) -> DataFrame:
    """Number the attempts at each load and link each to the previous, last successful and last finalized run."""
    finalized = (
        _successful_stages(spark, tables, FINAL_STAGES)
        .select(RUN_ID, F.lit(True).alias("finalized"))
        .distinct()
    )
    logged_runs = read_table(spark, tables, "run_log").select(
        RUN_ID, *LOAD_KEY, "started_at", "status"
    )
    runs = logged_runs.join(finalized, RUN_ID, "left")
    order_by = ["started_at", RUN_ID]
    runs_with_history = with_preceding_aggregates(
        with_range_blocks(runs, [*LOAD_KEY, *order_by]),
        LOAD_KEY,
        order_by,
        sums={"earlier": F.lit(1)},
        maxima={
            "previous": _run_sort_key(),
            "success": F.when(F.col("status") == "S", _run_sort_key()),
            "final": F.when(F.col("finalized"), _run_sort_key()),
        },
    )
    return runs_with_history.selectExpr(
        RUN_ID,
        "int(earlier + 1) AS attempt",
        f"previous.{RUN_ID} AS prev_run_id",
        "previous.status AS prev_status",
        f"success.{RUN_ID} AS prev_success_id",
        f"final.{RUN_ID} AS prev_finalized_id",
    )


def plan_run_restart(spark: SparkSession, tables: Tables) -> DataFrame:
    """Use each file load's latest run to determine whether a new run is blocked, resumes or reruns all stages."""
    file_feeds = read_table(spark, tables, "feeds").where(
        F.col("proc_type") == FILE_LOAD
    )
    runs = read_table(spark, tables, "run_log").join(file_feeds, "feed_id", "left_semi")
    latest_runs = (
        runs.groupBy(*LOAD_KEY)
        .agg(F.max(_run_sort_key()).alias("last"))
        .select(*LOAD_KEY, "last.*")
    )
    completed_stages = (
        _successful_stages(spark, tables, FILE_LOAD_STAGES)
        .groupBy(RUN_ID)
        .agg(F.collect_set("stage_id").alias("finished"))
    )
    all_stages_sql = f"array{FILE_LOAD_STAGES}"
    return latest_runs.join(completed_stages, RUN_ID, "left").selectExpr(
        f"{RUN_ID} AS last_run_id",
        *LOAD_KEY,
        "CASE status WHEN 'I' THEN 'blocked' WHEN 'S' THEN 'rerun' ELSE 'resume' END AS action",
        f"""CASE status WHEN 'I' THEN array() WHEN 'S' THEN {all_stages_sql}
            ELSE array_except({all_stages_sql}, coalesce(finished, array())) END AS stages_to_run""",
    )


def failed_load_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the feeds downstream of each load whose latest run failed, with their distance in ``hops``."""
    runs = read_table(spark, tables, "run_log").where("site_id IS NOT NULL")
    latest_runs = runs.groupBy(*FEED_SITE_DATE).agg(
        F.max(_run_sort_key()).alias("last")
    )
    downstream = dependents(read_table(spark, tables, "feeds").where(is_registered()))
    return (
        latest_runs.where("last.status = 'F'").drop("last").join(downstream, "feed_id")
    )


def dependents(feeds: DataFrame) -> DataFrame:
    """Return the other feeds that read each ``feed_id``'s table, directly or transitively, with the minimum ``hops``.

    Once all paths of up to n hops are known, any longer shortest path starts with a path of exactly n hops. Each
    iteration therefore doubles the search depth, and the search terminates even if the dependencies have cycles.
    """
    writers = feeds.select("feed_id", F.lower("tbl_nm").alias("table"))
    readers = feeds.selectExpr(
        "feed_id AS affected_feed_id",
        "explode(transform(source_tbls, t -> lower(t))) AS table",
    )
    paths = writers.join(readers, "table").selectExpr(
        "feed_id", "affected_feed_id", "1 AS hops"
    )
    depth = 1
    while True:
        by_feed_pair = paths.where("feed_id != affected_feed_id").groupBy(
            "feed_id", "affected_feed_id"
        )
        shortest_paths = materialize(
            by_feed_pair.agg(F.min("hops").alias("hops")), longest="max(hops)"
        )
        if shortest_paths.figures["longest"] != depth:
            return shortest_paths.broadcast_if_small()
        prefixes = shortest_paths.frame.where(F.col("hops") == depth).selectExpr(
            "feed_id", "affected_feed_id AS via"
        )
        suffixes = shortest_paths.frame.selectExpr(
            "feed_id AS via", "affected_feed_id", f"hops + {depth} AS hops"
        )
        paths = shortest_paths.frame.unionByName(
            prefixes.join(suffixes, "via").drop("via")
        )
        depth = 2 * depth


def _successful_stages(
    spark: SparkSession, tables: Tables, stage_ids: tuple[int, ...]
) -> DataFrame:
    return read_table(spark, tables, "stage_log").where(
        f"stage_id IN {stage_ids} AND status = 'S'"
    )


def _run_sort_key() -> Column:
    """Return a struct that orders runs by start time (nulls first), then by run ID."""
    return F.struct("started_at", RUN_ID, "status")
