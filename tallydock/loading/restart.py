"""Restart logic: use the run log to determine which deliveries still need processing."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.catalog import feed_matches, feed_setting
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY, RUN_ID
from tallydock.lake.runs import STANDARDIZE, STOPPED, RunLog, drop_superseded_runs
from tallydock.loading.options import LoadOptions
from tallydock.operators.reconcile import OK
from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.landing import Landing
from tallydock.sources.reader import Reader


class RunInProgress(RuntimeError):
    """Raised when another job is loading the same delivery, or was killed while loading it."""


@dataclass(frozen=True)
class PendingWork:
    """The remaining work for a load. Each attribute is ``None`` when there is nothing in that category.

    Attributes:
        fresh: Deliveries that must go through all stages.
        resumed: Logged runs whose records are already staged.
        history: Relevant logged runs for the same feeds, sites and dates.
        superseded: Runs in ``history`` whose rows this load replaces.
        files: The ``file_id`` of each file that is being loaded or whose run is superseded.
    """

    fresh: Landing | None
    resumed: DataFrame | None = None
    history: DataFrame | None = None
    superseded: DataFrame | None = None
    files: DataFrame | None = None


def remaining_work(
    landing: Landing, reader: Reader, run_log: RunLog, options: LoadOptions
) -> PendingWork:
    """Determine whether to skip, resume or start each delivery."""
    if not run_log.exists():
        return PendingWork(landing)
    partitions = landing.loads.select(*FEED_SITE_DATE).distinct()
    history = materialize(
        run_log.runs().join(partitions, [*FEED_SITE_DATE], "left_semi")
    ).frame
    actions = _deliveries_with_run_state(landing, history).withColumn(
        "action", _restart_action(landing, reader, options)
    )
    effective_history = history
    if segmented_feeds := [
        feed for feed in landing.feeds if feed.segmented and feed.replaces
    ]:
        effective_history = drop_superseded_runs(history)
        actions = _with_fallbacks(
            actions, effective_history.where(feed_matches(segmented_feeds))
        )
    restart_plan = materialize(
        actions,
        running=f"max(if(status = 'I', {RUN_ID}, NULL))",
        resumed="count_if(action = 'resume')",
        fresh="count_if(action = 'start')",
        first_fresh="min(if(action = 'start', delivered_id, NULL))",
        last_fresh="max(if(action = 'start', delivered_id, NULL))",
    )
    metrics = restart_plan.figures
    if metrics["running"] and not options.take_over:
        raise RunInProgress(f"run {metrics['running']} is still in progress")

    fresh_file_ids = restart_plan.frame.where("action = 'start'").selectExpr(
        "delivered_id AS file_id"
    )
    selected_files = BoundedFrame(
        fresh_file_ids,
        metrics["fresh"],
        ranges={"file_id": (metrics["first_fresh"], metrics["last_fresh"])},
    )
    fresh = replace(landing, chosen=selected_files) if metrics["fresh"] else None
    resumed = (
        restart_plan.frame.where("action = 'resume' AND delivered_id = load_id")
        if metrics["resumed"]
        else None
    )
    if fresh is None and resumed is None:
        return PendingWork(None, None, history)
    pending_files = restart_plan.frame.where("action != 'skip'")
    superseded = materialize(_superseded_runs(effective_history, pending_files))
    affected_files = pending_files.selectExpr("delivered_id AS file_id").union(
        superseded.frame.select("file_id")
    )
    return PendingWork(
        fresh,
        resumed,
        effective_history,
        superseded.frame if superseded.rows else None,
        affected_files,
    )


def staging_metadata(landing: Landing, reader: Reader) -> dict[str, Column]:
    """Return run log columns for the reader mode and feed definition version used to stage a run's records."""
    return {
        "reader": F.lit(reader.mode),
        "definition": feed_setting(landing.feeds, lambda feed: feed.version, "string"),
    }


def _deliveries_with_run_state(landing: Landing, history: DataFrame) -> DataFrame:
    """Join each delivered file to the logged state of its run."""
    files = landing.deliveries.frame.selectExpr(
        *LOAD_KEY,
        "load_id",
        "file_id AS delivered_id",
        "folder = 'archive' AS stands_in",
    )
    with_segment_counts = files.withColumn(
        "delivered_segments", F.count(F.lit(1)).over(Window.partitionBy(*LOAD_KEY))
    )
    partitions_with_data = (
        history.where("folder = 'data'")
        .selectExpr(*FEED_SITE_DATE, "true AS had_data")
        .distinct()
    )
    return with_segment_counts.join(history, [*LOAD_KEY], "left").join(
        partitions_with_data, [*FEED_SITE_DATE], "left"
    )


def _restart_action(landing: Landing, reader: Reader, options: LoadOptions) -> Column:
    """Choose skip, resume or start. By default an outcome is final, unless it depended on a file that may have since arrived.

    Staged records are reused only if the reader mode and feed definition are unchanged.
    """
    outcome = F.col("outcome")
    current_metadata = staging_metadata(landing, reader)
    needs_control_file = feed_matches(landing.feeds, lambda feed: feed.control == "C")
    is_awaiting_file = (outcome == "absent") | needs_control_file & (
        outcome == "control"
    )
    should_retry = (
        is_awaiting_file
        | F.array_contains(landing.waivers(), outcome)
        | F.lit(options.retry)
    )
    same_reader, same_definition = (
        F.col(name) == value for name, value in current_metadata.items()
    )
    return (
        F.when(F.expr("stands_in AND had_data"), "skip")
        .when(F.lit(options.force) | F.lit(options.retry) & ~same_reader, "start")
        .when(F.expr("segments != delivered_segments"), "start")
        .when((outcome == OK) | (outcome != STOPPED) & ~should_retry, "skip")
        .when(
            (F.col("last_stage") >= STANDARDIZE) & same_reader & same_definition,
            "resume",
        )
        .otherwise("start")
    )


def _with_fallbacks(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Restart overwritten deliveries as fallbacks, since a late segment may invalidate the active run for a site and date."""
    superseded_active_runs = _superseded_runs(
        history, actions.where("action != 'skip'")
    ).where("held")
    flagged_actions = actions.join(
        superseded_active_runs.select(*FEED_SITE_DATE, "held").distinct(),
        [*FEED_SITE_DATE],
        "left",
    )
    restart_condition = f"held AND action = 'skip' AND last_stage >= {STANDARDIZE}"
    return flagged_actions.withColumn(
        "action", F.expr(f"if({restart_condition}, 'start', action)")
    ).drop("held")


def _superseded_runs(history: DataFrame, pending_files: DataFrame) -> DataFrame:
    """Return restarted runs, runs whose delivery has gained segments, and archive runs whose data file has arrived.

    ``held`` flags the active run for a site and date: the latest one that passed preparation.
    """
    latest_run_id = F.max(
        F.when(F.col("last_stage") >= STANDARDIZE, F.col(RUN_ID))
    ).over(Window.partitionBy(*FEED_SITE_DATE))
    runs = history.select(
        *LOAD_KEY,
        "file_id",
        "folder",
        F.col(RUN_ID).eqNullSafe(latest_run_id).alias("held"),
    )
    pending_runs = pending_files.selectExpr(
        "feed_id", "delivered_id AS file_id", f"{RUN_ID} AS new_run", "action"
    )
    data_files = pending_files.where("NOT stands_in")
    reloaded_runs = runs.join(pending_runs, ["feed_id", "file_id"]).where(
        f"action = 'start' OR {RUN_ID} != new_run"
    )
    superseded_archive_runs = runs.where("folder = 'archive'").join(
        data_files, [*FEED_SITE_DATE], "left_semi"
    )
    return reloaded_runs.select(*runs.columns).unionByName(superseded_archive_runs)
