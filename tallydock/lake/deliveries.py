"""Find a feed's effective delivery for each site and date, and read its rows even after compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches
from tallydock.columns import RUN_ID, SITE_DATE, SITE_DATE_RUN
from tallydock.functions.sql import named
from tallydock.lake.compaction import read_with_original_run_ids
from tallydock.lake.feed_tables import read_typed
from tallydock.lake.runs import (
    RECONCILE,
    STOPPED,
    RunLog,
    select_run_columns,
    drop_superseded_runs,
)
from tallydock.lake.store import Lake
from tallydock.operators.history import run_totals
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import BoundedFrame, materialize


class RunNotFound(LookupError):
    """Raised when a table does not contain the rows loaded by a successful run."""


def get_latest_deliveries(
    lake: Lake, feed: Feed, site_dates: DataFrame | None = None
) -> BoundedFrame:
    """Return one row per site and date with a completed load of this feed version, limited to ``site_dates`` if given.

    Each row has the ``proc_instance_id``, ``file_id`` and ``loaded_rows`` of the latest successful delivery, plus the
    number of successful non-empty runs (``runs_loaded``). If no delivery succeeded, or a failed load has replaced it,
    the ids are null and ``loaded_rows`` is 0.
    """
    run_log = RunLog(lake)
    runs = (
        run_log.runs().where(feed_matches([feed]))
        if run_log.exists()
        else select_run_columns(lake.spark.range(0))
    )
    if site_dates is not None:
        runs = runs.join(site_dates.select(*SITE_DATE), [*SITE_DATE], "left_semi")
    completed_runs = drop_superseded_runs(
        runs.where(
            (F.col("definition") == feed.version) & (F.col("outcome") != STOPPED)
        )
    )
    is_candidate = f"last_stage = {RECONCILE}" if feed.replaces else "outcome = 'ok'"
    delivery_expr = f"if(outcome = 'ok', struct({RUN_ID}, file_id, loaded_rows), NULL)"
    latest_df = completed_runs.groupBy(*SITE_DATE).agg(
        *named(last=f"max_by({delivery_expr}, if({is_candidate}, {RUN_ID}, NULL))"),
        *named(runs_loaded="count_if(outcome = 'ok' AND loaded_rows > 0)"),
    )
    output_exprs = (
        f"last.{RUN_ID}",
        "last.file_id",
        "coalesce(last.loaded_rows, 0) AS loaded_rows",
        "runs_loaded",
    )
    return materialize(latest_df.selectExpr(*SITE_DATE, *output_exprs), "biz_dt")


def read_delivered_rows(lake: Lake, feed: Feed, runs: BoundedFrame) -> DataFrame:
    """Read the typed rows of logged ``runs`` with their original run ids, scanning only their sites and dates.

    Raises :class:`RunNotFound` if a run's row count differs from its ``loaded_rows``, e.g. after its date was purged.
    """
    table = lake.table(feed.table)
    if table.exists():
        partitions = table.partitions().frame.join(
            runs.frame.select(*SITE_DATE), [*SITE_DATE], "left_semi"
        )
        stored_df = read_with_original_run_ids(
            table, materialize(partitions, *SITE_DATE)
        )
    else:
        stored_df = read_typed(lake, feed)
    rows = join_lookup(
        stored_df, runs.select(*SITE_DATE_RUN), SITE_DATE_RUN, "left_semi"
    ).select(*stored_df.columns)
    counts_df = runs.frame.join(run_totals(rows), [*SITE_DATE_RUN], "left").fillna(
        0, ["row_count"]
    )
    if mismatch := counts_df.where("row_count != loaded_rows").first():
        raise RunNotFound(
            f"{feed.table} has {mismatch.row_count} of the {mismatch.loaded_rows} rows of run {mismatch[RUN_ID]}"
        )
    return rows
