"""Read and delete individual runs of a history table, whether or not they have been compacted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.columns import LOADED_BY, RUN_ID, SITE_DATE, SITE_DATE_RUN
from tallydock.lake.compaction import (
    read_with_original_run_ids,
    is_compacted,
    run_lineage,
)
from tallydock.lake.store import Lake, Table
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import BoundedFrame, materialize


def read_latest_runs(table: Table, partitions: BoundedFrame | None = None) -> DataFrame:
    """Read the latest non-empty run for each site and date, with its original run id.

    Dates with a single uncompacted run are resolved from partition metadata without opening any files. Other dates
    need a scan of just the lineage column, since a published run may be empty and a compacted run contains several.
    """
    needs_scan = is_compacted() | (
        F.count(RUN_ID).over(Window.partitionBy(*SITE_DATE)) > 1
    )
    partitions_df = (partitions or table.partitions()).frame.withColumn(
        "is_open", needs_scan
    )
    candidates = materialize(partitions_df, *SITE_DATE, open_runs="count_if(is_open)")
    if not candidates.figures["open_runs"]:
        return table.read(candidates)

    latest_keys = _select_partition_keys(
        run_lineage(table, candidates.where("is_open")).where("visible")
    )
    joined_df = candidates.frame.join(latest_keys, [*SITE_DATE_RUN], "left")
    selected = materialize(
        joined_df.where(f"NOT is_open OR {LOADED_BY} IS NOT NULL"), *SITE_DATE
    )
    rows = read_with_original_run_ids(table, selected)
    runs = selected.select(*SITE_DATE, F.coalesce(LOADED_BY, RUN_ID).alias(RUN_ID))
    return join_lookup(rows, runs, SITE_DATE_RUN, "left_semi").select(*rows.columns)


def delete_runs(lake: Lake, table: Table, runs: DataFrame) -> BoundedFrame:
    """Atomically delete the rows loaded by ``runs`` from a history table.

    Uncompacted runs are dropped without rewriting data. A compacted run is rewritten only if it contains matching rows,
    and is dropped if no rows remain. Duplicate and unknown runs are ignored, so the operation is idempotent. Returns
    the ``row_count`` and ``stored_as`` run id of each deleted run that had rows.
    """
    runs_to_delete = materialize(runs.select(*SITE_DATE_RUN).distinct())
    partitions = table.partitions().frame.join(
        runs_to_delete.broadcast_if_small(), [*SITE_DATE], "left_semi"
    )
    uncompacted_df = partitions.where(~is_compacted()).join(
        runs_to_delete.broadcast_if_small(), [*SITE_DATE_RUN], "left_semi"
    )
    candidates = materialize(
        uncompacted_df.unionByName(partitions.where(is_compacted())), *SITE_DATE
    )
    lineage_df = run_lineage(table, candidates).drop("visible")
    matched_runs = materialize(
        lineage_df.join(
            runs_to_delete.broadcast_if_small(), [*SITE_DATE_RUN], "left_semi"
        )
    )
    if not candidates.rows:
        return matched_runs

    compacted_df = candidates.frame.where(is_compacted()).join(
        _select_partition_keys(matched_runs.frame), [*SITE_DATE_RUN], "left_semi"
    )
    partitions_to_rewrite = materialize(compacted_df, *SITE_DATE)
    changes = [table.dropping(candidates.frame.where(~is_compacted()))]
    if partitions_to_rewrite.rows:
        rows = table.read(partitions_to_rewrite, [LOADED_BY])
        delete_keys = matched_runs.narrow(_select_partition_keys)
        retained_df = join_lookup(
            rows, delete_keys, delete_keys.frame.columns, "left_anti"
        ).select(*rows.columns)
        changes += [
            table.dropping(partitions_to_rewrite.frame),
            table.write_runs(retained_df, SITE_DATE_RUN).replacing(),
        ]
    lake.publish(*changes)
    return matched_runs


def _select_partition_keys(lineage: DataFrame) -> DataFrame:
    return lineage.select(
        *SITE_DATE, F.col(RUN_ID).alias(LOADED_BY), F.col("stored_as").alias(RUN_ID)
    )
