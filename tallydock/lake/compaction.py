"""Compact the runs of a history table, and delete a run's compacted rows when its delivery is reloaded.

Every compacted row records its original run id in ``LOADED_BY``. This lineage column is published with the row and
survives later compactions, so the rows of a logged run can always be traced.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallydock.columns import LOADED_BY, RUN_ID, SITE_DATE, SITE_DATE_RUN
from tallydock.lake.store import Batch, Lake, Table, WriteMismatch
from tallydock.operators.history import is_latest_run, run_totals
from tallydock.operators.joins import join_lookup
from tallydock.operators.running import line_block
from tallydock.runtime.scratch import BoundedFrame, materialize

_COMPACTED_RUNS = "absorbed_runs"
_COMPACTION_MARKER = ".c"


def compact_runs(
    lake: Lake,
    table: Table,
    target: Table | None = None,
    drop_sources: bool = True,
    only: DataFrame | None = None,
    verify: bool = False,
) -> BoundedFrame:
    """Compact each site and date that has rows from multiple runs into a single run, preserving every row.

    The new run id sorts immediately after the last one it replaces. Publishing it and dropping the source runs is
    atomic, so a failure at any point leaves the table consistent. Source runs can be kept only when writing to a
    separate ``target`` table. ``only`` restricts compaction to the given sites and dates. Returns the compacted sites
    and dates with their ``runs_before`` count.

    With ``verify``, the compacted files are read back before publishing. If any run's row count or checksum over all
    values differs from the source, :class:`WriteMismatch` is raised and the table is left unchanged.
    """
    partitions = table.partitions().frame
    # Only the runs in this snapshot are copied and dropped, so concurrently published loads are unaffected.
    source_runs = _find_runs_to_compact(
        partitions if only is None else partitions.join(only, [*SITE_DATE], "left_semi")
    )
    if source_runs.rows:
        non_empty_runs = table.read(source_runs).select(*SITE_DATE_RUN).distinct()
        source_runs = _find_runs_to_compact(
            source_runs.frame.join(non_empty_runs, [*SITE_DATE_RUN], "left_semi")
        )
    site_dates = source_runs.where(f"{RUN_ID} = last_run")
    if source_runs.rows:
        new_run_id = F.concat("last_run", F.lit(_COMPACTION_MARKER))
        rows = join_lookup(
            read_with_original_run_ids(table, source_runs),
            site_dates.select(*SITE_DATE, "last_run"),
            SITE_DATE,
        )
        compacted_df = rows.withColumns(
            {LOADED_BY: F.col(RUN_ID), RUN_ID: new_run_id}
        ).select(*table.latest().schema.names, LOADED_BY)
        batch = (target or table).write_runs(
            compacted_df, SITE_DATE_RUN, run_folders=True
        )
        if verify:
            _verify_compaction(read_with_original_run_ids(table, source_runs), batch)
        lake.journal(_COMPACTED_RUNS).append(
            source_runs.frame.select(F.lit(batch.name).alias("tbl_nm"), *SITE_DATE_RUN)
        )
        drops = (
            [table.dropping(source_runs.frame)]
            if drop_sources or target is None
            else []
        )
        lake.publish(
            batch.replacing(site_dates.frame.withColumn(RUN_ID, new_run_id)), *drops
        )
    return site_dates.select(*SITE_DATE, "runs_before")


def is_compacted() -> Column:
    """Return a predicate that matches runs produced by compaction."""
    return F.col(RUN_ID).endswith(_COMPACTION_MARKER)


def read_with_original_run_ids(
    table: Table, partitions: BoundedFrame | None = None
) -> DataFrame:
    """Read a table, restoring each row's pre-compaction run id."""
    return (
        table.read(partitions, [LOADED_BY])
        .withColumn(RUN_ID, F.coalesce(LOADED_BY, RUN_ID))
        .drop(LOADED_BY)
    )


def run_lineage(table: Table, partitions: BoundedFrame | None = None) -> DataFrame:
    """Return one row per non-empty original run, with its current run id (``stored_as``) and ``row_count``.

    ``visible`` flags the runs shown by latest-run views. Only the lineage column is read from the data files.
    """
    lineage_df = table.read(partitions, [LOADED_BY]).withColumnRenamed(
        RUN_ID, "stored_as"
    )
    by_run = lineage_df.groupBy(
        *SITE_DATE, F.coalesce(LOADED_BY, "stored_as").alias(RUN_ID), "stored_as"
    )
    return by_run.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "visible", is_latest_run()
    )


def stage_compacted_row_deletes(
    lake: Lake, runs: DataFrame, files: DataFrame
) -> list[DataFrame]:
    """Stage changes that delete the rows loaded from ``files`` from compacted runs containing any of ``runs``."""
    journal = lake.journal(_COMPACTED_RUNS)
    if not journal.exists():
        return []
    journal_entries = (
        journal.stored().drop("batch_id").join(runs, [*SITE_DATE_RUN], "left_semi")
    )
    affected_runs = materialize(
        journal_entries, tables="array_join(collect_set(tbl_nm), ' ')"
    )
    changes = []
    for table in map(lake.table, affected_runs.figures["tables"].split()):
        table_runs = affected_runs.frame.where(F.col("tbl_nm") == table.name)
        compacted_partitions = table.partitions().frame.where(is_compacted())
        partitions_to_rewrite = materialize(
            compacted_partitions.join(table_runs, [*SITE_DATE], "left_semi")
        )
        rows = table.read(partitions_to_rewrite, [LOADED_BY])
        retained_df = join_lookup(
            rows, materialize(files), ["file_id"], "left_anti", line_block()
        )
        changes.append(
            table.write_runs(
                retained_df.select(*rows.columns), SITE_DATE_RUN
            ).replacing(partitions_to_rewrite.frame)
        )
    return changes


def _verify_compaction(source_df: DataFrame, batch: Batch) -> None:
    batch_with_lineage = replace(
        batch, schema=StructType([*batch.schema, StructField(LOADED_BY, StringType())])
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        f"`{name}`{suffix}"
        for name in batch.schema.names
        for suffix in ("", " IS NULL")
    ]
    checksum = F.expr(
        f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(19,0))) AS checksum"
    )
    expected_df, actual_df = (
        run_totals(rows, checksum).select(
            *SITE_DATE_RUN, F.struct("row_count", "checksum").alias(side)
        )
        for side, rows in (
            ("meant", source_df),
            ("written", batch_with_lineage.rows.withColumn(RUN_ID, F.col(LOADED_BY))),
        )
    )
    if (
        mismatch := expected_df.join(actual_df, [*SITE_DATE_RUN], "full")
        .where("NOT meant <=> written")
        .first()
    ):
        raise WriteMismatch(
            f"run {mismatch[RUN_ID]} of {batch.name} has {mismatch.meant}, but its merged copy {mismatch.written}"
        )


def _find_runs_to_compact(runs: DataFrame) -> BoundedFrame:
    site_date_window = Window.partitionBy(*SITE_DATE)
    run_stats = {
        "runs_before": F.count(RUN_ID).over(site_date_window),
        "last_run": F.max(RUN_ID).over(site_date_window),
    }
    return materialize(runs.withColumns(run_stats).where("runs_before > 1"), "biz_dt")
