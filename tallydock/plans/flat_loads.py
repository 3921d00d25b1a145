"""Jobs that load fixed-width and delimited files into the lake."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.columns import FEED_SITE_DATE, ROW_LINEAGE_COLUMNS
from tallydock.lake import feed_tables
from tallydock.lake.runs import FILE_LOAD_STAGES, STANDARDIZE, RunLog
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.loader import LoadResult, load
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.sources.flat_files import (
    HISTORY_FREQUENCY,
    FlatFileReader,
    SkipMalformedReader,
    is_flat,
)
from tallydock.sources.landing import (
    SELECT_ALL,
    Landing,
    Selection,
    open_feed,
    open_landing,
)
from tallydock.sources.tables import Tables

_RECONCILIATION = (
    "outcome AS status",
    "declared_rows",
    "loaded_rows",
    "rejected_rows",
    "try_cast(if(loaded_total IS NULL, NULL, declared_total) AS decimal(38,4)) AS declared_total",
    "try_cast(loaded_total AS decimal(38,4)) AS loaded_total",
)


class StoppedOnRequest(RuntimeError):
    """Raised when a load is deliberately stopped before completion."""


def ingest_fixed_width_feeds(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load fixed-width files, and reconcile each against its trailer if it has one.

    Returns one row per file. ``status`` is ok or the first check that failed: control, site, shape, date,
    threshold, count or total. A file that fails one of the first four has no counts or totals.
    """
    landing = open_landing(
        spark,
        in_force(tables, lake),
        "layout = 'FXD' AND ctrl_info IN ('HT', 'N')",
        selection,
    )
    return _reconciliation_per_file(
        load(landing.file_by_file(), FlatFileReader(), lake, options)
    )


def ingest_delimited_feeds(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load and reconcile delimited files that have a header and trailer, with any delimiter or quoting."""
    landing = open_landing(
        spark,
        in_force(tables, lake),
        F.expr("layout = 'DEL'") & _is_unsegmented_header_trailer(),
        selection,
    )
    return _reconciliation_per_file(load(landing, FlatFileReader(), lake, options))


def ingest_control_file_feeds(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load files whose counts and totals come in a shared control file, and reconcile each against its entry."""
    landing = open_landing(
        spark, in_force(tables, lake), is_flat() & F.expr("ctrl_info = 'C'"), selection
    )
    return _reconciliation_per_file(
        load(landing.file_by_file(), FlatFileReader(), lake, options)
    )


def ingest_segmented_feeds(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge the segments ``_01``, ``_02``, ... of each delivery, sum their trailer totals, and load them together."""
    landing = open_landing(
        spark, in_force(tables, lake), is_flat() & F.col("segmented"), selection
    )
    runs = load(landing, FlatFileReader(), lake, options).runs
    return runs.selectExpr(
        *FEED_SITE_DATE, "file_nm AS delivery", "segments", *_RECONCILIATION
    )


def ingest_skip_malformed(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the well-formed lines of damaged files, dumping malformed lines instead of failing the file.

    After a regular load on the same lake, this reprocesses the selected files and supersedes that load's runs.
    """
    landing = open_landing(
        spark,
        in_force(tables, lake),
        is_flat() & _is_unsegmented_header_trailer(),
        selection,
    )
    runs = load(landing, SkipMalformedReader(), lake, replace(options, retry=True)).runs
    return runs.selectExpr(
        "file_id",
        "feed_id",
        "outcome AS status",
        "dumped_lines",
        "loaded_rows",
        "rejected_rows",
    )


def ingest_with_waivers(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the feeds that list ``waived_checks``. Failures of those checks are recorded but do not block the load."""
    feed_filter = is_flat() & F.expr("ctrl_info = 'HT' AND size(waived_checks) > 0")
    landing = open_landing(
        spark, in_force(tables, lake), feed_filter, selection
    ).file_by_file()
    runs = load(
        landing, FlatFileReader(), lake, replace(options, feed_waivers=True)
    ).runs
    published_rows_expr = "if(outcome = 'ok', loaded_rows, 0) AS published_rows"
    return runs.selectExpr(
        "file_id", "feed_id", "outcome AS status", "waived", published_rows_expr
    )


def load_replace_partitions(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Apply a feed's full loads and redeliveries (``dep_balance`` by default), and return the typed table.

    Each site and date partition is overwritten with the latest delivery that passed preparation. If that delivery
    is empty, or fails reconciliation and so cannot be trusted, the partition is left empty.
    """
    landing = open_feed(spark, in_force(tables, lake), "dep_balance", selection)
    return _typed_table(landing, load(landing, FlatFileReader(), lake, options))


def load_history_runs(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append each history file of a feed (``gl_archive`` by default) as a separate run, and return the typed table.

    Each run is written to its own folder, and its row count is verified against the written files before publishing.
    """
    landing = open_feed(spark, in_force(tables, lake), "gl_archive", selection)
    result = load(
        landing, FlatFileReader(), lake, replace(options, verify=True, run_folders=True)
    )
    return _typed_table(landing, result, "proc_instance_id", "proc_ts")


def restart_stopped_ingest(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run a recovery drill on a feed (``wire_payment`` by default): stop after staging, resume, then rerun.

    The resumed load skips completed stages, and the rerun has nothing left to publish. Returns
    the typed table, which matches the result of a single uninterrupted load.
    """
    landing = open_feed(spark, in_force(tables, lake), "wire_payment", selection)
    lake = lake or Lake(spark)
    with suppress(StoppedOnRequest):
        load(
            landing,
            FlatFileReader(),
            lake,
            replace(options, on_stage=stop_after_staging),
        )
    load(landing, FlatFileReader(), lake, options)
    return _typed_table(landing, load(landing, FlatFileReader(), lake, options))


def dump_malformed_history_files(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
) -> DataFrame:
    """Dump the raw body lines of every history extract that fails the shape check.

    Their runs are logged as failed. The other files are left to the regular loads.
    """
    lake = lake or Lake(spark)
    feed_filter = is_flat() & (F.col("freq_cd") == HISTORY_FREQUENCY)
    landing = open_landing(spark, in_force(tables, lake), feed_filter, selection)
    with RunLog(lake).attempt(FILE_LOAD_STAGES) as attempt:
        prepared = FlatFileReader().prepare(landing.file_by_file())
        malformed_loads = prepared.loads.where("outcome = 'shape'")
        dump = feed_tables.write_dump(lake, prepared.dumped)
        lake.publish(dump.replacing(malformed_loads))
        attempt.record(malformed_loads)
    return dump.rows.select("file_id", "line_no", *FEED_SITE_DATE, "dump_record")


def stop_after_staging(next_stage: int) -> None:
    """Stop the job once its records are staged so it can be resumed later. Use as ``LoadOptions.on_stage``."""
    if next_stage == STANDARDIZE:
        raise StoppedOnRequest("stopped after staging")


def _is_unsegmented_header_trailer() -> Column:
    return F.expr("ctrl_info = 'HT' AND segmented IS NOT TRUE")


def _reconciliation_per_file(result: LoadResult) -> DataFrame:
    return result.runs.selectExpr("file_id", *FEED_SITE_DATE, *_RECONCILIATION)


def _typed_table(
    landing: Landing, result: LoadResult, *extra_lineage_columns: str
) -> DataFrame:
    (feed,) = landing.feeds
    typed_df = feed_tables.read_typed(result.lake, feed)
    return typed_df.select(
        *ROW_LINEAGE_COLUMNS,
        *(field.column for field in feed.fields),
        *extra_lineage_columns,
    )
