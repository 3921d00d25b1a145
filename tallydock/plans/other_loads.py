"""Ingestion jobs for legacy-charset files, CSV reports, workbooks, zipped logs and tar bundles.

Each job loads one feed, whose name ``selection`` can override. Valid rows go to the feed's typed table and
invalid rows to the reject table. An unreadable file is logged as a failed run, with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.columns import FEED_SITE_DATE
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.loader import load
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.operators.cells import split_cells
from tallydock.operators.standardize import to_typed
from tallydock.sources.archives import UnpackedFiles
from tallydock.sources.bundles import BundleReader, route_to_child_feeds
from tallydock.sources.charset_files import CharsetReader
from tallydock.sources.containers import get_source_column
from tallydock.sources.header_csv import HeaderCsvReader
from tallydock.sources.landing import (
    SELECT_ALL,
    Landing,
    Selection,
    open_feed,
    open_landing,
)
from tallydock.sources.openers import tar_chunks
from tallydock.sources.reader import Reader
from tallydock.sources.tables import Tables, read_table
from tallydock.sources.workbooks import WorkbookReader
from tallydock.sources.zipped_logs import ZippedLogReader, summarize_archives

APP_LOG_FEED = "advice_app_log"

# Maps each child feed of the web-analytics bundle to its row count column.
BUNDLE_COUNTS = {
    "site_hits": "hit_rows",
    "site_browsers": "browser_rows",
    "site_goals": "goal_rows",
}

_SHEET_ROW = ("file_id", "int(line_no) AS row_no")


def ingest_site_charset_feeds(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert ``branch_slip`` files from each site's charset to delimited Unicode records, and load them.

    Returns one row per record, with its decoded text cells, its delimited form and a ``valid`` flag.
    """
    landing = open_feed(spark, in_force(tables, lake), "branch_slip", selection)
    (feed,) = landing.feeds
    text_exprs = [
        f"cells[{i}] AS `{field.column}`"
        for i, field in enumerate(feed.fields)
        if feed.rule(field) is None
    ]
    staged = load(landing, CharsetReader(), lake, options).staged()
    return staged.selectExpr(
        "file_id", "line_no", "site_id", *text_exprs, "delimited", "valid"
    )


def ingest_header_csv(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load ``payment_stats`` reports, using field aliases to locate each file's header and columns."""
    landing = open_feed(spark, in_force(tables, lake), "payment_stats", selection)
    return _loaded_rows(
        landing, HeaderCsvReader(), lake, options, ("file_id", "line_no")
    )


def ingest_workbooks(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load ``peer_ratings`` workbooks, using field aliases to locate each sheet's header row and columns."""
    landing = open_feed(spark, in_force(tables, lake), "peer_ratings", selection)
    return _loaded_rows(landing, WorkbookReader(), lake, options, _SHEET_ROW)


def ingest_headerless_workbooks(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load headerless ``rate_card`` workbooks, mapping columns to fields by position, starting at column A."""
    landing = open_feed(spark, in_force(tables, lake), "rate_card", selection)
    return _loaded_rows(landing, WorkbookReader(), lake, options, _SHEET_ROW)


def ingest_year_workbooks(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    first_year: int = WorkbookReader.first_year,
) -> DataFrame:
    """Load ``peer_financials`` workbooks, unpivoting one column per measure and year into one row per year."""
    landing = open_feed(spark, in_force(tables, lake), "peer_financials", selection)
    rows = _loaded_rows(landing, WorkbookReader(first_year), lake, options, _SHEET_ROW)
    year_columns = [field.column for field in landing.feeds[0].year_fields]
    other_columns = [name for name in rows.columns[2:] if name not in year_columns]
    return rows.select(
        "file_id",
        "row_no",
        *(F.col(name).cast("int") for name in year_columns),
        *other_columns,
    )


def ingest_zipped_app_logs(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Unpack zipped application logs into one row per entry, including stack traces.

    Falls back to archived zips when no files have landed for a site and date. Each zip is a separate run, so
    the run log records its row count or reports it as unreadable.
    """
    landing = open_feed(spark, in_force(tables, lake), APP_LOG_FEED, selection)
    lineage_columns = ("file_id", "member", "line_no", "site_id", "biz_dt")
    return _loaded_rows(
        landing, ZippedLogReader(), lake, options, lineage_columns
    ).drop("valid")


def count_archive_records(
    spark: SparkSession, tables: Tables, feed_id: str = APP_LOG_FEED
) -> DataFrame:
    """Report whether each landed or archived log zip is readable, and summarize its contents."""
    files = read_table(spark, tables, "landed_files")
    zips = files.where(
        (F.col("feed_id") == feed_id) & F.col("folder").isin("data", "archive")
    )
    return summarize_archives(zips.select("file_id", "folder", get_source_column(zips)))


def ingest_manifest_bundles(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Verify ``site_bundle`` bundles against their manifests, and load each bundle's child feeds atomically.

    Returns one row per manifest, with the published row count of each child feed. Waive the ``digest`` check to load
    a bundle with a checksum or size mismatch. The child tables have one directory per site, date and run.
    """
    landing = open_feed(spark, in_force(tables, lake), "site_bundle", selection)
    runs = load(landing, BundleReader(), lake, replace(options, run_folders=True)).runs
    published_count = F.when(F.col("outcome") == "ok", F.col("loaded_rows")).otherwise(
        0
    )
    child_counts = [
        F.sum(
            F.when(F.col("feed_id") == child_feed_id, published_count).otherwise(0)
        ).alias(name)
        for child_feed_id, name in BUNDLE_COUNTS.items()
    ]
    group_keys = (
        "file_id",
        "site_id",
        "biz_dt",
        F.col("file_nm").alias("data_file"),
        F.col("outcome").alias("status"),
    )
    return runs.groupBy(*group_keys).agg(*child_counts)


def unpack_bundle_members(
    spark: SparkSession, tables: Tables, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Unpack every readable bundle, with or without a manifest, and split member lines into cells per child feed."""
    landing = open_landing(spark, tables, "layout = 'BUNDLE'", selection)
    bundles = landing.in_folder("data").frame.select(
        "file_id", *FEED_SITE_DATE, get_source_column(landing.files)
    )
    return route_to_child_feeds(
        UnpackedFiles(bundles, tar_chunks).lines(), landing
    ).select(
        "file_id",
        F.col("feed_id").alias("child_feed_id"),
        "line_no",
        "site_id",
        "biz_dt",
        split_cells("line", landing.children).alias("cells"),
    )


def _loaded_rows(
    landing: Landing,
    reader: Reader,
    lake: Lake | None,
    options: LoadOptions,
    lineage_columns: Sequence[str],
) -> DataFrame:
    """Load a feed and return every row with its typed values (null where invalid) and a ``valid`` flag."""
    return to_typed(
        load(landing, reader, lake, options).staged(),
        landing.feeds[0],
        lineage_columns,
        ["valid"],
    )
