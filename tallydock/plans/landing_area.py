"""Single entry point for ingesting the whole landing area. Each feed's definition determines how it is loaded."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import FLAT_LAYOUTS, DefinitionError, Feed, feed_setting
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY, SITE_DATE
from tallydock.hooks import document_hooks
from tallydock.lake.feed_tables import read_typed
from tallydock.lake.runs import FILE_LOAD_STAGES, RunLog, select_run_columns
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.loader import load, reject_deliveries
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.operators.joins import join_lookup
from tallydock.plans import attachments
from tallydock.runtime.scratch import materialize
from tallydock.sources.any_layout import DispatchingReader, reader_for
from tallydock.sources.landing import SELECT_ALL, Landing, Selection, open_landing
from tallydock.sources.tables import Tables

logger = logging.getLogger(__name__)

T = TypeVar("T")

# Errors raised by a faulty definition, pattern or hook. Anything else is treated as a cluster failure and aborts the job.
_FEED_ERRORS = (DefinitionError, AnalysisException, SparkRuntimeException)

_RUN_SUMMARY = (*LOAD_KEY, "file_id", "outcome", "loaded_rows", "rejected_rows")
_JOBS = {
    "FXD": "ingest_fixed_width_feeds",
    "DEL": "ingest_delimited_feeds",
    "FXD2DEL": "ingest_site_charset_feeds",
    "CSV": "ingest_header_csv",
    "XLSX": "ingest_workbooks",
    "XLSX_NOHDR": "ingest_headerless_workbooks",
    "REGX": "ingest_zipped_app_logs",
    "BUNDLE": "ingest_manifest_bundles",
}


def ingest_landing_area(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load all feeds in the landing area. A newly registered feed needs no new code.

    Returns one row per feed with data files: its standalone ingestion ``job``, its number of ``files``, and the
    ``loaded_rows`` of its successful runs.
    """
    landing = open_landing(spark, in_force(tables, lake), selection=selection)
    runs = load_landing(landing, lake or Lake(spark), options)
    loaded_counts = (
        runs.where("outcome = 'ok'")
        .groupBy("feed_id")
        .agg(F.sum("loaded_rows").alias("loaded_rows"))
    )
    feed_summaries = [
        {"feed_id": feed.feed_id, "job": job_name(feed), "files": file_stats.files}
        for feed in landing.feeds
        if (file_stats := landing.stock.get((feed.feed_id, "data")))
    ]
    schema = pa.schema(
        {"feed_id": pa.string(), "job": pa.string(), "files": pa.int64()}
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(feed_summaries, schema))
        .join(loaded_counts, "feed_id", "left")
        .fillna(0)
    )


def load_landing(
    landing: Landing, lake: Lake, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the feeds of all layouts together, then run their configured document hooks.

    Returns one row per run, with its ``outcome``, its counts, and the ``hooked_documents`` of its feed.
    """
    supported = landing.only(reader_for)
    runs = _load_isolating_faults(supported, lake, options)
    document_counts = {
        feed: _run_hook_on_landed_documents(supported, feed, lake)
        for feed in supported.feeds
        if feed.document_hook
    }
    document_count_col = feed_setting(
        document_counts, document_counts.get, "bigint"
    ).alias("hooked_documents")
    return runs.select(*_RUN_SUMMARY, document_count_col)


def job_name(feed: Feed) -> str | None:
    """Return the name of the feed's standalone ingestion job, if it has one."""
    if feed.layout in FLAT_LAYOUTS and feed.control == "C":
        return "ingest_control_file_feeds"
    if feed.layout in FLAT_LAYOUTS and feed.segmented:
        return "ingest_segmented_feeds"
    if feed.layout == "XLSX" and feed.has_year_columns:
        return "ingest_year_workbooks"
    return _JOBS.get(feed.layout)


def _load_isolating_faults(
    landing: Landing, lake: Lake, options: LoadOptions
) -> DataFrame:
    """Load the feeds. On a feed error, bisect them and resume each half until the failing feeds are isolated."""
    try:
        return select_run_columns(
            load(landing, DispatchingReader(), lake, options).runs
        )
    except _FEED_ERRORS as error:
        logger.exception(
            "loading %s failed", ", ".join(feed.feed_id for feed in landing.feeds)
        )
        if len(landing.feeds) <= 1:
            return select_run_columns(
                reject_deliveries(
                    landing, dict.fromkeys(landing.feeds, str(error)), lake
                )
            )
    first_half = landing.feeds[: len(landing.feeds) // 2]
    first_half_runs = _load_isolating_faults(
        landing.only(lambda feed: feed in first_half), lake, options
    )
    return first_half_runs.union(
        _load_isolating_faults(
            landing.only(lambda feed: feed not in first_half), lake, options
        )
    )


def run_document_hook(
    lake: Lake, feed: Feed, loads: DataFrame, invoke_hook: Callable[[Callable], T]
) -> T | None:
    """Call ``invoke_hook`` with the feed's document hook. Return the result, or ``None`` if the hook is unknown or raises.

    A failure is logged as a separate run for each feed, site and date in ``loads``. The preceding load is not rolled back.
    """
    try:
        return invoke_hook(document_hooks.find(feed.document_hook))
    except Exception as error:
        logger.error(
            "the document hook %r of %s failed: %s",
            feed.document_hook,
            feed.feed_id,
            error,
        )
        with RunLog(lake).attempt(FILE_LOAD_STAGES) as attempt:
            failure_columns = {
                "proc_instance_id": attempt.run_id(*FEED_SITE_DATE),
                "outcome": F.lit("document_hook"),
                "error_txt": F.lit(f"{feed.document_hook}: {error}"),
            }
            attempt.record(
                loads.select(*FEED_SITE_DATE).distinct().withColumns(failure_columns)
            )
        return None


def _run_hook_on_landed_documents(
    landing: Landing, feed: Feed, lake: Lake
) -> int | None:
    """Run the feed's hook on the routed documents of the loaded sites and dates, and return the number processed."""
    feed_landing = landing.only(lambda candidate: candidate is feed)

    def invoke_hook(hook: Callable) -> int:
        if not attachments.can_route(feed):
            return 0
        typed_df = join_lookup(
            read_typed(lake, feed),
            materialize(feed_landing.loads.select(*SITE_DATE)),
            SITE_DATE,
            "left_semi",
        )
        return hook(
            attachments.with_content(
                attachments.routed_references(typed_df, feed), feed_landing.files
            ),
            feed,
            lake,
        ).count()

    return run_document_hook(lake, feed, feed_landing.loads, invoke_hook)
