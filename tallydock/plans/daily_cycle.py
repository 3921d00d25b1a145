"""The daily batch cycle for one lake: load the files due under the business calendar and report from the run log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.columns import FEED_SITE_DATE
from tallydock.functions.sql import named
from tallydock.lake import feed_tables
from tallydock.lake.runs import STOPPED, RunLog
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.loader import load
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.plans.calendars import roll_daily_calendar, seed_calendar
from tallydock.runtime.scratch import materialize
from tallydock.sources.flat_files import FlatFileReader, is_flat
from tallydock.sources.landing import SELECT_ALL, Landing, Selection, open_landing
from tallydock.sources.tables import Tables, read_table

_DAILY_FEED_FILTER = "feed_state = 'active' AND freq_cd = 'D' AND ctrl_info IN ('HT', 'C') AND segmented IS NOT TRUE"


def load_due_files(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the unprocessed daily files that are due under the lake's calendar, and report on every feed and site.

    A file is due once the daily business date of its source and site has reached the file's date and is a working day.
    The report contains that ``due_dt``, the number of files that have ``succeeded`` or ``failed`` so far or are
    ``waiting``, the ``last_good_dt``, and the site's ``table_rows``.
    """
    lake = lake or Lake(spark)
    tables = in_force(tables, lake)
    landing = open_landing(
        spark, tables, is_flat() & F.expr(_DAILY_FEED_FILTER), selection
    )
    due_df = _files_with_status(landing, tables, lake).where(
        "outcome IS NULL AND proc_flg = 'Y' AND biz_dt <= due_dt"
    )
    due_files = materialize(
        due_df, "file_id", feeds="array_join(collect_set(feed_id), chr(10))"
    )
    if due_files.rows:
        due_landing = landing.only(
            lambda feed: feed.feed_id in due_files.figures["feeds"].split("\n")
        )
        load(
            replace(due_landing, chosen=due_files.select("file_id")),
            FlatFileReader(),
            lake,
            options,
        )

    status_df = (
        _files_with_status(landing, tables, lake)
        .groupBy("feed_id", "site_id", "due_dt")
        .agg(
            *named(
                succeeded="count_if(outcome = 'ok')", failed="count_if(outcome != 'ok')"
            ),
            *named(
                waiting="count_if(outcome IS NULL)",
                last_good_dt="max(if(outcome = 'ok', biz_dt, NULL))",
            ),
        )
    )
    counts_by_site = feed_tables.count_typed_rows(lake, landing.feeds).groupBy(
        "feed_id", "site_id"
    )
    report_df = status_df.join(
        counts_by_site.agg(F.sum("row_count").alias("table_rows")),
        ["feed_id", "site_id"],
        "left",
    )
    return report_df.fillna(0, ["table_rows"])


def run_daily_cycle(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Run two business days: load the due files, roll and seed the calendar, then load the newly due files.

    Returns the :func:`load_due_files` report for each ``cycle``.
    """
    lake = lake or Lake(spark)
    first_report_df = materialize(load_due_files(spark, tables, lake=lake)).frame
    roll_daily_calendar(spark, tables, lake)
    seed_calendar(spark, tables, lake)
    second_report_df = load_due_files(spark, tables, lake=lake)
    return first_report_df.selectExpr("1 AS cycle", "*").union(
        second_report_df.selectExpr("2 AS cycle", "*")
    )


def _files_with_status(landing: Landing, tables: Tables, lake: Lake) -> DataFrame:
    """Join each data file to its calendar row and its run log ``outcome``, if any. Stopped runs are ignored."""
    calendar_df = read_table(lake.spark, tables, "business_calendar").where(
        "freq_cd = 'D'"
    )
    files_df = landing.loads.select("file_id", "src_sys_cd", *FEED_SITE_DATE).join(
        calendar_df.selectExpr(
            "src_sys_cd", "site_id", "curr_biz_dt AS due_dt", "proc_flg"
        ),
        ["src_sys_cd", "site_id"],
        "left",
    )
    run_log = RunLog(lake)
    if not run_log.exists():
        return files_df.withColumn("outcome", F.lit(None).cast("string"))
    outcomes_df = (
        run_log.runs()
        .where(F.col("outcome") != STOPPED)
        .select("feed_id", "file_id", "outcome")
    )
    return files_df.join(outcomes_df, ["feed_id", "file_id"], "left")
