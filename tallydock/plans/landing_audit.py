"""Jobs that audit the landing area or a drop folder before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.columns import FEED_SITE_DATE
from tallydock.functions.sql import named
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import materialize
from tallydock.sources.containers import get_source_column
from tallydock.sources.landing import SELECT_ALL, Selection, filter_by_file_pattern
from tallydock.sources.tables import Tables, read_table
from tallydock.sources.zip_index import check_zip_members


def summarize_landing_area(
    spark: SparkSession, tables: Tables, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Summarize landed files by feed, site, date and folder, without reading their contents.

    Counts all ``files``, and those that are ``empty``, ``resent`` under a previously received name, or ``selected``
    by the feed's file name pattern. Data files that are not selected are misnamed or belong to an unknown feed.
    """
    files = selection.apply(read_table(spark, tables, "landed_files")).drop(
        "content", "path"
    )
    selected_files = filter_by_file_pattern(
        files, read_table(spark, tables, "feeds")
    ).selectExpr("file_id", "true AS selected")
    files_by_name = files.join(selected_files, "file_id", "left").groupBy(
        *FEED_SITE_DATE, "folder", "file_name"
    )
    stats_by_name = files_by_name.agg(
        *named(
            files="count(1)",
            empty="count_if(size_bytes = 0)",
            selected="count(selected)",
        ),
        *named(
            size_bytes="sum(size_bytes)",
            first_arrival="min(arrived_at)",
            last_arrival="max(arrived_at)",
        ),
    )
    return stats_by_name.groupBy(*FEED_SITE_DATE, "folder").agg(
        *named(
            files="sum(files)",
            empty="sum(empty)",
            resent="sum(files - 1)",
            selected="sum(selected)",
        ),
        *named(size_bytes="coalesce(sum(size_bytes), 0)"),
        *named(first_arrival="min(first_arrival)", last_arrival="max(last_arrival)"),
    )


def audit_zip_members(
    spark: SparkSession, tables: Tables, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Verify every member of the log zips and archives, so that a sender can be told why a zip was rejected.

    Returns one row per member, numbered from 1, with its declared sizes and the ``md5`` of its content. Its ``state``
    is ok, damaged, or withheld (intact, but another member of its zip is damaged). A zip without members has one row,
    marked empty, or unreadable if its directory cannot be read. In a drop folder, a large zip is split across tasks.
    """
    files = selection.apply(read_table(spark, tables, "landed_files"))
    log_feeds = (
        read_table(spark, tables, "feeds")
        .where("layout = 'REGX'")
        .select("feed_id")
        .collect()
    )
    is_log = (F.col("folder") == "data") & F.col("feed_id").isin(
        [feed_id for (feed_id,) in log_feeds]
    )
    lineage_columns = ("file_id", *FEED_SITE_DATE, "folder")
    zips = files.where(is_log | (F.col("folder") == "archive")).select(
        *lineage_columns, get_source_column(files)
    )

    member_checks = materialize(check_zip_members(zips)).frame
    zip_stats = materialize(
        member_checks.groupBy("file_id").agg(
            *named(whole="bool_and(readable)", members="count(member_no)")
        )
    )
    state_expr = """CASE WHEN members = 0 THEN if(readable, 'empty', 'unreadable')
                    WHEN whole THEN 'ok' ELSE if(readable, 'withheld', 'damaged') END AS state"""
    report_df = join_lookup(member_checks, zip_stats, ["file_id"]).where(
        "member_no IS NOT NULL OR members = 0"
    )
    return report_df.selectExpr(
        *lineage_columns,
        "member_no",
        "member",
        state_expr,
        "size_bytes",
        "packed_bytes",
        "md5",
    )
