"""Persistent masked and sensitive views over a lake's typed tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed, is_registered, read_feeds
from tallydock.columns import RUN_ID
from tallydock.functions.sql import literal, named
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.lake.views import (
    View,
    replace_views,
    feed_views,
    read_views,
    load_view_definitions,
)
from tallydock.operators.masking import ColumnProtection
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.sources.tables import Tables, read_table


def define_feed_views(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    condition: str = "layout IS NOT NULL",
) -> DataFrame:
    """Create or replace the masked and sensitive views of feeds matching a SQL ``condition``, including empty feeds.

    The views automatically reflect later loads and feed registrations. When the lists of protected fields change, run
    ``enforce_field_policies``. Returns the definitions of all the lake's views.
    """
    lake = lake or Lake(spark)
    return replace_views(
        lake,
        [
            view
            for pair in protected_feeds(lake, tables, condition)
            for view in feed_views(*pair)
        ],
    )


def protected_feeds(
    lake: Lake, tables: Tables, condition: str
) -> Iterator[tuple[Feed, ColumnProtection]]:
    """Yield each registered feed that has fields and matches a SQL ``condition``, with its column protection."""
    feeds_df, fields_df = (
        read_table(lake.spark, in_force(tables, lake), name)
        for name in ("feeds", "feed_fields")
    )
    policies = read_table(lake.spark, tables, "field_policies").collect()
    for feed in read_feeds(feeds_df.where(is_registered()).where(condition), fields_df):
        if field_names := [field.name for field in feed.fields]:
            yield feed, ColumnProtection.of(
                policies, feed.source_system, feed.table, field_names
            )


def profile_feed_views(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Profile each of the lake's views, returning row, run and non-null counts per site and field."""
    lake, views_by_source = lake or Lake(spark), defaultdict(list)
    for view in load_view_definitions(lake).values():
        views_by_source[view.table, view.latest_only].append(view)

    def profile_views(views: list[View]) -> DataFrame:
        return materialize(
            reduce(DataFrame.union, map(_profile, views, read_views(lake, views)))
        ).frame

    view_groups = [
        views
        for (table, _), views in views_by_source.items()
        if lake.table(table).exists()
    ]
    profiles = run_concurrently(
        spark, [partial(profile_views, views) for views in view_groups]
    )
    string_cols = dict.fromkeys(("feed_id", "view_kind", "site_id", "fld_nm"), "''")
    empty_df = spark.range(0).select(
        *named(**string_cols, row_count="id", run_count="id", filled="id")
    )
    return reduce(DataFrame.unionByName, profiles, empty_df)


def _profile(view: View, rows: DataFrame) -> DataFrame:
    fields = [column for column in view.columns if column.fld_nm]
    per_run_df = rows.groupBy("site_id", RUN_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        *named(**{field.name: f"count(`{field.name}`)" for field in fields}),
    )
    non_null_counts_sql = ", ".join(
        f"struct({literal(field.fld_nm)}, sum(`{field.name}`))" for field in fields
    )
    per_site_df = per_run_df.groupBy("site_id").agg(
        *named(row_count="sum(_rows)", run_count="count(1)"),
        *named(
            fields=f"CAST(array({non_null_counts_sql}) AS array<struct<fld_nm string, filled bigint>>)"
        ),
    )
    label_cols = named(feed_id=literal(view.feed_id), view_kind=literal(view.kind))
    return per_site_df.select(
        *label_cols, "site_id", "row_count", "run_count", F.inline("fields")
    )
