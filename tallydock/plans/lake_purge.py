"""Lake-wide retention. Planning and applying are separate jobs so that a plan can be reviewed first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches, is_registered, read_feeds
from tallydock.columns import FEED_SITE_DATE, SITE_DATE
from tallydock.lake import feed_tables
from tallydock.lake.runs import current_time
from tallydock.lake.state import in_force
from tallydock.lake.store import Journal, Lake, Table
from tallydock.operators import retention
from tallydock.runtime.scratch import materialize
from tallydock.sources.landing import Selection
from tallydock.sources.tables import Tables, read_table

TIERS = ("staging", "curated")

_TABLE_DATE = ("feed_id", "tier", *SITE_DATE)


def purge_lake(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    site_id: str | None = None,
    source_system: str | None = None,
) -> DataFrame:
    """Plan and apply retention for the staging and typed tables of all feeds.

    Returns one row per feed, tier, site and date that had data, with a ``kept`` flag and row counts before and after.
    """
    purge = _Purge.of(tables, lake or Lake(spark), site_id, source_system)
    return (
        purge.plan()
        .join(purge.apply(), [*_TABLE_DATE])
        .select(*_TABLE_DATE, "kept", "rows_before", "rows_after")
    )


def plan_lake_purge(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    site_id: str | None = None,
    source_system: str | None = None,
) -> DataFrame:
    """Evaluate the lake's retention policies to determine which dates with data are ``kept``.

    Expired dates are written to the ``staging_purge`` and ``curated_purge`` journals. A plan filtered by site or source
    system replaces only the entries in its scope, preserving the plans for other sites and sources.
    """
    return _Purge.of(tables, lake or Lake(spark), site_id, source_system).plan()


def apply_lake_purge(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    site_id: str | None = None,
    source_system: str | None = None,
) -> DataFrame:
    """Drop the partitions listed in the lake's latest purge plans from all tables in a single commit.

    Idempotent, and rewrites no data files. Returns the row counts before and after for every feed, tier, site
    and date, and appends them to the ``purges`` journal.
    """
    return _Purge.of(tables, lake or Lake(spark), site_id, source_system).apply()


@dataclass(frozen=True)
class _Purge:
    """A purge scoped to part of a lake. ``held`` contains the row counts from before the purge."""

    lake: Lake
    tables: Tables
    feeds: list[Feed]
    site_id: str | None
    held: DataFrame

    @classmethod
    def of(
        cls, tables: Tables, lake: Lake, site_id: str | None, source_system: str | None
    ) -> _Purge:
        tables = in_force(tables, lake)
        feeds_df, fields_df = (
            read_table(lake.spark, tables, name) for name in ("feeds", "feed_fields")
        )
        registered_feeds = read_feeds(feeds_df.where(is_registered()), fields_df)
        feeds = [
            feed
            for feed in registered_feeds
            if source_system in (None, feed.source_system)
        ]
        return cls(
            lake, tables, feeds, site_id, _count_stored_rows(lake, feeds, site_id)
        )

    def plan(self) -> DataFrame:
        policies = read_table(self.lake.spark, self.tables, "retention_policies")
        dates = self.held.select(*_TABLE_DATE)
        staging_args, curated_args = (
            (dates.where(f"tier = '{t}'"), retention.current_policies(policies, t))
            for t in TIERS
        )
        curated_plan = retention.keep_month_ends(*curated_args).selectExpr(
            *_TABLE_DATE, "decision != 'drop' AS kept"
        )
        plan = materialize(
            retention.keep_generations(*staging_args)
            .drop("generation")
            .union(curated_plan)
        ).frame
        in_scope = feed_matches(self.feeds) & (
            F.lit(True) if self.site_id is None else F.col("site_id") == self.site_id
        )
        for tier in TIERS:
            expired_dates = plan.where(f"tier = '{tier}' AND NOT kept").select(
                *FEED_SITE_DATE
            )
            journal = self._journal(tier)
            journal.append(
                journal.current(expired_dates).where(~in_scope).union(expired_dates)
            )
        return plan

    def apply(self) -> DataFrame:
        plans = {
            tier: self._journal(tier).latest().rows
            for tier in TIERS
            if self._journal(tier).exists()
        }
        curated_targets = [("curated", feed.table, [feed]) for feed in self.feeds]
        changes = [
            _plan_partition_drops(
                table,
                Selection(site_id=self.site_id)
                .apply(plans[tier])
                .where(feed_matches(table_feeds)),
            )
            for tier, name, table_feeds in [
                ("staging", feed_tables.STAGING, self.feeds),
                *curated_targets,
            ]
            if tier in plans and (table := self.lake.table(name)).exists()
        ]
        if changes:
            self.lake.publish(*changes)

        counts_after = _count_stored_rows(
            self.lake, self.feeds, self.site_id
        ).withColumnRenamed("row_count", "rows_after")
        row_counts = self.held.withColumnRenamed("row_count", "rows_before").join(
            counts_after, [*_TABLE_DATE], "left"
        )
        audit_df = row_counts.fillna(0, ["rows_after"]).withColumn(
            "purged_at", current_time()
        )
        return self.lake.journal("purges").append(audit_df).rows

    def _journal(self, tier: str) -> Journal:
        return self.lake.journal(f"{tier}_purge")


def _count_stored_rows(lake: Lake, feeds: list[Feed], site_id: str | None) -> DataFrame:
    row_counts = feed_tables.count_typed_rows(lake, feeds).withColumn(
        "tier", F.lit("curated")
    )
    staging = lake.table(feed_tables.STAGING)
    if staging.exists():
        staging_counts = feed_tables.count_by_date(
            staging.read().where(feed_matches(feeds))
        )
        row_counts = row_counts.union(
            staging_counts.withColumn("tier", F.lit("staging"))
        )
    return materialize(Selection(site_id=site_id).apply(row_counts)).frame


def _plan_partition_drops(table: Table, expired_dates: DataFrame) -> DataFrame:
    partitions = table.partitions().frame
    join_keys = [name for name in expired_dates.columns if name in partitions.columns]
    return table.dropping(partitions.join(expired_dates, join_keys, "left_semi"))
