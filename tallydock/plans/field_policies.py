"""Jobs that keep a lake's persistent views and SQL catalog entries in sync with the field policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.catalog import feed_id_in_sql
from tallydock.lake import exposure
from tallydock.lake.runs import current_time
from tallydock.lake.sql_catalog import SqlCatalog
from tallydock.lake.store import Lake
from tallydock.plans.feed_views import define_feed_views, protected_feeds
from tallydock.plans.sql_access import define_sql_names
from tallydock.sources.tables import Tables

POLICY_CHANGES = "policy_changes"


def audit_view_exposure(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Report fields whose treatment in stored views has drifted from ``field_policies``. Read-only.

    Returns one row per registered feed, ``access`` (python or sql), view type and field, with its actual (``shown``)
    and expected (``due``) treatment (clear, masked or hidden), the number of wrongly exposed values, and the
    affected sites.
    """
    lake = lake or Lake(spark)
    return exposure.measure_exposure(lake, _find_policy_drift(lake, tables))


def enforce_field_policies(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Redefine views and SQL catalog entries only for feeds whose field policies have changed.

    The policies are treated as a full snapshot, so a field that is no longer listed becomes visible again. Each change
    is first recorded in the ``policy_changes`` journal; rerun the job if it is interrupted. No table data is read
    until the views have been restricted. Returns the ``audit_view_exposure`` findings from before enforcement.
    """
    lake = lake or Lake(spark)
    if drifts := _find_policy_drift(lake, tables):
        lake.journal(POLICY_CHANGES).append(
            exposure.drifts_to_df(lake, drifts).withColumn("changed_at", current_time())
        )

    def get_drifted_feed_ids(access: str) -> list[str]:
        return sorted({drift.feed_id for drift in drifts if drift.access == access})

    if view_feed_ids := get_drifted_feed_ids(exposure.PYTHON):
        define_feed_views(spark, tables, lake, feed_id_in_sql(view_feed_ids))
    catalog = SqlCatalog(lake)
    if sql_feed_ids := get_drifted_feed_ids(exposure.SQL):
        define_sql_names(
            spark,
            tables,
            lake,
            feed_id_in_sql(sql_feed_ids),
            catalog.relations()[0].database,
        )
    elif catalog.is_registered():
        # An interrupted job or another application may have stored definitions not yet registered in this session.
        catalog.register(tables=())
    return exposure.measure_exposure(lake, drifts)


def _find_policy_drift(lake: Lake, tables: Tables) -> list[exposure.Drift]:
    stored_definitions = exposure.get_protected_definitions(lake)
    feed_filter = feed_id_in_sql(
        sorted({feed_id for feed_id, _, _ in stored_definitions})
    )
    return list(
        exposure.find_drift(
            stored_definitions, protected_feeds(lake, tables, feed_filter)
        )
    )
