"""Jobs that apply and audit field protection policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import DATA_ROLES, is_registered, explode_site_ids
from tallydock.functions.text import column_name
from tallydock.operators import history
from tallydock.operators.masking import (
    HIDING_POLICIES,
    MASKING_POLICY,
    ColumnProtection,
    explode_by_scope,
    register_scoped_views,
)
from tallydock.plans.ledger import LEDGER, LEDGER_SOURCE
from tallydock.sources.tables import Tables, read_table


def publish_masked_views(
    spark: SparkSession,
    tables: Tables,
    table: str = LEDGER,
    source_system: str = LEDGER_SOURCE,
) -> DataFrame:
    """Publish analyst views of the latest runs, with sensitive fields masked and denied fields dropped.

    Registers ``<table>_masked_<scope>`` for every site scope, and returns the combined rows of those views.
    """
    protection = _protection(spark, tables, table, source_system)
    masked_df = protection.mask(
        history.latest_run_rows(read_table(spark, tables, table))
    )
    register_scoped_views(masked_df, f"{table}_masked")
    return explode_by_scope(masked_df)


def publish_sensitive_views(
    spark: SparkSession,
    tables: Tables,
    table: str = LEDGER,
    source_system: str = LEDGER_SOURCE,
) -> DataFrame:
    """Publish views for authorized users, with sensitive fields unmasked and denied fields still dropped.

    Registers ``<table>_history_<scope>`` with every run and ``<table>_sensitive_<scope>`` with the latest,
    and returns the combined rows of the history views.
    """
    protection = _protection(spark, tables, table, source_system)
    visible_df = protection.hide(read_table(spark, tables, table))
    register_scoped_views(visible_df, f"{table}_history")
    register_scoped_views(history.latest_run_rows(visible_df), f"{table}_sensitive")
    return explode_by_scope(visible_df)


def classify_fields(
    spark: SparkSession, tables: Tables, source_system: str | None = None
) -> DataFrame:
    """Classify each field in the restricted views as clear or masked, per site and table."""
    feeds = read_table(spark, tables, "feeds").where(is_registered())
    if source_system:
        feeds = feeds.where(F.col("src_sys_cd") == source_system)
    fields = read_table(spark, tables, "feed_fields").where(
        F.col("rcrd_typ").isin(*DATA_ROLES)
    )
    join_keys = {"table_key": F.lower("tbl_nm"), "field_key": F.lower("fld_nm")}
    policies = (
        read_table(spark, tables, "field_policies")
        .withColumns(join_keys)
        .groupBy("src_sys_cd", *join_keys)
        .agg(
            F.bool_or(F.col("policy").isin(*HIDING_POLICIES)).alias("hidden"),
            F.bool_or(F.col("policy") == MASKING_POLICY).alias("masked"),
        )
    )
    classified_fields = (
        fields.join(feeds, "feed_id")
        .withColumns(join_keys)
        .join(policies, ["src_sys_cd", *join_keys], "left")
    )
    return classified_fields.where("hidden IS NOT TRUE").select(
        "field_id",
        explode_site_ids(),
        "src_sys_cd",
        "tbl_nm",
        "fld_nm",
        "fld_num",
        F.expr("if(masked, 'masked', 'clear') AS treatment"),
    )


def orphan_sensitive_fields(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find masking policies whose table and field names have no exact match in the catalog."""
    feeds = read_table(spark, tables, "feeds").where(is_registered())
    catalog_fields = read_table(spark, tables, "feed_fields").join(feeds, "feed_id")
    masking_policies = read_table(spark, tables, "field_policies").where(
        F.col("policy") == MASKING_POLICY
    )
    orphans = masking_policies.join(catalog_fields, ["tbl_nm", "fld_nm"], "left_anti")
    return orphans.groupBy("tbl_nm", "fld_nm").agg(F.count(F.lit(1)).alias("entries"))


def _protection(
    spark: SparkSession, tables: Tables, table: str, source_system: str
) -> ColumnProtection:
    """Build a table's column protection. Policies use catalog field names, which may differ from its column names."""
    table_filter = F.lower("tbl_nm") == table.lower()
    policies = read_table(spark, tables, "field_policies").where(table_filter).collect()
    field_names = read_table(spark, tables, table).columns
    if any(column_name(policy.fld_nm) != policy.fld_nm for policy in policies):
        feeds = read_table(spark, tables, "feeds").where(table_filter)
        catalog_fields = read_table(spark, tables, "feed_fields").join(
            feeds, "feed_id", "left_semi"
        )
        field_names += [row.fld_nm for row in catalog_fields.select("fld_nm").collect()]
    return ColumnProtection.of(policies, source_system, table, field_names)
