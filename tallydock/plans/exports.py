"""Jobs that export data to downstream systems as delimited files with control records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydock.columns import ROW_LINEAGE_COLUMNS, SITE_DATE
from tallydock.lake.deliveries import read_delivered_rows, get_latest_deliveries
from tallydock.lake.extracts import Extracts
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.loader import load
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.operators.joins import join_lookup
from tallydock.operators.masking import SCOPES, ColumnProtection
from tallydock.plans.ledger import LEDGER, MAIN_COLUMNS
from tallydock.sources.flat_files import FlatFileReader
from tallydock.sources.landing import SELECT_ALL, Selection, open_feed
from tallydock.sources.tables import Tables, read_table


def export_delimited_extract(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    table: str = LEDGER,
    condition: str = "to_date(value_ts) = biz_dt",
    columns: Sequence[str] = MAIN_COLUMNS,
    total: str | None = "amount",
) -> DataFrame:
    """Export a table's rows matching a SQL ``condition``: by default, postings whose value date is their business date.

    Writes one extract per site and date, archiving any previous one. If both a site and a date are selected,
    their extract is written even if it is empty. Returns each exported ``record`` with the row count and
    control total of its extract.
    """
    filtered_df = selection.apply(
        read_table(spark, in_force(tables, lake), table)
    ).where(condition)
    records_df, controls = Extracts(lake or Lake(spark), table).write(
        filtered_df, columns, total, selection.as_row(spark)
    )
    return join_lookup(records_df, controls, SITE_DATE)


def landing_to_masked_export(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    scope: str = "gd",
) -> DataFrame:
    """Run the full pipeline for one feed, by default ``card_txn``: load, reconcile, pick the latest run, mask, export.

    The typed table retains every successfully loaded file unmasked. The export holds the latest such file for each
    site in ``scope`` and each date, even if it is empty. Protected fields are masked or dropped before records are
    written, and are excluded from control totals. Returns the exported rows, which are unaffected by compaction.
    """
    landing = open_feed(spark, in_force(tables, lake), "card_txn", selection)
    (feed,) = landing.feeds
    load_result = load(landing, FlatFileReader(), lake, options)
    deliveries = get_latest_deliveries(
        load_result.lake,
        feed,
        load_result.runs.where("outcome = 'ok'").where(SCOPES[scope].admits()),
    )

    policies = read_table(spark, tables, "field_policies").collect()
    protection = ColumnProtection.of(
        policies, feed.source_system, feed.table, [field.name for field in feed.fields]
    )
    delivered_df = read_delivered_rows(load_result.lake, feed, deliveries)
    masked_df = protection.mask(
        delivered_df.select(
            *ROW_LINEAGE_COLUMNS, *(field.column for field in feed.fields)
        )
    )
    total_col = (
        feed.total_field.column
        if feed.total_field and protection.is_clear(feed.total_field.column)
        else None
    )
    Extracts(load_result.lake, f"{feed.table}_{scope}").write(
        masked_df,
        masked_df.columns[len(ROW_LINEAGE_COLUMNS) :],
        total_col,
        deliveries.frame,
    )
    return masked_df
