"""Jobs that publish curated tables to the warehouse as ``warehouse.<table>``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed, Field, explode_site_ids
from tallydock.columns import LOAD_KEY, RUN_ID, SITE_DATE, SITE_DATE_RUN
from tallydock.functions.dates import DateRule
from tallydock.functions.numbers import MAX_PRECISION, sum_or_zero
from tallydock.lake import feed_tables
from tallydock.lake.compaction import read_with_original_run_ids
from tallydock.lake.deliveries import get_latest_deliveries
from tallydock.lake.runs import current_time
from tallydock.lake.snapshots import SnapshotPublisher
from tallydock.lake.state import in_force
from tallydock.lake.store import Batch, Lake, WriteMismatch
from tallydock.operators import history
from tallydock.operators.joins import join_lookup
from tallydock.operators.reconcile import exceeds_threshold
from tallydock.operators.standardize import to_typed
from tallydock.operators.unique_keys import deduplicate_by_key
from tallydock.plans.ledger import (
    AMOUNT_TOTAL_TYPE,
    LEDGER,
    LEDGER_SOURCE,
    MAIN_COLUMNS,
)
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.sources.flat_files import read_well_formed_records
from tallydock.sources.jdbc import Database
from tallydock.sources.landing import SELECT_ALL, Selection, open_feed, read_feed
from tallydock.sources.tables import Tables, read_table

# Maximum number of fields per warehouse table.
MAX_FIELDS_PER_SLICE = 1900
SLICE_TOTAL_FIELD = "t11_hash_sum"


def fallback_business_date(
    spark: SparkSession,
    tables: Tables,
    first: date = date(2023, 10, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Resolve the ledger date a warehouse load would use for each site, requested date and empty-date policy."""
    ledger_feed = read_table(spark, tables, "feeds").where(F.col("feed_id") == LEDGER)
    requests = (
        ledger_feed.select(explode_site_ids())
        .withColumn("requested_dt", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .withColumn("policy", F.explode(F.lit(list(history.EMPTY_DATE_ACTIONS))))
    )
    runs = history.run_totals(
        read_table(spark, tables, LEDGER).where(F.col("biz_dt") <= last)
    )
    snapshots = runs.groupBy(*SITE_DATE).agg(
        F.max_by("row_count", "proc_instance_id").alias("row_count")
    )
    return history.resolve_dates(requests, snapshots).selectExpr(
        *requests.columns,
        "action",
        "source.biz_dt AS source_biz_dt",
        "coalesce(source.row_count, 0) AS row_count",
    )


def publish_warehouse_snapshot(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    policy: str = "PREVIOUS",
    database: Database | None = None,
) -> DataFrame:
    """Publish each site's current snapshot of a feed (the ledger by default) and return the target table's rows.

    The date comes from ``selection`` and defaults to the site's current business date. ``policy`` controls how
    a date with no data is handled; see :class:`tallydock.lake.snapshots.SnapshotPublisher`.
    """
    tables = in_force(tables, lake)
    feed = read_feed(spark, tables, selection.feed_id or LEDGER)
    requests = selection.as_row(spark)
    if requests is None:
        matches_feed = (
            F.col("src_sys_cd") == (feed.source_system or LEDGER_SOURCE)
        ) & (F.col("freq_cd") == feed.frequency)
        calendar = selection.apply(
            read_table(spark, tables, "business_calendar")
        ).where(matches_feed)
        requests = calendar.select(
            "site_id", F.coalesce(F.lit(selection.biz_dt), "curr_biz_dt")
        ).dropna()

    lake = lake or Lake(spark)
    requests = requests.toDF("site_id", "requested_dt")
    publisher = SnapshotPublisher(lake, feed, policy, database)
    lake_table = lake.table(feed.table)
    if lake_table.exists() and (deliveries := get_latest_deliveries(lake, feed)).rows:
        target = publisher.publish_deliveries(deliveries, requests)
    else:
        source = (
            read_with_original_run_ids(lake_table)
            if lake_table.exists()
            else read_table(spark, tables, feed.table)
        )
        target = publisher.publish(
            source, read_table(spark, tables, "run_log"), requests
        )
    columns = (
        MAIN_COLUMNS
        if feed.feed_id == LEDGER
        else [field.column for field in feed.fields]
    )
    return target.select(
        *SITE_DATE, "source_biz_dt", *columns, RUN_ID, "proc_instance_id_2", "proc_ts_2"
    )


def reconcile_warehouse_load(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Load the latest ledger run per site and date into a table keyed by posting, and reconcile the load.

    Rows with a missing key go to the ``_et`` error table, and duplicates go to ``_uv``. Target metrics are
    computed from the written files. Each load is published regardless of its ``status``: ``threshold`` if too
    many rows were rejected, ``total`` if the source and target totals differ, otherwise ``ok``.
    """
    lake, feed = lake or Lake(spark), read_feed(spark, tables, LEDGER)
    ledger = read_table(spark, tables, LEDGER)
    table_name = f"warehouse.{LEDGER}_keyed"
    totals = history.run_totals(
        ledger, sum_or_zero("amount", AMOUNT_TOTAL_TYPE).alias("source_total")
    )
    snapshots = materialize(
        totals.withColumn("latest", history.is_latest_run()).where("latest")
    )
    latest_df = join_lookup(
        ledger, snapshots.select(*SITE_DATE_RUN), SITE_DATE_RUN, "left_semi"
    )

    def write_batch(suffix: str, df: DataFrame) -> Batch:
        return lake.table(table_name + suffix).write(df, ["site_id"], keys=SITE_DATE)

    dedup_result = deduplicate_by_key(
        latest_df, [*SITE_DATE, "posting_id"], prefer="amount"
    )
    dfs_by_suffix = {
        "": dedup_result.taken,
        "_et": dedup_result.keyless,
        "_uv": dedup_result.repeated,
    }
    target, missing_keys, duplicates = run_concurrently(
        spark, [partial(write_batch, *entry) for entry in dfs_by_suffix.items()]
    )
    lake.publish(
        *(
            batch.replacing(snapshots.frame)
            for batch in (target, missing_keys, duplicates)
        )
    )

    metric_dfs = [
        target.rows.selectExpr(
            *SITE_DATE, "1L AS target_rows", "0L AS rows_et", "0L AS rows_uv", "amount"
        ),
        missing_keys.rows.selectExpr(*SITE_DATE, "0L", "1L", "0L", "NULL"),
        duplicates.rows.selectExpr(*SITE_DATE, "0L", "0L", "copies", "NULL"),
    ]
    target_metrics = (
        reduce(DataFrame.union, metric_dfs)
        .groupBy(*SITE_DATE)
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("target_rows", "rows_et", "rows_uv")
            ],
            sum_or_zero("amount", AMOUNT_TOTAL_TYPE).alias("target_total"),
        )
    )
    threshold_exceeded = exceeds_threshold(
        F.expr("rows_et + rows_uv"), F.col("row_count"), F.lit(feed.error_threshold)
    )
    status = (
        F.when(threshold_exceeded, "threshold")
        .when(F.expr("source_total != target_total"), "total")
        .otherwise("ok")
    )
    return snapshots.frame.join(target_metrics, [*SITE_DATE]).select(
        *SITE_DATE,
        F.col("row_count").alias("source_rows"),
        "target_rows",
        "rows_et",
        "rows_uv",
        "source_total",
        "target_total",
        F.expr("target_rows = row_count AS counts_agree"),
        status.alias("status"),
    )


def publish_wide_table_slices(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    slice_fields: int = MAX_FIELDS_PER_SLICE,
) -> DataFrame:
    """Publish a feed too wide for the warehouse (default ``risk_vector``) as column slices ``_S1``, ``_S2``, ...

    Every slice includes the primary key, total field and lineage columns, so slices can be reconciled
    independently and joined back together. Nothing is published unless every slice matches the source row count
    and total. Returns one row per record and slice, with the slice's non-key values as strings.
    """
    lake = lake or Lake(spark)
    landing = open_feed(spark, in_force(tables, lake), "risk_vector", selection)
    (feed,) = landing.feeds
    validated_df = feed_tables.validate_records(
        read_well_formed_records(landing, *LOAD_KEY), [feed]
    )
    decimal_type = f"decimal({MAX_PRECISION},{feed.total_scale})"
    valid_df = validated_df.where("valid").withColumns(
        {"proc_ts": current_time(), "total": F.col("total").cast(decimal_type)}
    )
    source = materialize(valid_df, total="coalesce(sum(total), 0)")
    key_fields = [field for field in feed.fields if field.role == "PK"]
    total_rule = feed.total_field and feed.rule(feed.total_field)
    total_sql = (
        f"CAST(total AS {total_rule.sql_type}) AS {SLICE_TOTAL_FIELD}"
        if total_rule
        else f"total AS {SLICE_TOTAL_FIELD}"
    )

    def write_and_validate_slice(
        table_name: str, fields: Sequence[Field]
    ) -> tuple[Batch, DataFrame]:
        non_key_fields = [field for field in fields if field.role != "PK"]
        lineage_columns = ["file_id", "line_no", "proc_ts", *SITE_DATE_RUN]
        slice_df = to_typed(
            source.frame,
            feed,
            after=[total_sql, *lineage_columns],
            fields=[*key_fields, *non_key_fields],
        )
        batch = lake.table(f"warehouse.{table_name}").write(
            slice_df, ["site_id"], keys=SITE_DATE
        )
        target_metrics = batch.rows.agg(
            F.count(F.lit(1)), sum_or_zero(SLICE_TOTAL_FIELD, decimal_type)
        ).first()
        if tuple(target_metrics) != (source.rows, source.figures["total"]):
            raise WriteMismatch(
                f"{table_name} has {target_metrics[0]} rows that add up to {target_metrics[1]}"
            )
        output_exprs = [
            f"'{table_name}' AS slice_tbl",
            *SITE_DATE,
            *(f"`{key.column}`" for key in key_fields),
            SLICE_TOTAL_FIELD,
        ]
        return batch, batch.rows.selectExpr(
            "file_id",
            "line_no",
            *output_exprs,
            _build_field_values_sql(feed, non_key_fields),
        )

    offsets = range(0, len(feed.fields), slice_fields)
    slices = run_concurrently(
        spark,
        [
            partial(
                write_and_validate_slice,
                f"{feed.table}_S{slice_no}",
                feed.fields[start : start + slice_fields],
            )
            for slice_no, start in enumerate(offsets, 1)
        ],
    )
    lake.publish(*(batch.replacing(landing.loads) for batch, _ in slices))
    return reduce(DataFrame.union, [output_df for _, output_df in slices])


def _build_field_values_sql(feed: Feed, fields: Sequence[Field]) -> str:
    def cast_to_string(field: Field) -> str:
        rule = feed.rule(field)
        column = f"`{field.column}`"
        if isinstance(rule, DateRule):
            return f"string(date({column}))"
        return f"try_cast({column} AS string)" if rule else column

    array_sql = (
        f"CAST(array({', '.join(map(cast_to_string, fields))}) AS array<string>)"
    )
    return f"transform({array_sql}, text -> coalesce(text, '')) AS field_values"
