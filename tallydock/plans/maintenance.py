"""Table maintenance jobs: compaction, retention and export to other storage formats."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import FILE_LOAD, is_registered, explode_site_ids
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY, RUN_ID, SITE_DATE, SITE_DATE_RUN
from tallydock.functions.numbers import sum_or_zero
from tallydock.functions.sql import named
from tallydock.lake.compaction import compact_runs, run_lineage
from tallydock.lake.formats import Storage, with_comments
from tallydock.lake.lineage import delete_runs
from tallydock.lake.runs import RECONCILE, STAGE, STOPPED, RunLog
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake, Table
from tallydock.operators import retention
from tallydock.operators.joins import join_lookup
from tallydock.operators.running import with_position
from tallydock.plans.ledger import AMOUNT_TOTAL_TYPE, LEDGER
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.sources.landing import SELECT_ALL, Selection, read_feed
from tallydock.sources.tables import Tables, read_table

# Per tier: the default number of dates to retain, and the table name suffix.
DEFAULT_RETENTION = {"staging": (7, "_stg"), "curated": (1830, "")}
LANDING_GENERATIONS = 7

STORAGES = (
    Storage("parquet", "snappy"),
    Storage("orc", "zlib"),
    Storage("text", "gzip"),
    Storage("sequence", "bzip2"),
)

_COMPACTED_LEDGER = ("posting_id", "account_no", "amount", "narrative", "proc_ts")


def compact_run_partitions(
    spark: SparkSession, tables: Tables, lake: Lake | None = None, table: str = LEDGER
) -> DataFrame:
    """Compact a history table in the lake (by default a copy of the ledger) and return its rows."""
    lake = lake or Lake(spark)
    target_table = _get_or_create_table(lake, tables, table, SITE_DATE_RUN)
    compacted_partitions = compact_runs(lake, target_table)
    rows = target_table.read()
    output_columns = (
        _COMPACTED_LEDGER if table == LEDGER else rows.drop(*SITE_DATE_RUN).columns
    )
    with_run_counts = join_lookup(rows, compacted_partitions, SITE_DATE, "left").fillna(
        1, ["runs_before"]
    )
    return with_run_counts.select(*SITE_DATE, *output_columns, "runs_before", RUN_ID)


def compact_with_lineage(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    table: str = LEDGER,
) -> DataFrame:
    """Compact the selected sites and dates of a history table, verify each run is unchanged, and return run lineage.

    The original runs are dropped only after their row counts and checksums are verified in the merged files. Returns
    one row per run that loaded rows: the run it is ``stored_as``, its row count there, and whether views show it.
    """
    lake = lake or Lake(spark)
    target_table = _get_or_create_table(lake, tables, table, SITE_DATE_RUN)
    compact_runs(
        lake,
        target_table,
        only=selection.apply(target_table.partitions().frame),
        verify=True,
    )
    return run_lineage(
        target_table,
        materialize(selection.apply(target_table.partitions().frame), *SITE_DATE),
    )


def withdraw_failed_runs(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    table: str = LEDGER,
) -> DataFrame:
    """Delete the rows written by failed runs from a history table, including from compacted partitions.

    Applies to runs of the selected feed, which defaults to the feed with the table's name. Unlogged and unfinished
    runs are retained, as are runs that were only stopped during a reload. Returns one row per site and date with
    deleted rows, including the ``visible_run`` that latest-run views now show.
    """
    lake = lake or Lake(spark)
    target_table = _get_or_create_table(lake, tables, table, SITE_DATE_RUN)
    logged_runs = selection.apply(read_table(spark, in_force(tables, lake), "run_log"))
    by_run = logged_runs.where(
        F.col("feed_id") == (selection.feed_id or table)
    ).groupBy(*LOAD_KEY)
    failed_runs = by_run.agg(*named(failed="bool_and(status = 'F')")).where("failed")
    if (run_log := RunLog(lake)).exists():
        failed_runs = failed_runs.join(
            run_log.runs().where(F.col("outcome") == STOPPED), [*LOAD_KEY], "left_anti"
        )

    deleted_by_site_date = delete_runs(lake, target_table, failed_runs).frame.groupBy(
        *SITE_DATE
    )
    deleted_counts = deleted_by_site_date.agg(
        *named(runs_withdrawn="count(1)", rows_withdrawn="sum(row_count)")
    )
    affected = materialize(
        target_table.partitions().frame.join(deleted_counts, [*SITE_DATE], "left_semi"),
        *SITE_DATE,
    )
    remaining_by_site_date = run_lineage(target_table, affected).groupBy(*SITE_DATE)
    remaining_counts = remaining_by_site_date.agg(
        *named(rows_left="sum(row_count)", visible_run=f"max({RUN_ID})")
    )
    return deleted_counts.join(remaining_counts, [*SITE_DATE], "left").fillna(
        0, ["rows_left"]
    )


def plan_table_purge(table: Table, feed_id: str, policies: DataFrame) -> DataFrame:
    """Return each published site and date of a feed's curated table with a ``kept`` retention flag."""
    dates = (
        table.partitions()
        .frame.select(F.lit(feed_id).alias("feed_id"), *SITE_DATE)
        .distinct()
    )
    decisions = retention.keep_month_ends(
        dates, retention.current_policies(policies, "curated")
    )
    return decisions.selectExpr(*SITE_DATE, "decision != 'drop' AS kept")


def apply_purge(lake: Lake, table: Table, purge_keys: DataFrame) -> None:
    """Drop every partition that matches a row of ``purge_keys``, whose columns are a subset of the partition keys.

    This is a metadata-only operation: no data files are read or written.
    """
    lake.publish(
        table.dropping(
            table.partitions().frame.join(purge_keys, purge_keys.columns, "left_semi")
        )
    )


def purge_curated_table(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    table: str = LEDGER,
    feed_id: str | None = None,
) -> DataFrame:
    """Apply retention policies to a curated table in the lake (by default a copy of the ledger).

    Uses the policies of ``feed_id``, which defaults to the table name. Returns row counts per site and
    date, before and after the purge.
    """
    lake = lake or Lake(spark)
    target_table = _get_or_create_table(lake, tables, table, SITE_DATE)
    policies = read_table(spark, in_force(tables, lake), "retention_policies")
    before_purge = target_table.read()
    plan = materialize(plan_table_purge(target_table, feed_id or table, policies)).frame
    apply_purge(lake, target_table, plan.where("NOT kept").select(*SITE_DATE))
    after_purge = target_table.read().selectExpr(*SITE_DATE, "false")
    combined = before_purge.selectExpr(*SITE_DATE, "true AS before").union(after_purge)
    counts = combined.groupBy(*SITE_DATE).agg(
        *named(rows_before="count_if(before)", rows_after="count_if(NOT before)")
    )
    return plan.join(counts, [*SITE_DATE])


def plan_landing_purge(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    generations: int = LANDING_GENERATIONS,
) -> DataFrame:
    """Determine which dates to purge from the landing area, with the file count and size of each.

    Retains the latest ``generations`` dates per feed and site, unless ``landing_policies`` overrides that number.
    The dates to purge are appended to the ``landing_purge`` journal.
    """
    dates = (
        read_table(spark, tables, "landed_files")
        .groupBy(*FEED_SITE_DATE)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_bytes"),
        )
    )
    policies = retention.latest_active_policies(
        read_table(spark, tables, "landing_policies"), "retn_val"
    )
    plan = materialize(retention.keep_generations(dates, policies, generations)).frame
    (lake or Lake(spark)).journal("landing_purge").append(
        plan.where("NOT kept").select(*FEED_SITE_DATE)
    )
    return plan


def plan_staging_purge(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Determine which staged dates of each feed and site fall outside the retained generations.

    The dates to purge are appended to the ``staging_purge`` journal for ``apply_lake_purge``.
    """
    tables = in_force(tables, lake)
    policies = retention.current_policies(
        read_table(spark, tables, "retention_policies"), "staging"
    )
    plan = materialize(
        retention.keep_generations(
            _dates_with_completed_stage(spark, tables, STAGE), policies
        )
    ).frame
    (lake or Lake(spark)).journal("staging_purge").append(
        plan.where("NOT kept").select(*FEED_SITE_DATE)
    )
    return plan


def plan_curated_purge(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Determine which curated dates to retain: generations for transaction tables, month ends for master tables.

    The dates to purge are appended to the ``curated_purge`` journal for ``apply_lake_purge``.
    """
    tables = in_force(tables, lake)
    policies = retention.current_policies(
        read_table(spark, tables, "retention_policies"), "curated"
    )
    plan = materialize(
        retention.keep_month_ends(
            _dates_with_completed_stage(spark, tables, RECONCILE), policies
        )
    ).frame
    (lake or Lake(spark)).journal("curated_purge").append(
        plan.where("decision = 'drop'").select(*FEED_SITE_DATE)
    )
    return plan


def upsert_retention_policies(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Upsert the default policy for every file feed, site and tier into the lake's retention policies.

    Returns the new snapshot. Each row's ``action`` is ``updated``, ``kept`` or ``inserted``.
    """
    journal = (lake or Lake(spark)).journal("retention_policies")
    policies = journal.current(read_table(spark, tables, "retention_policies"))
    tiers = [
        F.struct(
            *named(
                tier=f"'{tier}'",
                retn_val=str(generations),
                tbl_nm=f"concat(tbl_nm, '{suffix}')",
            )
        )
        for tier, (generations, suffix) in DEFAULT_RETENTION.items()
    ]
    defaults = (
        read_table(spark, in_force(tables, lake), "feeds")
        .where(is_registered() & (F.col("proc_type") == FILE_LOAD))
        .select("feed_id", "src_sys_cd", "tbl_nm", explode_site_ids())
        .select("feed_id", "src_sys_cd", "site_id", F.inline(F.array(*tiers)))
        .withColumns({"retn_typ": F.lit("G"), "purge_flg": F.lit("Y")})
    )

    join_keys = ["feed_id", "src_sys_cd", "site_id", "tier"]
    value_columns = ("retn_typ", "retn_val", "tbl_nm", "purge_flg")
    is_matched = F.col("wanted").isNotNull()
    existing = (
        policies.join(
            defaults.select(*join_keys, F.struct(*value_columns).alias("wanted")),
            join_keys,
            "left",
        )
        .withColumns(
            {
                name: F.when(is_matched, F.col("wanted")[name]).otherwise(F.col(name))
                for name in value_columns
            }
        )
        .withColumns(
            {
                "prior_purge_id": F.col("purge_id"),
                "action": F.when(is_matched, "updated").otherwise("kept"),
            }
        )
    )
    new_policies = with_position(
        defaults.join(policies, join_keys, "left_anti"), join_keys
    )
    max_id = policies.select(F.coalesce(F.max("purge_id"), F.lit(0))).scalar()
    inserted = new_policies.withColumns(
        {"purge_id": max_id + F.col("position"), "action": F.lit("inserted")}
    )
    merged = existing.unionByName(inserted, allowMissingColumns=True)
    return journal.append(
        merged.select("purge_id", "prior_purge_id", *policies.columns[1:], "action")
    ).rows


def write_curated_formats(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    storages: Sequence[Storage] = STORAGES,
) -> DataFrame:
    """Write the ledger in each format and codec under ``copies/``, then read it back and summarize it per site."""
    descriptions = {
        field.column: field.description
        for field in read_feed(spark, tables, LEDGER).fields
    }
    ledger = with_comments(read_table(spark, tables, LEDGER), descriptions)
    copies_dir = (lake or Lake(spark)).root / "copies"
    suffix = uuid.uuid4().hex[:8]

    def write_copy(storage: Storage) -> DataFrame:
        name = f"{LEDGER}_{storage.name}_{suffix}"
        return storage.write(ledger, (copies_dir / name).path, name).withColumn(
            "storage", F.lit(storage.name)
        )

    read_back = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(write_copy, storage) for storage in storages]),
    )
    run_stats = read_back.groupBy("storage", *SITE_DATE_RUN).agg(
        F.count(F.lit(1)).alias("row_count"),
        sum_or_zero("amount", AMOUNT_TOTAL_TYPE).alias("amount_total"),
        F.count_if(F.col("narrative").isNull()).alias("null_narratives"),
        F.coalesce(F.sum(F.length("narrative")), F.lit(0)).alias("narrative_chars"),
    )
    return run_stats.groupBy("storage", "site_id").agg(
        F.sum("row_count").alias("row_count"),
        F.countDistinct("biz_dt").alias("biz_dates"),
        F.countDistinct("proc_instance_id").alias("runs"),
        *[
            F.sum(name).alias(name)
            for name in ("amount_total", "null_narratives", "narrative_chars")
        ],
    )


def _get_or_create_table(
    lake: Lake, tables: Tables, name: str, partition_by: Sequence[str]
) -> Table:
    """Return the named lake table, falling back to a copy of the input table created on first use."""
    for table in (lake.table(name), lake.table(f"{name}.by_{partition_by[-1]}")):
        if table.exists() and not table.history().isEmpty():
            return table
    return lake.store(table.name, read_table(lake.spark, tables, name), partition_by)


def _dates_with_completed_stage(
    spark: SparkSession, tables: Tables, stage_id: int
) -> DataFrame:
    """Return each feed, site and date for which at least one run completed the given stage successfully."""
    completed_stages = read_table(spark, tables, "stage_log").where(
        f"stage_id = {stage_id} AND status = 'S'"
    )
    runs = read_table(spark, tables, "run_log").where("site_id IS NOT NULL")
    return (
        runs.join(completed_stages, "proc_instance_id", "left_semi")
        .select(*FEED_SITE_DATE)
        .distinct()
    )
