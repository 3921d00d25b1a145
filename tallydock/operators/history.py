"""Operators on history tables, which retain every run for each site and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.columns import SITE_DATE, SITE_DATE_RUN
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import materialize

# Warehouse load action per policy when the requested date has no rows and lookback, if allowed, finds none either.
EMPTY_DATE_ACTIONS = {
    "NORMAL": "empty_target",
    "FAIL": "fail",
    "SKIP": "skip",
    "PREVIOUS": "skip",
    "PREVIOUS_THEN_FAIL": "fail",
}
LOOKBACK_POLICIES = ("PREVIOUS", "PREVIOUS_THEN_FAIL")


def latest_runs(df: DataFrame) -> DataFrame:
    """Return the maximum ``proc_instance_id`` for each site and date."""
    runs = df.select(*SITE_DATE_RUN).distinct()
    return runs.groupBy(*SITE_DATE).agg(
        F.max("proc_instance_id").alias("proc_instance_id")
    )


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows that belong to the given ``runs``."""
    return join_lookup(df, materialize(runs), SITE_DATE_RUN, "left_semi").select(
        *df.columns
    )


def latest_run_rows(df: DataFrame) -> DataFrame:
    """Return all rows from the latest run for each site and date."""
    return filter_by_runs(df, latest_runs(df))


def run_totals(df: DataFrame, *metrics: Column) -> DataFrame:
    """Aggregate ``row_count`` and any additional ``metrics`` by site, date and run."""
    return df.groupBy(*SITE_DATE_RUN).agg(
        F.count(F.lit(1)).alias("row_count"), *metrics
    )


def is_latest_run() -> Column:
    """Return whether a row of :func:`run_totals` is the latest run for its site and date."""
    return F.col("proc_instance_id") == F.max("proc_instance_id").over(
        Window.partitionBy(*SITE_DATE)
    )


def resolve_dates(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each request (``site_id``, ``requested_dt``, ``policy``) to a snapshot using an as-of join.

    ``snapshots`` has one row per site and non-empty ``biz_dt``. Each request gets an ``action`` (load,
    empty_target, skip or fail) and, for load, the matching snapshot as the struct ``source``. Requests and
    snapshots are unioned into one timeline per site, so window size is bounded by the number of dates.
    """
    sources = snapshots.select(
        "site_id", F.struct(*snapshots.drop("site_id").columns).alias("source")
    )
    timeline = requests.unionByName(sources, allowMissingColumns=True)
    window = Window.partitionBy("site_id").orderBy(
        F.coalesce("requested_dt", "source.biz_dt")
    )
    as_of_df = timeline.withColumn(
        "source", F.last("source", ignorenulls=True).over(window)
    ).where("policy IS NOT NULL")

    is_usable = (F.col("source.biz_dt") == F.col("requested_dt")) | F.col(
        "policy"
    ).isin(*LOOKBACK_POLICIES)
    fallback = F.create_map(
        *[F.lit(item) for pair in EMPTY_DATE_ACTIONS.items() for item in pair]
    )[F.col("policy")]
    resolved_df = as_of_df.withColumn("source", F.when(is_usable, F.col("source")))
    return resolved_df.withColumn(
        "action", F.when(F.col("source").isNotNull(), "load").otherwise(fallback)
    )
