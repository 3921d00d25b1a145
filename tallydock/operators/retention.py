"""Apply retention policies to determine which business dates of a table to keep.

The windows here operate on distinct dates, so their size is bounded by the number of dates, not the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RETENTION_KEY = ("feed_id", "site_id")


def current_policies(policies: DataFrame, tier: str) -> DataFrame:
    """Return the active ``tier`` policy with the highest ``purge_id`` for each feed and site."""
    return latest_active_policies(
        policies.where(F.col("tier") == tier), "tbl_type", "retn_val", "roll_val"
    )


def latest_active_policies(policies: DataFrame, *columns: str) -> DataFrame:
    latest_policy = F.max_by(F.struct(*columns), "purge_id").alias("policy")
    return (
        policies.where("purge_flg = 'Y'")
        .groupBy(*RETENTION_KEY)
        .agg(latest_policy)
        .select(*RETENTION_KEY, "policy.*")
    )


def keep_generations(
    dates: DataFrame, policies: DataFrame, default: int = -1
) -> DataFrame:
    """Rank dates per feed and site as ``generation``, newest first, and flag the top ``retn_val`` as ``kept``.

    Generations count dates that are present, not calendar days. ``default`` is used when ``retn_val``
    is null, and a negative limit retains all dates.
    """
    limit = F.coalesce("retn_val", F.lit(default))
    is_retained = (limit < 0) | (F.col("generation") <= limit)
    return _with_generation(dates, policies).select(
        *dates.columns, "generation", is_retained.alias("kept")
    )


def keep_month_ends(dates: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each date of a feed and site a retention ``decision``: recent, spared, month_end, drop or no_policy.

    A transaction table (TXN) retains its latest ``retn_val`` dates. A master table (MR) retains its latest
    ``roll_val`` dates; if at most ``retn_val`` older dates remain, they are retained as ``spared``. Otherwise,
    older dates in the same month as the oldest recent date are dropped, and only the last date of each of
    the preceding ``retn_val`` months with data is retained.
    """
    month = F.trunc("biz_dt", "month")
    is_month_end = (F.col("generation") - 1 > F.col("roll_val")) & (
        month != F.lag(month).over(_newest_first())
    )
    ranked_df = _with_generation(dates, policies).withColumns(
        {
            "dates": F.count(F.lit(1)).over(Window.partitionBy(*RETENTION_KEY)),
            "ends_month": is_month_end,
        }
    )
    decision_sql = """CASE
        WHEN tbl_type = 'TXN' AND retn_val >= 0 THEN if(generation <= retn_val, 'recent', 'drop')
        WHEN tbl_type = 'MR' AND retn_val >= 0 AND roll_val >= 0 THEN CASE
            WHEN generation <= roll_val THEN 'recent'
            WHEN dates - roll_val <= retn_val THEN 'spared'
            WHEN ends_month AND months_back <= retn_val THEN 'month_end'
            ELSE 'drop' END
        ELSE 'no_policy' END AS decision"""
    month_ranked_df = ranked_df.withColumn(
        "months_back", F.count_if("ends_month").over(_newest_first())
    )
    return month_ranked_df.selectExpr(*dates.columns, decision_sql)


def _with_generation(dates: DataFrame, policies: DataFrame) -> DataFrame:
    return dates.join(policies, [*RETENTION_KEY], "left").withColumn(
        "generation", F.row_number().over(_newest_first())
    )


def _newest_first() -> WindowSpec:
    return Window.partitionBy(*RETENTION_KEY).orderBy(F.desc("biz_dt"))
