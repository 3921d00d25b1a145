"""Jobs that maintain the business date of every source system, site and frequency.

The lake stores the calendar as snapshots, initialized from the ``business_calendar`` table. Each job atomically
writes a full snapshot and returns it. Holidays are flagged, never skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import is_registered, explode_site_ids
from tallydock.columns import RUN_ID
from tallydock.functions.text import is_blank
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.sources.tables import Tables, read_table

CALENDAR_KEY = ("src_sys_cd", "site_id", "freq_cd")
PERIOD_FREQUENCIES = ("M", "Q", "Y")


def roll_daily_calendar(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Advance the daily dates by one day, then flag every row whose current date is a holiday."""

    def roll(calendar_df: DataFrame) -> DataFrame:
        updates = {
            "prev_biz_dt": F.col("curr_biz_dt"),
            "curr_biz_dt": F.date_add("curr_biz_dt", 1),
            "next_biz_dt": F.date_add("next_biz_dt", 1),
        }
        return _update(calendar_df, _match_condition(freq_cd="D"), updates).withColumn(
            "proc_flg", _process_flag("curr_biz_dt")
        )

    return _rewrite_calendar(spark, tables, lake, roll)


def roll_monthly_calendar(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    site_id: str | None = None,
    today: date = date(2024, 3, 31),
) -> DataFrame:
    """Advance monthly dates to the daily date of their source and site, or to ``today`` if there is no daily row."""

    def roll(calendar_df: DataFrame) -> DataFrame:
        daily_df = calendar_df.where("freq_cd = 'D'").select(
            "src_sys_cd", "site_id", F.struct("curr_biz_dt").alias("daily")
        )
        new_date = F.when(F.col("daily").isNull(), F.lit(today)).otherwise(
            F.col("daily.curr_biz_dt")
        )
        joined_df = calendar_df.join(daily_df, ["src_sys_cd", "site_id"], "left")
        return _update(
            joined_df,
            _match_condition(freq_cd="M", site_id=site_id),
            _start_period(new_date),
        ).drop("daily")

    return _rewrite_calendar(spark, tables, lake, roll)


def advance_business_dates(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    source_system: str | None = None,
    site_id: str | None = None,
    frequency: str | None = None,
    today: date = date(2024, 4, 1),
) -> DataFrame:
    """Advance matching daily rows to their next date, and matching monthly, quarterly and yearly rows to ``today``."""
    is_selected = _match_condition(
        src_sys_cd=source_system, site_id=site_id, freq_cd=frequency
    )

    def advance(calendar_df: DataFrame) -> DataFrame:
        daily_updates = {
            "prev_biz_dt": F.col("curr_biz_dt"),
            "curr_biz_dt": F.col("next_biz_dt"),
            "next_biz_dt": F.date_add("next_biz_dt", 1),
            "proc_flg": _process_flag("next_biz_dt"),
        }
        updated_df = _update(
            calendar_df, is_selected & _match_condition(freq_cd="D"), daily_updates
        )
        return _update(
            updated_df,
            is_selected & F.col("freq_cd").isin(*PERIOD_FREQUENCIES),
            _start_period(F.lit(today)),
        )

    return _rewrite_calendar(spark, tables, lake, advance)


def seed_calendar(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    today: date = date(2024, 4, 1),
) -> DataFrame:
    """Insert missing calendar rows for registered feeds, with ``today`` as the current date, flagged ``inserted``."""

    def seed(calendar_df: DataFrame) -> DataFrame:
        catalog_df = read_table(spark, in_force(tables, lake), "feeds")
        feeds_df = catalog_df.where(is_registered() & F.col("src_sys_cd").isNotNull())
        required_df = (
            feeds_df.select("src_sys_cd", explode_site_ids(), "freq_cd", "feed_state")
            .groupBy(*CALENDAR_KEY)
            .agg(F.expr("if(bool_or(feed_state = 'active'), 'Y', 'N') AS proc_flg"))
        )
        day_offsets = {"prev_biz_dt": -1, "curr_biz_dt": 0, "next_biz_dt": 1}
        inserts_df = required_df.join(
            calendar_df, [*CALENDAR_KEY], "left_anti"
        ).withColumns(
            {
                name: F.lit(today + timedelta(offset))
                for name, offset in day_offsets.items()
            }
            | {"inserted": F.lit(True)}
        )
        return calendar_df.withColumn("inserted", F.lit(False)).unionByName(
            inserts_df, allowMissingColumns=True
        )

    return _rewrite_calendar(spark, tables, lake, seed)


def derive_business_date(spark: SparkSession, tables: Tables) -> DataFrame:
    """Derive the effective business date of each run.

    A feed may override the run's date with a SQL expression over ``biz_dt`` or, failing that, a constant.
    The catalog has few distinct expressions, so each becomes a branch of a single CASE expression.
    """
    overrides_df = read_table(spark, tables, "feeds").select(
        "feed_id",
        "biz_dt_const",
        F.when(~is_blank("biz_dt_expr"), F.col("biz_dt_expr")).alias("expression"),
    )
    effective_date = F.coalesce("biz_dt_const", "biz_dt")
    for expression in sorted(
        {
            row["expression"]
            for row in overrides_df.select("expression").dropna().collect()
        }
    ):
        effective_date = F.when(
            F.col("expression") == expression, F.expr(expression).cast("date")
        ).otherwise(effective_date)
    basis = F.expr(
        "if(expression IS NULL, if(biz_dt_const IS NULL, 'run', 'constant'), 'expression')"
    )
    runs_df = read_table(spark, tables, "run_log").join(overrides_df, "feed_id", "left")
    return runs_df.select(
        RUN_ID,
        "feed_id",
        "biz_dt",
        effective_date.alias("effective_dt"),
        basis.alias("basis"),
    )


def is_holiday(date_col: str) -> Column:
    """Check whether ``date_col`` is one of the calendar row's holidays. The result is never null."""
    return F.coalesce(F.array_contains("holidays", F.col(date_col)), F.lit(False))


def _rewrite_calendar(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the transformed calendar as a new snapshot. Every snapshot flags its new rows as ``inserted``."""
    journal = (lake or Lake(spark)).journal("business_calendar")
    calendar_df = journal.current(read_table(spark, tables, "business_calendar"))
    updated_df = transform(calendar_df)
    inserted_sql = (
        "inserted" if "inserted" in updated_df.columns else "false AS inserted"
    )
    return (
        journal.append(updated_df.selectExpr(*calendar_df.columns, inserted_sql))
        .rows.select(updated_df.columns)
        .drop("holidays")
    )


def _update(
    calendar_df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update the rows matching ``condition``. As in SQL UPDATE, all new values are computed from the original row."""
    return calendar_df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _match_condition(**filters: str | None) -> Column:
    condition = F.lit(True)
    for name, value in filters.items():
        if value is not None:
            condition &= F.col(name) == value
    return condition


def _start_period(new_date: Column) -> dict[str, Column]:
    return {
        "prev_biz_dt": F.col("curr_biz_dt"),
        "curr_biz_dt": new_date,
        "next_biz_dt": F.lit(None).cast("date"),
    }


def _process_flag(date_col: str) -> Column:
    return F.when(is_holiday(date_col), "N").otherwise("Y")
