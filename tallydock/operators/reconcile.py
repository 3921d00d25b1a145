"""Reconciliation checks that determine whether a load can be published.

The checks run on a table with one row per load, so one job can validate any number of loads. A load's
``outcome`` is null while it is pending, and otherwise ``ok`` or the name of the check it failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed, case_by_feed_sql, feed_matches, feed_setting
from tallydock.functions.numbers import (
    truncate_to_cents_sql,
    exact_sum_sql,
    exceeds_scale_sql,
    round_half_up_sql,
    totals_differ_sql,
)
from tallydock.functions.sql import let_sql, named

OK = "ok"
WAIVABLE_CHECKS = ("date", "threshold", "count", "total", "digest")


def init_outcomes(loads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Initialize each load with a null ``outcome``, its feed's ``waivers`` and an empty ``waived`` array."""
    empty_array = F.array().cast("array<string>")
    return loads.withColumns(
        {
            "outcome": F.lit(None).cast("string"),
            "waivers": feed_waivers(feeds),
            "waived": empty_array,
        }
    )


def feed_waivers(feeds: Sequence[Feed]) -> Column:
    """Return the ``waived_checks`` of each row's feed, restricted to ``WAIVABLE_CHECKS``."""
    return feed_setting(
        feeds,
        lambda feed: [name for name in WAIVABLE_CHECKS if name in feed.waived_checks],
        "array<string>",
    )


def apply_checks(
    loads: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Run named checks, in order, on the pending loads. A check whose condition is null passes.

    The first failure that is not among the load's ``waivers`` becomes its ``outcome``. Waived
    failures before it are added to ``waived``.
    """
    failed_checks = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    checked_df = loads.withColumn("failed", failed_checks).selectExpr(
        "*", "get(array_except(failed, waivers), 0) AS fatal"
    )
    waived_failures_sql = (
        "slice(failed, 1, coalesce(array_position(failed, fatal) - 1, size(failed)))"
    )
    result_columns = {
        "waived": F.expr(
            f"if(outcome IS NULL, array_union(waived, {waived_failures_sql}), waived)"
        ),
        "outcome": F.expr("coalesce(outcome, fatal)"),
    }
    return checked_df.withColumns(result_columns).drop("failed", "fatal")


def exceeds_threshold(
    error_count: Column, row_count: Column, threshold: Column
) -> Column:
    """Return whether ``error_count`` strictly exceeds ``threshold``.

    A threshold below 1 is treated as a fraction of ``row_count``.
    """
    return (error_count > 0) & (
        error_count > F.when(threshold < 1, threshold * row_count).otherwise(threshold)
    )


def feed_threshold(feeds: Sequence[Feed]) -> Column:
    return feed_setting(feeds, lambda feed: str(feed.error_threshold), "string").cast(
        "decimal(16,8)"
    )


def with_load_metrics(
    loads: DataFrame, staged_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Add row counts and totals from ``staged_df`` to each pending load.

    A load fails with ``overflow`` if its total does not fit in 38 digits. Values are never rounded, so it also
    fails that way if its total field is a string with more decimal places than the scale of the sum.
    """

    def build_total_sql(feed: Feed) -> str:
        amount = f"if(valid AND scale = {feed.total_scale}, total, NULL)"
        sum_sql = exact_sum_sql(amount, feed.total_scale)
        exceeds_scale = (
            "false"
            if feed.rule(feed.total_field)
            else f"bool_or({exceeds_scale_sql(amount, feed.total_scale)})"
        )
        return f"if({exceeds_scale}, NULL, {sum_sql})"

    feeds_with_total = [feed for feed in feeds if feed.total_field]
    with_scale_df = staged_df.withColumn(
        "scale", feed_setting(feeds_with_total, lambda feed: feed.total_scale, "int")
    )
    metrics_df = with_scale_df.groupBy("feed_id", "proc_instance_id").agg(
        *named(
            good="count_if(valid)",
            bad="count_if(NOT valid)",
            amounts="count_if(valid AND total IS NOT NULL)",
        ),
        *named(
            good_total=case_by_feed_sql(feeds_with_total, build_total_sql, "string")
        ),
    )
    result_columns = {
        "rows_input": F.expr("if(outcome IS NULL, coalesce(good + bad, 0), NULL)"),
        "loaded_rows": F.expr("if(outcome IS NULL, coalesce(good, 0), NULL)"),
        "rejected_rows": F.expr("if(outcome IS NULL, coalesce(bad, 0), NULL)"),
        "loaded_total": F.when(
            feed_matches(feeds_with_total) & F.isnull("outcome"),
            F.expr("if(amounts > 0, good_total, '0')"),
        ),
        "outcome": F.expr(
            "coalesce(outcome, if(amounts > 0 AND good_total IS NULL, 'overflow', NULL))"
        ),
    }
    joined_df = loads.join(metrics_df, ["feed_id", "proc_instance_id"], "left")
    return joined_df.withColumns(result_columns).drop(
        "good", "bad", "amounts", "good_total"
    )


def reconcile_declared(loads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Check each load's reject threshold, row count and total against the sender's declared values.

    A declared count may include the header and trailer. Totals are compared only when no rows were rejected.
    The loaded total is truncated to cents for a control file, or rounded to the declared scale for a trailer.
    """

    def build_mismatch_sql(feed: Feed) -> str:
        if feed.control == "C":
            return totals_differ_sql(
                truncate_to_cents_sql("loaded_total"),
                "declared_total",
                feed.total_scale,
            )
        rounded_sql = round_half_up_sql(
            "loaded_total", feed.total_scale, "declared_scale"
        )
        return let_sql(
            totals_differ_sql("rounded", "declared_total", feed.total_scale),
            rounded=rounded_sql,
        )

    return apply_checks(
        loads,
        {
            "threshold": exceeds_threshold(
                F.col("rejected_rows"), F.col("declared_rows"), feed_threshold(feeds)
            ),
            "count": F.expr(
                "NOT (declared_rows <=> rows_input OR declared_rows <=> rows_input + 2)"
            ),
            "total": (F.col("rejected_rows") == 0)
            & F.expr(case_by_feed_sql(feeds, build_mismatch_sql, "boolean")),
        },
    )


def accept_remaining(loads: DataFrame) -> DataFrame:
    """Set ``outcome`` to ``ok`` for all loads that are still pending."""
    return loads.withColumn("outcome", F.coalesce("outcome", F.lit(OK)))
