"""Tests that physical query plans scale to large inputs."""

import re
from dataclasses import replace
from datetime import date

import pytest

from tallydock.operators import running
from tallydock.plans import ledger, recovery, reports
from tallydock.sources.flat_files import repair_landing
from tests.helpers import LandedFile, assert_same_rows, make_landing, get_query_plan
from tests.test_repair import FEEDS


@pytest.fixture
def all_plans(spark, sample, monkeypatch):
    """Return a function that runs a job and concatenates the query plans of its result and intermediate writes."""
    df_class, plans = type(spark.range(0)), []
    original_observe = df_class.observe
    monkeypatch.setattr(
        df_class,
        "observe",
        lambda df, *args: plans.append(get_query_plan(df))
        or original_observe(df, *args),
    )
    return lambda job: "".join([get_query_plan(job(spark, sample)), *plans])


def test_latest_run_view_does_not_shuffle_table(spark, sample):
    plan = get_query_plan(ledger.latest_run_view(spark, sample))
    assert "hashpartitioning" not in plan and "narrative" not in plan


@pytest.mark.parametrize("job", [reports.report_failures, recovery.previous_run])
def test_plans_avoid_single_partition_python_udfs_and_cross_joins(all_plans, job):
    plans = all_plans(job)
    assert "Exchange" in plans and not re.search(
        "SinglePartition|Python|Cartesian|NestedLoop", plans
    )


def test_only_blocks_around_irregular_lines_are_repaired(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_LINES", 10)
    valid_lines = ["a|b|c"] * 44
    header_trailer_feed = replace(FEEDS["plain"], feed_id="framed", control="HT")
    files = [
        LandedFile(1, "framed", ["H", *valid_lines, "T"]),
        LandedFile(2, "plain", [*valid_lines, "", *valid_lines]),
        LandedFile(3, "quoted", [*valid_lines, 'a|"b', 'b"|c', *valid_lines]),
    ]
    repair_lines_df = repair_landing(
        make_landing(
            spark, [header_trailer_feed, FEEDS["plain"], FEEDS["quoted"]], files
        )
    ).loose.frame
    assert_same_rows(
        repair_lines_df.selectExpr("file_id", "line_no div 10").distinct(),
        [(2, 4), (2, 5), (3, 4), (3, 5)],
    )
