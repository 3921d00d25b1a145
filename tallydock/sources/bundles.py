"""Reader for tar bundles that contain files for several child feeds and are described by a manifest."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import feed_matches, feed_setting
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY
from tallydock.functions.sql import named
from tallydock.functions.text import normalize_spaces_sql, trim
from tallydock.operators.cells import split_cells, is_whole
from tallydock.operators.joins import join_lookup
from tallydock.operators.outline import join_file_lines
from tallydock.operators.reconcile import (
    apply_checks,
    exceeds_threshold,
    feed_threshold,
    init_outcomes,
    with_load_metrics,
)
from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.archives import UnpackedFiles
from tallydock.sources.containers import get_source_column, unpack_files
from tallydock.sources.landing import Landing, child_run_id
from tallydock.sources.openers import digest_of, tar_chunks
from tallydock.sources.reader import (
    PreparedLoads,
    Reader,
    repartition_by_feed_site_date,
)

# Maps each column name to the label of its line in the manifest.
MANIFEST_LABELS = {
    "data_file": "Data-File",
    "digest": "MD5-Digest",
    "size": "File-Size",
    "count": "Record-Count",
}

# Bundles read by path are repartitioned into this many tasks per core to reduce skew from uneven file sizes.
TASKS_PER_CORE = 4


class BundleReader(Reader):
    """Loads a bundle's child feeds atomically: either all are loaded or none are.

    Each manifest is one load, with ``file_nm`` set to the bundle it references. The failure outcomes are absent,
    digest, unreadable, child (a member is missing, malformed or over its error threshold) and count (the counted
    child's valid record count differs from the manifest). Each child gets a run with the bundle's outcome.
    """

    def prepare(self, landing: Landing) -> PreparedLoads:
        manifests = materialize(_read_manifests(landing), "bundle_id")
        unpacked = UnpackedFiles(
            _verify_bundle_contents(manifests, landing), tar_chunks
        )

        expected_member_count = feed_setting(
            landing.feeds, lambda bundle: len(landing.children_of(bundle)), "int"
        )
        failure_conditions = {
            "absent": F.col("bundle_id").isNull(),
            "digest": ~F.col("intact"),
            "unreadable": ~F.col("readable"),
            "child": (F.col("members") < expected_member_count) | F.col("misshapen"),
        }
        manifests_with_findings = manifests.frame.join(
            _findings(unpacked, landing), "file_id", "left"
        )
        loads = materialize(apply_checks(manifests_with_findings, failure_conditions))

        lines = join_file_lines(
            route_to_child_feeds(unpacked.lines(), landing),
            loads.where("outcome IS NULL").select("file_id"),
        )
        record_columns = {
            "cells": split_cells(normalize_spaces_sql("line"), landing.children),
            "proc_instance_id": child_run_id(),
        }
        return PreparedLoads(
            loads.frame,
            repartition_by_feed_site_date(lines).withColumns(record_columns),
        )

    def judge(self, landing: Landing, loads: DataFrame, staged: DataFrame) -> DataFrame:
        child_runs = landing.with_child_runs(loads).where("bundle_run IS NOT NULL")
        child_metrics = with_load_metrics(child_runs, staged, landing.children)
        counted_children = [
            child
            for child in landing.children
            if child.feed_id in {feed.counted_child for feed in landing.feeds}
        ]
        over_threshold = exceeds_threshold(
            F.col("rejected_rows"),
            F.col("rows_input"),
            feed_threshold(landing.children),
        )
        count_columns = ("rows_input", "loaded_rows", "rejected_rows")
        bundle_totals = child_metrics.groupBy(
            F.col("bundle_run").alias("proc_instance_id")
        ).agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.bool_or(over_threshold | (F.col("outcome") == "overflow")).alias(
                "too_dirty"
            ),
            F.sum(F.when(feed_matches(counted_children), F.col("loaded_rows"))).alias(
                "main_rows"
            ),
        )
        bundles = apply_checks(
            loads.drop(*count_columns).join(bundle_totals, "proc_instance_id", "left"),
            {
                "child": F.col("too_dirty"),
                "count": F.expr("NOT declared_rows <=> main_rows"),
            },
        )
        outcomes = bundles.select(
            F.col("proc_instance_id").alias("bundle_run"), "outcome"
        )
        return bundles.unionByName(
            child_metrics.drop("outcome").join(outcomes, "bundle_run"),
            allowMissingColumns=True,
        )


def route_to_child_feeds(members: DataFrame, landing: Landing) -> DataFrame:
    """Assign each row to the child feed whose file name matches its ``member``, dropping unmatched rows."""
    feed_id_by_file_name = feed_setting(
        landing.feeds,
        lambda bundle: {
            child.file_name: child.feed_id
            for child in landing.children_of(bundle)
            if child.file_name
        },
        "map<string, string>",
    )
    return members.withColumn("feed_id", feed_id_by_file_name[F.col("member")]).where(
        "feed_id IS NOT NULL"
    )


def _findings(unpacked: UnpackedFiles, landing: Landing) -> DataFrame:
    """Summarize each bundle: ``intact``, ``readable``, child ``members`` count, ``misshapen`` (any malformed line)."""
    lines = route_to_child_feeds(unpacked.lines(), landing)
    finding_dfs = [
        unpacked.files().select("file_id", "intact", "readable"),
        route_to_child_feeds(unpacked.members(), landing).select("file_id", "member"),
        lines.where(~is_whole("line", landing.children)).select("file_id", "line_no"),
    ]
    all_findings = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), finding_dfs
    )
    return all_findings.groupBy("file_id").agg(
        *named(intact="bool_and(intact)", readable="bool_and(readable)"),
        *named(members="count(member)", misshapen="count(line_no) > 0"),
    )


def _read_manifests(landing: Landing) -> DataFrame:
    """Return one load per manifest, with its declared values and the ``bundle_id`` of the latest file it names."""
    lines = join_file_lines(landing.lines, landing.deliveries.select("file_id"))
    value = trim(F.regexp_extract("line", "(?s):(.*)", 1))
    manifest_fields = lines.groupBy("file_id").agg(
        *[
            F.max_by(
                value, F.when(F.col("line").startswith(label), F.col("line_no"))
            ).alias(name)
            for name, label in MANIFEST_LABELS.items()
        ]
    )
    files_by_name = landing.in_folder("data").frame.groupBy(
        *FEED_SITE_DATE, F.col("file_name").alias("data_file")
    )
    latest_bundles = files_by_name.agg(F.max("file_id").alias("bundle_id"))
    joined = landing.loads.join(manifest_fields, "file_id", "left").join(
        latest_bundles, [*FEED_SITE_DATE, "data_file"], "left"
    )
    run_fields = {
        "file_nm": F.col("data_file"),
        "declared_rows": F.col("count").try_cast("bigint"),
    }
    return init_outcomes(joined, landing.feeds).withColumns(run_fields)


def _verify_bundle_contents(manifests: BoundedFrame, landing: Landing) -> DataFrame:
    """Flag bundles as ``intact`` if MD5 and size match the manifest. Unwaived failures get a null content or path."""
    source_column = get_source_column(landing.files)
    bundles = landing.in_folder("data").frame.selectExpr(
        "file_id AS bundle_id", source_column
    )
    manifest_lookup = manifests.select(
        "bundle_id", "file_id", *LOAD_KEY, "digest", "size", "waivers"
    )
    matched_bundles = join_lookup(
        bundles, manifest_lookup, ["bundle_id"], spread=F.col("bundle_id")
    )
    if source_column == "path":
        max_partitions = TASKS_PER_CORE * landing.spark.sparkContext.defaultParallelism
        repartitioned = matched_bundles.repartition(
            max(min(manifests.rows, max_partitions), 1)
        )
        with_checksums = unpack_files(
            repartitioned,
            digest_of,
            "path string, md5 string, length bigint",
            source=source_column,
        )
    else:
        with_checksums = matched_bundles.withColumns(
            {"md5": F.md5(source_column), "length": F.length(source_column)}
        )
    verified = with_checksums.withColumn(
        "intact", F.expr("(md5 = digest AND length = try_cast(size AS bigint)) IS TRUE")
    )
    loadable_source_sql = f"if(intact OR array_contains(waivers, 'digest'), {source_column}, NULL) AS {source_column}"
    return verified.selectExpr("file_id", *LOAD_KEY, "intact", loadable_source_sql)
