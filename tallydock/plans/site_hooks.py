"""File loads with hooks configured per feed and site in the ``feed_hooks`` table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches
from tallydock.columns import FEED_SITE_DATE
from tallydock.functions.sql import map_lookup_sql
from tallydock.lake.feed_tables import STAGING, read_typed
from tallydock.lake.runs import RunLog, select_run_columns
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.operators.joins import join_lookup
from tallydock.operators.replacements import read_replacements
from tallydock.operators.running import line_block
from tallydock.operators.standardize import to_typed
from tallydock.plans.attachments import can_route, routed_references
from tallydock.plans.landing_area import load_landing, run_document_hook
from tallydock.runtime.scratch import materialize
from tallydock.sources.documents import STORE_KEY_COLUMNS, with_stored_content
from tallydock.sources.flat_files import is_flat
from tallydock.sources.landing import SELECT_ALL, Landing, Selection, open_landing
from tallydock.sources.tables import Tables, read_table

_LATEST_SETTING_SQL = """max_by(struct(
    if(upper(prepare_flg) = 'Y', coalesce(prepare_hook, ''), NULL) AS prepare_hook, document_hook), hook_id) AS hooks"""
_HOOK_RESULT_SCHEMA = "file_id bigint, document_state string, indexed_documents bigint"


def apply_feed_hooks(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load header/trailer files for each feed and site in ``feed_hooks``, using its latest hook configuration.

    A prepare hook is enabled only if its flag is Y. An enabled hook that is null or unregistered blocks the site's
    loads. A document hook receives the routed documents of successfully loaded files from ``stored_documents``;
    its failure does not roll back the load.

    Returns one row per file with its status, ``text_chars`` (total length of the text values in its valid records)
    and ``document_state``: done, failed, or skipped if there was no hook or no documents to process.
    """
    lake, rules = lake or Lake(spark), read_replacements(
        read_table(spark, tables, "char_replacements")
    )
    hooks_by_site = selection.apply(read_table(spark, tables, "feed_hooks")).groupBy(
        "feed_id", "site_id"
    )
    settings = (
        hooks_by_site.agg(F.expr(_LATEST_SETTING_SQL))
        .select("feed_id", "site_id", "hooks.*")
        .collect()
    )

    def with_replacement_rules(feed: Feed) -> Feed:
        return replace(
            feed,
            replacements=tuple(r for r in rules if r.feed_id == feed.feed_id),
            document_hook=None,
        )

    landing = open_landing(
        spark,
        in_force(tables, lake),
        is_flat() & (F.col("ctrl_info") == "HT"),
        selection,
    )
    landing = _filter_by_sites(
        landing.file_by_file().redefine(with_replacement_rules), settings
    )
    for group in _group_by_hook(landing, settings, "prepare_hook"):
        load_landing(group, lake, options)

    hook_results = [
        _run_hook_on_stored_documents(
            group,
            feed,
            lake,
            selection.apply(read_table(spark, tables, "stored_documents")),
        )
        for group in _group_by_hook(landing, settings, "document_hook")
        for feed in group.feeds
        if feed.document_hook is not None and can_route(feed)
    ]
    document_status = reduce(
        DataFrame.unionByName,
        hook_results,
        spark.createDataFrame([], _HOOK_RESULT_SCHEMA).limit(0),
    )
    logged_runs = (
        RunLog(lake).runs()
        if RunLog(lake).exists()
        else select_run_columns(spark.range(0))
    )
    runs = logged_runs.join(landing.loads, "proc_instance_id", "left_semi").join(
        document_status, "file_id", "left"
    )
    return runs.join(
        _text_chars(lake, landing, selection), "file_id", "left"
    ).selectExpr(
        "file_id",
        *FEED_SITE_DATE,
        "outcome AS status",
        "loaded_rows",
        "rejected_rows",
        "try_cast(loaded_total AS decimal(38,4)) AS loaded_total",
        "if(loaded_rows IS NULL, NULL, coalesce(text_chars, 0)) AS text_chars",
        "coalesce(document_state, 'skipped') AS document_state",
        "coalesce(indexed_documents, 0) AS indexed_documents",
    )


def _filter_by_sites(landing: Landing, settings: list[Row]) -> Landing:
    sites_by_feed = defaultdict(list)
    for setting in settings:
        sites_by_feed[setting.feed_id].append(setting.site_id)
    filtered_landing = landing.only(lambda feed: feed.feed_id in sites_by_feed)
    return filtered_landing.where(
        f"array_contains({map_lookup_sql('feed_id', sites_by_feed, 'array<string>')}, site_id)"
    )


def _group_by_hook(
    landing: Landing, settings: list[Row], hook_type: str
) -> list[Landing]:
    """Group feeds and sites by their configured ``hook_type`` hook. Those without one form their own group."""
    groups = [
        _filter_by_sites(
            landing, [row for row in settings if row[hook_type] == hook]
        ).redefine(partial(replace, **{hook_type: hook}))
        for hook in {row[hook_type] for row in settings}
    ]
    return [group for group in groups if group.feeds and not group.loads.isEmpty()]


def _run_hook_on_stored_documents(
    landing: Landing, feed: Feed, lake: Lake, stored_documents: DataFrame
) -> DataFrame:
    """Run a feed's document hook once for all files, and count indexed documents per file with routed references."""
    loads = materialize(
        landing.loads.where(feed_matches([feed])).select("file_id", *FEED_SITE_DATE),
        "site_id",
        "biz_dt",
    )
    typed_df = join_lookup(
        read_typed(lake, feed),
        loads,
        ["file_id", "site_id", "biz_dt"],
        "left_semi",
        line_block(),
    )
    references = materialize(
        routed_references(typed_df, feed, "file_id").select(
            "file_id", *STORE_KEY_COLUMNS
        )
    )
    files = loads.frame.join(references.frame, "file_id", "left_semi")

    def invoke_hook(hook: Callable) -> DataFrame:
        hook_output = hook(
            with_stored_content(stored_documents, routed_references(typed_df, feed)),
            feed,
            lake,
        )
        indexed_df = (
            hook_output.where("state = 'indexed'")
            if "state" in hook_output.columns
            else hook_output
        )
        flagged_df = references.frame.join(
            indexed_df.selectExpr(*STORE_KEY_COLUMNS, "true AS indexed").distinct(),
            [*STORE_KEY_COLUMNS],
            "left",
        )
        indexed_counts = flagged_df.groupBy("file_id").agg(
            F.count("indexed").alias("indexed_documents")
        )
        return materialize(
            indexed_counts.withColumn("document_state", F.lit("done"))
        ).frame

    result = (
        run_document_hook(lake, feed, files, invoke_hook) if references.rows else None
    )
    return (
        files.selectExpr("file_id", "'failed' document_state", "0L indexed_documents")
        if result is None
        else result
    )


def _text_chars(lake: Lake, landing: Landing, selection: Selection) -> DataFrame:
    length_dfs = [lake.spark.range(0).selectExpr("id AS file_id", "id AS chars")]
    if lake.table(STAGING).exists():
        valid_df = selection.apply(lake.table(STAGING).read()).where("valid")
        for feed in landing.feeds:
            text_fields = [field for field in feed.fields if feed.rule(field) is None]
            length_sql = " + ".join(
                ["0L", *(f"length(`{field.column}`)" for field in text_fields)]
            )
            typed_df = to_typed(
                valid_df.where(feed_matches([feed])),
                feed,
                after=["file_id"],
                fields=text_fields,
            )
            length_dfs.append(typed_df.selectExpr("file_id", length_sql))
    return (
        reduce(DataFrame.union, length_dfs)
        .groupBy("file_id")
        .agg(F.sum("chars").alias("text_chars"))
    )
