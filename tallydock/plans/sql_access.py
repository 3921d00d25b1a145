"""Jobs that register the lake's tables and protected views in the Spark SQL catalog."""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallydock.catalog import Feed, feed_id_in_sql
from tallydock.functions.numbers import MAX_PRECISION
from tallydock.functions.sql import literal
from tallydock.lake.sql_catalog import SqlCatalog
from tallydock.lake.sql_names import feed_relations, shared_relations
from tallydock.lake.store import Lake
from tallydock.operators.masking import SCOPES
from tallydock.plans.feed_views import protected_feeds
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.runtime.session import listing_in_few_tasks
from tallydock.sources.tables import Tables

_PROFILED_RELATIONS = {
    "typed": "typed",
    **{f"masked_{scope}": scope for scope in SCOPES},
}
_PROFILE_SCHEMA = """feed_id string, relation string, site_id string, biz_dt date, row_count bigint, run_count bigint,
    field_count int, filled bigint, total decimal(38,4)"""


def define_sql_names(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    condition: str = "layout IS NOT NULL",
    database: str = "lake",
) -> DataFrame:
    """Persist SQL table and view definitions for the feeds matching ``condition``, including feeds with no rows.

    See :mod:`tallydock.lake.sql_names` for the relations. Run ``enforce_field_policies`` when the lists of
    protected fields change. Returns all relations defined in the lake.
    """
    lake = lake or Lake(spark)
    relations = shared_relations(database)
    for feed, protection in protected_feeds(lake, tables, condition):
        relations += feed_relations(feed, protection, database)
    return (
        SqlCatalog(lake).define(relations).select("database", "name", "feed_id", "kind")
    )


def attach_lake(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    statement: str = "SHOW TABLES",
) -> DataFrame:
    """Register an existing lake's relations in this session, switch to their database, and run ``statement``.

    The relations reflect data published by this application or through a shared metastore. Attach again to
    pick up changes from any other job.
    """
    spark.catalog.setCurrentDatabase(SqlCatalog(lake or Lake(spark)).register())
    return spark.sql(statement)


def profile_sql_names(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Profile each feed's typed table and scoped masked views via SQL, registering missing relations first.

    Returns one row per feed, relation, site and date that has data, with row, run and data field counts, the
    number of non-null values (``filled``), and the ``total``, which is null unless its field is exposed unmasked.
    """
    lake = lake or Lake(spark)
    relations_by_feed = defaultdict(dict)
    catalog = SqlCatalog(lake)
    if not catalog.is_registered():
        catalog.register()
    for relation in catalog.relations():
        if relation.kind in _PROFILED_RELATIONS:
            relations_by_feed[relation.feed_id][
                _PROFILED_RELATIONS[relation.kind]
            ] = relation.qualified
    protections = dict(
        protected_feeds(lake, tables, feed_id_in_sql(list(relations_by_feed)))
    )

    def profile_feed(feed: Feed) -> DataFrame:
        measure_queries = []
        for label, name in relations_by_feed[feed.feed_id].items():
            has_total = feed.total_field and (
                label == "typed" or protections[feed].is_clear(feed.total_field.column)
            )
            measure_queries.append(
                _build_measures_sql(
                    feed, label, name, spark.table(name).columns, bool(has_total)
                )
            )
        return materialize(
            spark.sql(
                _build_profile_sql(
                    feed, measure_queries, spark.sparkContext.defaultParallelism
                )
            )
        ).frame

    with listing_in_few_tasks(spark):
        profiles = run_concurrently(
            spark, [partial(profile_feed, feed) for feed in protections]
        )
    return reduce(
        DataFrame.unionByName,
        profiles,
        spark.createDataFrame([], _PROFILE_SCHEMA).limit(0),
    )


def _build_measures_sql(
    feed: Feed, label: str, relation_name: str, columns: list[str], has_total: bool
) -> str:
    """Build the query for a relation's row-level measures. ``total`` is null only if the relation exposes none."""
    null_checks = [
        f"`{field.column}` IS NULL" for field in feed.fields if field.column in columns
    ]
    decimal_type = f"decimal({MAX_PRECISION},{feed.total_scale})"
    total_sql = (
        f"coalesce(try_cast(`{feed.total_field.column}` AS {decimal_type}), CAST(0 AS {decimal_type}))"
        if has_total
        else "NULL"
    )
    return f"""
        SELECT '{label}' AS relation, {len(null_checks)} AS field_count, site_id, biz_dt, proc_instance_id,
               size(array_remove(array({', '.join(['true', *null_checks])}), true)) AS filled,
               CAST({total_sql} AS {decimal_type}) AS total
        FROM {relation_name}"""


def _build_profile_sql(
    feed: Feed, measure_queries: list[str], num_partitions: int
) -> str:
    """Build one aggregation over a feed's relations, coalesced because each task reports metrics for every scan."""
    return f"""
        SELECT {literal(feed.feed_id)} AS feed_id, relation, site_id, biz_dt,
               count(*) AS row_count, count(DISTINCT proc_instance_id) AS run_count, field_count,
               sum(filled) AS filled, try_cast(sum(total) AS decimal(38,4)) AS total
        FROM (SELECT /*+ COALESCE({num_partitions}) */ * FROM ({' UNION ALL '.join(measure_queries)}))
        GROUP BY relation, field_count, site_id, biz_dt"""
