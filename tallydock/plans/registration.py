"""Jobs that register feed definitions in a lake, including for feeds that already have data.

Registration takes complete definitions and diffs them against the stored ones. In one atomic step it activates the new
catalogue, saves the old rows to the audit tables, and archives the typed, staged, rejected and dumped rows of every
feed whose record layout or types changed, in tables named ``<table>.until_<time>``. No files are moved. Those feeds
start empty, and stored views and SQL names are updated to the new definitions. If interrupted, rerun the registration.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import (
    DefinitionError,
    Feed,
    feed_id_in_sql,
    feed_matches,
    is_registered,
    read_feeds,
)
from tallydock.functions.format_names import with_date_patterns
from tallydock.lake import feed_tables
from tallydock.lake.catalogue import CATALOGUE, audit_table, stage_catalogue_update
from tallydock.lake.sql_catalog import SqlCatalog
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.lake.views import load_view_definitions
from tallydock.plans.feed_views import define_feed_views
from tallydock.plans.registry import audit_field_catalog
from tallydock.plans.sql_access import define_sql_names
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.sources.tables import Tables, conform_to_schema, has_table, read_table

_MOVES_SCHEMA = pa.schema(
    dict.fromkeys(("feed_id", "tbl_nm", "set_aside_as"), pa.string())
)
_VERDICTS_SCHEMA = pa.schema(
    {
        "feed_id": pa.string(),
        "accepted": pa.bool_(),
        "violations": pa.list_(pa.string()),
    }
)

_Catalogue = Mapping[str, DataFrame]


def register_feeds(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    definitions: Tables | None = None,
) -> DataFrame:
    """Replace the lake's active catalogue with the ``feeds`` and ``feed_fields`` in ``definitions``.

    Either table may be omitted. If the tables of a new or changed feed cannot be created, nothing changes. Returns one
    row per feed and archived table.
    """
    lake = lake or Lake(spark)
    stored, submitted = _read_stored_and_submitted(lake, tables, definitions)
    return spark.createDataFrame(
        pa.Table.from_pylist(_register(lake, tables, stored, submitted), _MOVES_SCHEMA)
    )


def submit_feeds(
    spark: SparkSession,
    tables: Tables,
    lake: Lake | None = None,
    definitions: Tables | None = None,
) -> DataFrame:
    """Validate each feed in ``definitions`` independently and register those that pass. Other feeds are unchanged.

    A feed consists of its ``feeds`` row and all its ``feed_fields``. Any feed, including a draft, is rejected for an
    ``audit_field_catalog`` violation (though named date formats are allowed), for a ``repeated_id`` or
    ``foreign_field_id``, or if its tables cannot be created. Returns one row per submitted feed, with its
    ``violations``.
    """
    lake = lake or Lake(spark)
    stored, submitted = _read_stored_and_submitted(lake, tables, definitions)
    violations = defaultdict(set)
    for feed_id, violation in _violations(stored, submitted).distinct().collect():
        violations[feed_id].add(violation)
    for feed in _changed_feeds(lake, _definitions(stored), submitted):
        try:
            feed.check()
        except DefinitionError as error:
            violations.setdefault(feed.feed_id, {str(error)})

    feed_ids = [
        feed_id
        for (feed_id,) in submitted["feeds"].select("feed_id").distinct().collect()
    ]
    is_accepted = F.expr(
        f"({feed_id_in_sql(sorted({*feed_ids} - {*violations}))}) IS TRUE"
    )
    _register(
        lake,
        tables,
        stored,
        {
            n: stored[n].where(~is_accepted).union(submitted[n].where(is_accepted))
            for n in CATALOGUE
        },
    )
    feed_errors = [sorted(violations.get(feed_id, ())) for feed_id in feed_ids]
    return spark.createDataFrame(
        pa.table(
            [feed_ids, [not errors for errors in feed_errors], feed_errors],
            schema=_VERDICTS_SCHEMA,
        )
    )


def report_catalog_audit(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """List every feed and field row changed or removed by a registration, with its prior values as ``old_<column>``.

    ``field_id`` is null for feed-level rows. ``old_<column>`` is null if the row's source table lacks that column.
    """
    lake = lake or Lake(spark)
    audit_columns = (
        "registration",
        "feed_id",
        "field_id",
        "action",
        "changed_columns",
        "audited_at",
    )
    fields, feeds = (
        df.withColumnsRenamed(
            {name: f"old_{name}" for name in df.columns if name not in audit_columns}
        )
        for df in (audit_table(lake, name).read() for name in ("feed_fields", "feeds"))
    )
    combined = fields.unionByName(feeds, allowMissingColumns=True)
    return combined.select(*audit_columns, *combined.drop(*audit_columns).columns)


def _read_stored_and_submitted(
    lake: Lake, tables: Tables, definitions: Tables | None
) -> tuple[_Catalogue, _Catalogue]:
    """Read the stored and submitted catalogues once each. Tables not submitted default to the stored version."""

    def read(source: Tables, name: str) -> DataFrame:
        return materialize(
            conform_to_schema(read_table(lake.spark, source, name), name)
        ).frame

    submitted_names = [
        name for name in CATALOGUE if has_table(lake.spark, definitions or {}, name)
    ]
    stored_readers = [partial(read, in_force(tables, lake), name) for name in CATALOGUE]
    dfs = run_concurrently(
        lake.spark,
        [
            *stored_readers,
            *(partial(read, definitions, name) for name in submitted_names),
        ],
    )
    stored = dict(zip(CATALOGUE, dfs))
    return stored, stored | dict(zip(submitted_names, dfs[len(CATALOGUE) :]))


def _violations(stored: _Catalogue, submitted: _Catalogue) -> DataFrame:
    feeds = submitted["feeds"]
    fields = submitted["feed_fields"]
    audit_results = audit_field_catalog(
        fields.sparkSession,
        {"feed_fields": with_date_patterns(fields, kept_as_sent=())},
    )
    duplicates = fields.join(
        fields.groupBy("field_id").count().where("count > 1"), "field_id"
    ).select("feed_id")
    duplicates = duplicates.union(
        feeds.groupBy("feed_id").count().where("count > 1").select("feed_id")
    )
    fields_with_owner = fields.join(
        stored["feed_fields"].selectExpr("field_id", "feed_id AS owner"), "field_id"
    )
    owner_conflicts = fields_with_owner.where("owner != feed_id").selectExpr(
        "feed_id", "'foreign_field_id'"
    )
    return (
        audit_results.select("feed_id", "violation")
        .union(duplicates.selectExpr("feed_id", "'repeated_id'"))
        .union(owner_conflicts)
    )


def _register(
    lake: Lake, tables: Tables, stored: _Catalogue, submitted: _Catalogue
) -> list[dict[str, str]]:
    stored_feeds = _definitions(stored)
    changed = _changed_feeds(lake, stored_feeds, submitted)
    for feed in changed:
        feed.check()

    to_archive = [
        previous
        for feed in changed
        if (previous := stored_feeds.get(feed.feed_id))
        and lake.table(previous.table).exists()
    ]
    archive_records, archive_changes = (
        _plan_table_archival(lake, to_archive) if to_archive else ([], [])
    )
    lake.publish(*stage_catalogue_update(lake, stored, submitted), *archive_changes)
    to_reset = [feed for feed in changed if lake.table(feed.table).exists()]
    run_concurrently(
        lake.spark, [partial(_reset_feed_table, lake, feed) for feed in to_reset]
    )
    _redefine_views(lake, tables)
    return archive_records


def _definitions(catalogue: _Catalogue) -> dict[str, Feed]:
    feeds = read_feeds(
        catalogue["feeds"].where(is_registered()), catalogue["feed_fields"]
    )
    return {feed.feed_id: feed for feed in feeds if feed.fields}


def _changed_feeds(
    lake: Lake, stored_feeds: dict[str, Feed], submitted: _Catalogue
) -> list[Feed]:
    """Return the feeds that are new or changed.

    Table schemas are also compared, since that is the only way to detect in-place edits to the catalogue.
    """

    def is_unchanged(feed: Feed) -> bool:
        version_matches = (
            feed.feed_id in stored_feeds
            and feed.version == stored_feeds[feed.feed_id].version
        )
        return version_matches and (
            not lake.table(feed.table).exists()
            or feed_tables.matches_table_schema(lake, feed)
        )

    return [feed for feed in _definitions(submitted).values() if not is_unchanged(feed)]


def _plan_table_archival(
    lake: Lake, feeds: list[Feed]
) -> tuple[list[dict[str, str]], list[DataFrame]]:
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    records = []
    changes = []
    shared_tables = [
        (name, feeds, feed_matches(feeds))
        for name in (feed_tables.STAGING, feed_tables.REJECTS, feed_tables.DUMP)
    ]
    for name, owners, predicate in (
        *((feed.table, [feed], "true") for feed in feeds),
        *shared_tables,
    ):
        if lake.table(name).exists():
            archive_table, change = lake.table(name).setting_aside(timestamp, predicate)
            records += [
                {
                    "feed_id": feed.feed_id,
                    "tbl_nm": name,
                    "set_aside_as": archive_table.name,
                }
                for feed in owners
            ]
            changes.append(change)
    return records, changes


def _reset_feed_table(lake: Lake, feed: Feed) -> None:
    lake.table(feed.table).start_over(
        feed_tables.feed_schemas(feed).typed, feed_tables.typed_partition_columns(feed)
    )


def _redefine_views(lake: Lake, tables: Tables) -> None:
    if view_feed_ids := sorted(
        {view.feed_id for view in load_view_definitions(lake).values()}
    ):
        define_feed_views(lake.spark, tables, lake, feed_id_in_sql(view_feed_ids))
    if relations := SqlCatalog(lake).relations():
        relation_feed_ids = sorted(
            {relation.feed_id for relation in relations} - {None}
        )
        define_sql_names(
            lake.spark,
            tables,
            lake,
            feed_id_in_sql(relation_feed_ids),
            relations[0].database,
        )
