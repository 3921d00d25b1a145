"""Generate SQL table and view definitions from a feed definition.

For a feed with table ``t``, ``t`` is the typed table containing all runs. ``t_staging``, ``t_rejects`` and ``t_dump``
filter the shared text tables to that feed. Each view from :func:`tallydock.lake.views.feed_views` keeps its name, such
as ``t_masked``, and has a filtered variant per scope, such as ``t_masked_gd``.

A table published per run is a view over ``t__files`` and ``t__publications``, which should not be queried directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql.types import StringType, StructField, StructType

from tallydock.catalog import Feed
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY, LOADED_BY, RUN_ID
from tallydock.functions.sql import literal
from tallydock.functions.text import column_name
from tallydock.lake.feed_tables import (
    DUMP,
    REJECTS,
    STAGING,
    feed_schemas,
    typed_partition_columns,
)
from tallydock.lake.sql_catalog import ENTRY, FILES, PUBLICATIONS, RUN_FOLDER, Relation
from tallydock.lake.views import View, feed_views
from tallydock.operators.masking import SCOPES, ColumnProtection

_LINEAGE_DDL = "feed_id string, site_id string, biz_dt date, proc_instance_id string, file_id bigint, line_no bigint"
_CELLS_DDL = f"{_LINEAGE_DDL}, member string, cells array<string>, errors array<string>"
_SHARED_TABLES = {
    STAGING: (_CELLS_DDL, LOAD_KEY),
    REJECTS: (f"{_CELLS_DDL}, slot string", (*FEED_SITE_DATE, "slot")),
    DUMP: (f"{_LINEAGE_DDL}, dump_record string", LOAD_KEY),
}
_LOADED_BY_FIELD = StructField(
    LOADED_BY,
    StringType(),
    metadata={"comment": "Of a compacted row, the run that loaded it"},
)
_PUBLICATIONS_DDL = f"""(table_name string, key array<string>, holder string, batch_id string, {ENTRY} string)
    USING parquet PARTITIONED BY ({ENTRY})"""


def shared_relations(database: str) -> list[Relation]:
    """Return the relations for the staging, reject and dump tables shared by all feeds."""
    return [
        relation
        for table, (ddl, keys) in _SHARED_TABLES.items()
        for relation in _published_run_relations(
            database, table, None, "shared", StructType.fromDDL(ddl).fields, keys
        )
    ]


def feed_relations(
    feed: Feed, protection: ColumnProtection, database: str
) -> Iterator[Relation]:
    """Yield a feed's relations in dependency order. Field descriptions become column comments."""
    schemas = feed_schemas(feed)
    name = column_name(feed.table)

    def build_view(kind: str, columns: Sequence[StructField], query: str) -> Relation:
        return Relation(
            database,
            f"{name}_{kind}",
            feed.feed_id,
            kind,
            None,
            _view_definition(columns, query),
        )

    columns = schemas.typed.fields
    keys = typed_partition_columns(feed)
    if feed.replaces:
        typed = Relation(
            database,
            name,
            feed.feed_id,
            "typed",
            feed.table,
            _table_definition(columns, keys),
        )
    else:
        *backing_tables, typed = _published_run_relations(
            database,
            feed.table,
            feed.feed_id,
            "typed",
            [*columns, _LOADED_BY_FIELD],
            keys,
        )
        yield from backing_tables
    yield typed

    cell_exprs = {
        field.column: f"cells[{index}]" for index, field in enumerate(feed.fields)
    }
    for table, schema in (
        (STAGING, schemas.staging),
        (REJECTS, schemas.reject),
        (DUMP, schemas.dump),
    ):
        select_list = ", ".join(
            f"{cell_exprs.get(column, column)} AS `{column}`" for column in schema.names
        )
        query = f"SELECT {select_list} FROM `{database}`.{column_name(table)} WHERE feed_id = {literal(feed.feed_id)}"
        yield build_view(table.removeprefix("load."), schema.fields, query)

    for view in feed_views(feed, protection):
        fields = [schemas.typed[column.name] for column in view.columns]
        base_view = build_view(
            view.kind, fields, _protected_query(view, typed.qualified)
        )
        yield replace(base_view, clear=view.clear, masked=view.masked)
        for label, scope in SCOPES.items():
            yield build_view(
                f"{view.kind}_{label}",
                fields,
                f"SELECT * FROM {base_view.qualified} WHERE {scope.sql}",
            )


def _protected_query(view: View, table: str) -> str:
    """Build the query for a view with column protection.

    The latest runs are selected in a broadcast subquery. There is one per site and date, so fewer than the partitions.
    """
    exprs = {
        column.name: "string(NULL)" if column.masked else f"own.`{column.name}`"
        for column in view.columns
    }
    source = f"{table} AS own"
    if view.latest_only:
        exprs[RUN_ID] = f"coalesce(own.{LOADED_BY}, own.{RUN_ID})"
        latest_runs_sql = f"SELECT site_id, biz_dt, max({exprs[RUN_ID]}) AS run FROM {source} GROUP BY site_id, biz_dt"
        source += f""" LEFT SEMI JOIN (SELECT /*+ BROADCAST */ * FROM ({latest_runs_sql})) AS latest
            ON own.site_id = latest.site_id AND own.biz_dt = latest.biz_dt AND {exprs[RUN_ID]} = latest.run"""
    return f"SELECT {_listed(exprs)} FROM {source}"


def _published_run_relations(
    database: str,
    table: str,
    feed_id: str | None,
    kind: str,
    columns: Sequence[StructField],
    keys: Sequence[str],
) -> list[Relation]:
    """Return the files table, publications table and published-rows view of a table whose last key identifies a run."""
    name = column_name(table)
    columns_by_name = {column.name: column for column in columns}
    files_ddl = _table_definition(
        [*columns, StructField(RUN_FOLDER, StringType())], [*keys[:-1], RUN_FOLDER]
    )
    files, publications = (
        Relation(
            database, f"{name}__{table_kind}", feed_id, table_kind, table, definition
        )
        for table_kind, definition in (
            (FILES, files_ddl),
            (PUBLICATIONS, _PUBLICATIONS_DDL),
        )
    )
    data_columns = [column for column in columns if column.name not in keys]
    view_columns = [
        *data_columns,
        *map(columns_by_name.get, keys),
        StructField("batch_id", StringType()),
    ]
    exprs = {column.name: f"own.`{column.name}`" for column in view_columns}
    exprs[keys[-1]] = f"coalesce({exprs[keys[-1]]}, own.{RUN_FOLDER})"
    join_conditions = [
        f"{exprs[key]} = try_cast(get(live.key, {index}) AS {columns_by_name[key].dataType.simpleString()})"
        for index, key in enumerate(keys)
    ]
    active_batches_sql = f"""SELECT key, max(struct(coalesce(batch_id, {ENTRY}), holder)).holder AS holder
        FROM {publications.qualified} WHERE table_name = {literal(table)} GROUP BY key"""
    query = f"""SELECT {_listed(exprs)} FROM {files.qualified} AS own
        LEFT SEMI JOIN (SELECT /*+ BROADCAST */ * FROM ({active_batches_sql})) AS live
        ON own.batch_id = live.holder AND {' AND '.join(join_conditions)}"""
    return [
        files,
        publications,
        Relation(
            database, name, feed_id, kind, None, _view_definition(view_columns, query)
        ),
    ]


def _listed(exprs: Mapping[str, str]) -> str:
    return ", ".join(f"{expr} AS `{name}`" for name, expr in exprs.items())


def _view_definition(columns: Sequence[StructField], query: str) -> str:
    return f"({', '.join(f'`{column.name}`{_comment(column)}' for column in columns)}) AS {query}"


def _table_definition(columns: Sequence[StructField], keys: Sequence[str]) -> str:
    column_ddl = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}{_comment(column)}"
        for column in columns
    )
    return f"({column_ddl}, batch_id string) USING parquet PARTITIONED BY ({', '.join(keys)}, batch_id)"


def _comment(column: StructField) -> str:
    return (
        f" COMMENT {literal(column.metadata['comment'])}"
        if "comment" in column.metadata
        else ""
    )
