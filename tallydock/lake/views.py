"""Persistent views, stored in the lake as definitions and evaluated on every read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.catalog import LINEAGE_COLUMNS, Feed
from tallydock.lake.feed_tables import feed_schemas
from tallydock.lake.lineage import read_latest_runs
from tallydock.lake.store import Lake
from tallydock.operators.masking import SCOPES, ColumnProtection

_COLUMN_TYPE = pa.struct(
    {
        "name": pa.string(),
        "sql_type": pa.string(),
        "fld_nm": pa.string(),
        "masked": pa.bool_(),
    }
)
_STRING_FIELDS = dict.fromkeys(("feed_id", "table", "kind"), pa.string())
_VIEW_SCHEMA = pa.schema(
    {**_STRING_FIELDS, "latest_only": pa.bool_(), "columns": pa.list_(_COLUMN_TYPE)}
)


@dataclass(frozen=True)
class ViewColumn:
    """A column exposed by a view. Lineage columns have no ``fld_nm``."""

    name: str
    sql_type: str
    fld_nm: str | None
    masked: bool


@dataclass(frozen=True)
class View:
    """A view definition. Columns are allowlisted, so fields added to the table later are not exposed by accident."""

    feed_id: str
    table: str
    kind: str
    latest_only: bool
    columns: Sequence[ViewColumn]

    @property
    def name(self) -> str:
        return f"{self.table}_{self.kind}"

    @property
    def clear(self) -> list[str]:
        return [column.name for column in self.columns if not column.masked]

    @property
    def masked(self) -> list[str]:
        return [column.name for column in self.columns if column.masked]

    def read(self, lake: Lake, scope: str | None = None) -> DataFrame:
        """Read the view for all sites, or only for those in ``scope``. Files of other sites are not opened."""
        return read_views(lake, [self], scope)[0]


def read_views(
    lake: Lake, views: Sequence[View], scope: str | None = None
) -> list[DataFrame]:
    """:meth:`View.read` for several views. Views of the same table share its file listing and latest-run selection."""
    scope_filter = SCOPES[scope].sql if scope else "true"

    @cache
    def read_table(name: str, latest_only: bool) -> DataFrame:
        table = lake.table(name)
        return (
            read_latest_runs(table, table.partitions().where(scope_filter))
            if latest_only
            else table.read()
        )

    def read_view(view: View) -> DataFrame:
        if lake.table(view.table).exists():
            df = read_table(view.table, view.latest_only)
        else:
            df = lake.spark.range(0).selectExpr(
                *(f"CAST(NULL AS {c.sql_type}) AS `{c.name}`" for c in view.columns)
            )
        view_df = df.selectExpr(
            *(
                f"string(NULL) AS `{c.name}`" if c.masked else f"`{c.name}`"
                for c in view.columns
            )
        )
        return view_df.where(scope_filter)

    return list(map(read_view, views))


def feed_views(feed: Feed, protection: ColumnProtection) -> list[View]:
    """Build a feed's masked and sensitive views.

    For a history feed these show only the latest runs, and two more views with the suffix ``_h`` show all runs.
    """
    field_names = {field.column: field.name for field in feed.fields} | dict.fromkeys(
        LINEAGE_COLUMNS
    )
    types = {
        column.name: column.dataType.simpleString()
        for column in feed_schemas(feed).typed
    }
    visible = [
        name
        for name in types
        if name in field_names and name.lower() not in protection.hidden
    ]
    is_history, views = feed.load_type == "HST", []
    for kind, masked in (("masked", protection.masked), ("sensitive", ())):
        columns = [
            ViewColumn(name, types[name], field_names[name], name.lower() in masked)
            for name in visible
        ]
        views.append(View(feed.feed_id, feed.table, kind, is_history, columns))
        if is_history:
            views.append(View(feed.feed_id, feed.table, f"{kind}_h", False, columns))
    return views


def replace_views(lake: Lake, views: Sequence[View]) -> DataFrame:
    """Store ``views``, replacing all existing views of their feeds, and return the definitions of all views."""
    feed_ids = {view.feed_id for view in views}
    unchanged_views = [
        view
        for view in load_view_definitions(lake).values()
        if view.feed_id not in feed_ids
    ]
    definitions = pa.Table.from_pylist(
        [asdict(view) for view in (*unchanged_views, *views)], _VIEW_SCHEMA
    )
    return lake.journal("views").append(lake.spark.createDataFrame(definitions)).rows


def load_view_definitions(lake: Lake) -> dict[str, View]:
    """Load the lake's view definitions, keyed by view name."""
    journal = lake.journal("views")
    rows = journal.latest().rows.toArrow().to_pylist() if journal.exists() else []
    views = [
        View(**{**row, "columns": [ViewColumn(**column) for column in row["columns"]]})
        for row in rows
    ]
    return {view.name: view for view in views}
