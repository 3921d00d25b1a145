"""Detect drift between stored views and the protected field lists, and measure the resulting data exposure.

Each field's visibility (clear, masked or hidden) is fixed when a view is defined. Drift detection compares definitions
without reading any table. Measuring exposure scans only the affected columns, once per feed for all of its views.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed
from tallydock.functions.sql import named
from tallydock.lake.compaction import read_with_original_run_ids
from tallydock.lake.sql_catalog import Relation, SqlCatalog
from tallydock.lake.store import Lake
from tallydock.lake.views import View, feed_views, load_view_definitions
from tallydock.operators.history import is_latest_run, run_totals
from tallydock.operators.masking import ColumnProtection
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize

# The two view access methods. Each stores its own definitions, so they can go stale independently.
PYTHON, SQL = "python", "sql"

_REPORT_COLUMNS = ("feed_id", "access", "view_kind", "fld_nm", "shown", "due")
_DRIFT_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_REPORT_COLUMNS, "tbl_nm", "column_nm"), pa.string()),
        "latest_only": pa.bool_(),
    }
)
_EXPOSURE_SCHEMA = "tbl_nm string, column_nm string, latest_only boolean, exposed_values bigint, exposed_sites array<string>"

Definitions = Mapping[tuple[str, str, str], View | Relation]


@dataclass(frozen=True)
class Drift:
    """A field whose visibility in a view (``shown``) differs from the currently required visibility (``due``)."""

    feed_id: str
    access: str
    view_kind: str
    fld_nm: str
    shown: str
    due: str
    tbl_nm: str
    column_nm: str
    latest_only: bool


def get_protected_definitions(lake: Lake) -> Definitions:
    """Return the masked and sensitive views, keyed by feed, access and kind. Scoped views only select from these."""
    views = {
        (view.feed_id, PYTHON, view.kind): view
        for view in load_view_definitions(lake).values()
    }
    relations = [
        relation
        for relation in SqlCatalog(lake).relations()
        if relation.clear is not None
    ]
    return views | {
        (relation.feed_id, SQL, relation.kind): relation for relation in relations
    }


def find_drift(
    definitions: Definitions, feed_protections: Iterable[tuple[Feed, ColumnProtection]]
) -> Iterator[Drift]:
    """Yield every difference between the stored ``definitions`` and the views required by ``feed_protections``."""
    for feed, protection in feed_protections:
        for view in feed_views(feed, protection):
            expected = _get_field_visibility(view)
            for key in ((feed.feed_id, access, view.kind) for access in (PYTHON, SQL)):
                actual = _get_field_visibility(definitions.get(key, view))
                for field in feed.fields:
                    if actual[field.column] != expected[field.column]:
                        visibilities = actual[field.column], expected[field.column]
                        yield Drift(
                            *key,
                            field.name,
                            *visibilities,
                            feed.table,
                            field.column,
                            view.latest_only,
                        )


def drifts_to_df(lake: Lake, drifts: Sequence[Drift]) -> DataFrame:
    return lake.spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, drifts)), _DRIFT_SCHEMA)
    )


def measure_exposure(lake: Lake, drifts: Sequence[Drift]) -> DataFrame:
    """Return one row per drift, with the count of cleartext ``exposed_values`` and a sorted list of affected sites.

    Nulls, masked or hidden fields, and feeds that have not been loaded do not count as exposure.
    """
    exposed_columns = defaultdict(set)
    for drift in drifts:
        if drift.shown == "clear":
            exposed_columns[drift.tbl_nm].add(drift.column_nm)
    scans = [
        partial(_count_exposed_values, lake, *entry)
        for entry in exposed_columns.items()
        if lake.table(entry[0]).exists()
    ]
    empty_df = lake.spark.createDataFrame([], _EXPOSURE_SCHEMA).limit(0)
    counts_df = reduce(
        DataFrame.unionByName, run_concurrently(lake.spark, scans), empty_df
    )
    cleartext_counts_df = counts_df.withColumn("shown", F.lit("clear"))
    report_df = drifts_to_df(lake, drifts).join(
        cleartext_counts_df, ["tbl_nm", "column_nm", "latest_only", "shown"], "left"
    )
    metrics = named(
        exposed_values="coalesce(exposed_values, 0)",
        exposed_sites="coalesce(exposed_sites, array())",
    )
    return report_df.select(*_REPORT_COLUMNS, *metrics)


def _get_field_visibility(view: View | Relation) -> dict[str, str]:
    return defaultdict(
        lambda: "hidden",
        dict.fromkeys(view.clear, "clear") | dict.fromkeys(view.masked, "masked"),
    )


def _count_exposed_values(lake: Lake, table: str, columns: set[str]) -> DataFrame:
    count_exprs = (
        F.struct(F.lit(name).alias("column_nm"), F.count(name).alias("filled"))
        for name in sorted(columns)
    )
    counts_by_run = run_totals(
        read_with_original_run_ids(lake.table(table)),
        F.array(*count_exprs).alias("counts"),
    )
    latest_only_flags = F.when(is_latest_run(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    exploded_df = counts_by_run.withColumn("readers", latest_only_flags).withColumn(
        "latest_only", F.explode("readers")
    )
    non_null_counts = exploded_df.select(
        "site_id", "latest_only", F.inline("counts")
    ).where("filled > 0")
    exposure_df = non_null_counts.groupBy("column_nm", "latest_only").agg(
        *named(
            exposed_values="sum(filled)",
            exposed_sites="sort_array(collect_set(site_id))",
        )
    )
    return materialize(exposure_df.withColumn("tbl_nm", F.lit(table))).frame
