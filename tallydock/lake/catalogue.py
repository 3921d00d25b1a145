"""Lake storage for the feed catalogue and its registration audit trail.

``catalog.feeds``, ``catalog.feed_fields`` and their two ``_audit`` tables of before-images are all lake tables, so a
single publish updates all four atomically, and a job that fails before publishing changes none of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.lake.runs import current_time
from tallydock.lake.store import Lake, Table
from tallydock.operators.changes import before_images
from tallydock.runtime.concurrency import run_concurrently
from tallydock.sources.tables import conform_to_schema

# Maps each catalogue table to its primary key column.
CATALOGUE = {"feeds": "feed_id", "feed_fields": "field_id"}


def read_catalogue(lake: Lake, name: str) -> DataFrame | None:
    """Read the ``feeds`` or ``feed_fields`` table, or return None if no version has been published."""
    table = lake.table(f"catalog.{name}")
    if not table.exists() or (partitions := table.partitions()).frame.isEmpty():
        return None
    return table.read(partitions).drop("edition")


def stage_catalogue_version(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Write a full new version of a catalogue table and return the change to publish."""
    edition = F.lit("current").alias("edition")
    version_df = conform_to_schema(rows, name).select("*", edition)
    batch = lake.table(f"catalog.{name}").write(
        version_df, [], keys=["edition"], clustered=True
    )
    return batch.replacing(lake.spark.range(1, numPartitions=1).select(edition))


def audit_table(lake: Lake, name: str) -> Table:
    """Return the table of full before-images, with ``action``, ``changed_columns``, ``registration`` and audit time."""
    return lake.table(f"catalog.{name}_audit")


def stage_catalogue_update(
    lake: Lake, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Stage the ``new`` catalogue and an audit of the ``old`` rows it updates or deletes, and return the changes."""
    feeds_audit = audit_table(lake, "feeds")
    last_registration = (
        feeds_audit.partitions().frame.agg(F.max("registration")).first()[0]
        if feeds_audit.exists()
        else None
    )
    registration = F.lit((last_registration or 0) + 1).alias("registration")
    audited_at = current_time().alias("audited_at")

    def stage_audit(name: str) -> DataFrame:
        before_df = before_images(
            conform_to_schema(old[name], name),
            conform_to_schema(new[name], name),
            CATALOGUE[name],
        )
        batch = audit_table(lake, name).write(
            before_df.select("*", registration, audited_at),
            ["registration"],
            clustered=True,
        )
        return batch.replacing(
            lake.spark.range(1, numPartitions=1).select(registration)
        )

    def stage_version(name: str) -> DataFrame:
        return stage_catalogue_version(lake, name, new[name])

    return run_concurrently(
        lake.spark,
        [
            partial(step, name)
            for step in (stage_audit, stage_version)
            for name in CATALOGUE
        ],
    )
