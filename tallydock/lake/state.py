"""Expose the state that earlier jobs persisted in a lake as input tables for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallydock.columns import RUN_ID
from tallydock.lake.catalogue import CATALOGUE, read_catalogue
from tallydock.lake.compaction import read_with_original_run_ids
from tallydock.lake.runs import RunLog
from tallydock.lake.store import Lake
from tallydock.sources.tables import SCHEMAS, OverlaidTables, Tables, has_table

# Tables that jobs overwrite in full. The lake's latest snapshot replaces the input table.
SNAPSHOTS = ("business_calendar", "retention_policies")

# The lake's logs are unioned with the input logs, which may contain runs that predate the lake.
LOGS = {"run_log": RunLog.runs, "stage_log": RunLog.stages}


def in_force(tables: Tables, lake: Lake | None) -> Tables:
    """Overlay ``tables`` with the lake's catalogue, calendar, policies, logs and loaded tables, resolved on each read.

    History table rows keep their original run ids, so compaction does not affect job results.
    """
    return (
        _LakeTables(lake, tables)
        if lake and not isinstance(tables, _LakeTables)
        else tables
    )


class _LakeTables(OverlaidTables):
    def __init__(self, lake: Lake, base: Tables):
        super().__init__(lake.spark, base, {})
        self._lake = lake

    def __missing__(self, name: str) -> DataFrame:
        if (
            name in CATALOGUE
            and (catalogue_df := read_catalogue(self._lake, name)) is not None
        ):
            return catalogue_df
        if name in SNAPSHOTS and self._lake.journal(name).exists():
            return (
                self._lake.journal(name)
                .latest()
                .rows.select(*StructType.fromDDL(SCHEMAS[name]).names)
            )
        if name in LOGS and RunLog(self._lake).exists():
            log_df = LOGS[name](RunLog(self._lake)).select(
                *StructType.fromDDL(SCHEMAS[name]).names
            )
            return (
                log_df.unionByName(super().__missing__(name))
                if has_table(self.spark, self.base, name)
                else log_df
            )
        if (table := self._lake.table(name)).exists():
            return (
                read_with_original_run_ids(table)
                if RUN_ID in table.latest().keys
                else table.read()
            )
        return super().__missing__(name)
