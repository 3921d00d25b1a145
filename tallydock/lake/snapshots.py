"""Publish a single-date snapshot of a history table as each site's warehouse table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed
from tallydock.columns import RUN_ID, SITE_DATE, SITE_DATE_RUN
from tallydock.functions.numbers import sum_or_zero, total_type
from tallydock.functions.text import column_name, replace_unsupported
from tallydock.lake.deliveries import read_delivered_rows
from tallydock.lake.runs import WAREHOUSE_STAGES, Attempt, RunLog
from tallydock.lake.store import Lake, Table
from tallydock.operators.history import EMPTY_DATE_ACTIONS, resolve_dates
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.jdbc import Database

_OUTCOME_SQL = """CASE WHEN action = 'fail' THEN 'no_rows'
                   WHEN NOT rows_input <=> loaded_rows THEN 'count'
                   WHEN NOT declared_total <=> loaded_total THEN 'total'
                   ELSE 'ok' END"""


@dataclass(frozen=True)
class SnapshotPublisher:
    """Overwrites each site's partition of ``warehouse.<table>`` with the latest successful run for a date.

    Attributes:
        policy: How to handle a requested date with no rows. NORMAL empties the target, SKIP leaves it unchanged,
            and FAIL fails the run. PREVIOUS falls back to the latest earlier date with rows, relabelled with the
            requested date, and skips if there is none; PREVIOUS_THEN_FAIL fails instead of skipping.
        database: If set, each reconciled site is also loaded into ``<table>_<site>`` in this database.
        dated: Write to ``warehouse.<table>_by_date`` instead, with a partition per site and requested date.
    """

    lake: Lake
    feed: Feed
    policy: str = "PREVIOUS"
    database: Database | None = None
    dated: bool = False

    def __post_init__(self) -> None:
        if self.policy not in EMPTY_DATE_ACTIONS:
            raise ValueError(f"unknown empty-date policy: {self.policy}")
        if self.dated and self.database:
            raise ValueError("a database table holds one date of its site")

    @property
    def target(self) -> Table:
        return self.lake.table(
            f"warehouse.{self.feed.table}{'_by_date' if self.dated else ''}"
        )

    @property
    def _keys(self) -> list[str]:
        return [*SITE_DATE] if self.dated else ["site_id"]

    def publish(
        self, source: DataFrame, run_log: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Publish a snapshot and log a run for each (``site_id``, ``requested_dt``) request, and return the target.

        A site's partition is replaced only if the written row count and control total match the snapshot's.
        """
        return self._publish(
            requests, self._dates(source, run_log), lambda selected_runs: source
        )

    def publish_deliveries(
        self, deliveries: BoundedFrame, requests: DataFrame
    ) -> DataFrame:
        """Like :meth:`publish`, but read from a feed's latest ``deliveries`` in the lake, compacted or not.

        The run log determines which dates have rows, so missing data raises instead of being treated as an empty date.
        """

        def read_rows(selected_runs: DataFrame) -> DataFrame:
            selected_deliveries = deliveries.narrow(
                lambda df: df.join(selected_runs, [*SITE_DATE_RUN], "left_semi")
            )
            return read_delivered_rows(self.lake, self.feed, selected_deliveries)

        return self._publish(
            requests,
            deliveries.frame.where("loaded_rows > 0").select(*SITE_DATE_RUN),
            read_rows,
        )

    def _publish(
        self,
        requests: DataFrame,
        dates: DataFrame,
        read_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        with RunLog(self.lake).attempt(WAREHOUSE_STAGES) as attempt:
            resolved = resolve_dates(
                requests.withColumn("policy", F.lit(self.policy)), dates
            )
            plan = materialize(
                resolved.select("site_id", "requested_dt", "action", "source.*"),
                "biz_dt",
            )
            started_runs = plan.frame.withColumns(self._run_columns(attempt))
            attempt.record(started_runs)

            attempt.next_stage()
            selected_runs = plan.where("action = 'load'").select(
                *SITE_DATE_RUN, "requested_dt"
            )
            df = self._for_warehouse(
                join_lookup(
                    read_rows(selected_runs.frame), selected_runs, SITE_DATE_RUN
                ),
                attempt,
            )

            attempt.next_stage()
            batch = self.target.write(df, self._keys)

            attempt.next_stage()
            metrics = started_runs.join(
                self._figures(df, "rows_input", "declared_total"), self._keys, "left"
            )
            metrics = metrics.join(
                self._figures(batch.rows, "loaded_rows", "loaded_total"),
                self._keys,
                "left",
            )
            runs = materialize(
                metrics.withColumn("outcome", F.expr(_OUTCOME_SQL))
            ).frame
            partitions_to_replace = runs.where(
                "outcome = 'ok' AND action != 'skip'"
            ).select(*self._keys)
            self._copy_to_database(batch.rows, partitions_to_replace)
            self.lake.publish(batch.replacing(partitions_to_replace))
            attempt.record(runs)
        return self.target.read()

    def _dates(self, source: DataFrame, run_log: DataFrame) -> DataFrame:
        """Return the latest successful run per site and date, if it has rows. Reads only the keys of ``source``."""
        successes = run_log.where(
            (F.col("feed_id") == self.feed.feed_id) & (F.col("status") == "S")
        )
        latest_runs = successes.groupBy(*SITE_DATE).agg(
            F.max(F.struct("started_at", RUN_ID))[RUN_ID].alias(RUN_ID)
        )
        return (
            source.select(*SITE_DATE_RUN).distinct().join(latest_runs, [*SITE_DATE_RUN])
        )

    def _run_id(self, attempt: Attempt) -> Column:
        return (
            attempt.run_id("site_id", "requested_dt")
            if self.dated
            else attempt.run_id("site_id")
        )

    def _run_columns(self, attempt: Attempt) -> dict[str, Column]:
        return {
            RUN_ID: self._run_id(attempt),
            "feed_id": F.lit(self.target.name),
            "src_sys_cd": F.lit(self.feed.source_system).cast("string"),
            "biz_dt": F.col("requested_dt"),
        }

    def _for_warehouse(self, snapshot: DataFrame, attempt: Attempt) -> DataFrame:
        """Set ``biz_dt`` to the requested date, add this run's lineage columns, and sanitize free-text fields."""
        lineage = {
            "biz_dt": F.col("requested_dt"),
            "source_biz_dt": F.col("biz_dt"),
            "proc_instance_id_2": self._run_id(attempt),
            "proc_ts_2": attempt.started_at,
        }
        free_text_columns = [
            field.column for field in self.feed.fields if field.data_type == "O"
        ]
        sanitized = {name: replace_unsupported(name) for name in free_text_columns}
        return snapshot.withColumns(lineage | sanitized).drop("requested_dt")

    def _figures(self, df: DataFrame, count_alias: str, total_alias: str) -> DataFrame:
        amount = (
            F.col(self.feed.total_field.column) if self.feed.total_field else F.lit(0)
        )
        exact_total = sum_or_zero(amount, total_type(df, amount))
        return df.groupBy(*self._keys).agg(
            F.count(F.lit(1)).alias(count_alias), exact_total.alias(total_alias)
        )

    def _copy_to_database(self, df: DataFrame, sites: DataFrame) -> None:
        if self.database:
            for (site,) in sites.collect():
                self.database.replace(
                    f"{self.feed.table}_{column_name(site)}",
                    df.where(F.col("site_id") == site),
                )
