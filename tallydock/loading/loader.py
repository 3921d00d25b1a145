"""Load pipeline stages: prepare, stage, standardize, reconcile.

Each stage processes all loads in a landing area as one batch, so the number of Spark jobs does not
depend on the number of files. Failed checks are recorded as table rows rather than raised as exceptions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import DefinitionError, Feed, feed_matches, feed_setting
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY, RUN_ID
from tallydock.lake import compaction, feed_tables
from tallydock.lake.runs import (
    FILE_LOAD_STAGES,
    PREPARE,
    RECONCILE,
    STANDARDIZE,
    STOPPED,
    Attempt,
    RunLog,
    select_run_columns,
)
from tallydock.lake.store import Batch, Lake, WriteMismatch, overwrite_changes_by_feed
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.loading.restart import PendingWork, remaining_work, staging_metadata
from tallydock.operators.joins import join_lookup
from tallydock.operators.reconcile import accept_remaining
from tallydock.operators.running import line_block
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.landing import Landing, delivery_run_id
from tallydock.sources.reader import PreparedLoads, Reader


@dataclass(frozen=True)
class LoadResult:
    """The ``runs`` for all deliveries in a landing area, including those completed by an earlier job."""

    lake: Lake
    runs: DataFrame
    _all_staged: DataFrame | None = None

    def staged(self) -> DataFrame:
        """Return the staged records for these runs, both valid and invalid."""
        if self._all_staged is not None:
            return self._all_staged
        runs = materialize(self.runs.select("feed_id", "biz_dt", RUN_ID))
        staging = self.lake.table(feed_tables.STAGING).read()
        return join_lookup(staging, runs, runs.frame.columns, "left_semi", line_block())


def load(
    landing: Landing,
    reader: Reader,
    lake: Lake | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load the deliveries in a landing area and publish those that pass validation.

    Deliveries for a feed with an invalid definition are logged as stopped, so they can be retried once it is fixed.
    """
    lake, landing, definition_errors = (
        lake or Lake(landing.spark),
        options.applied_to(landing),
        {},
    )
    for feed in landing.feeds:
        try:
            landing.check(feed)
            reader.check(feed)
            if not all(
                feed_tables.matches_table_schema(lake, table_feed)
                for table_feed in landing.children_of(feed) or [feed]
            ):
                raise DefinitionError(
                    f"{feed.feed_id}: the definition has changed; register it first"
                )
        except DefinitionError as error:
            definition_errors[feed] = str(error)
    if not definition_errors:
        return _load(landing, reader, lake, options)
    rejected_runs = reject_deliveries(landing, definition_errors, lake)
    if len(definition_errors) == len(landing.feeds):
        return LoadResult(lake, rejected_runs)
    result = _load(
        landing.only(lambda feed: feed not in definition_errors), reader, lake, options
    )
    return replace(result, runs=result.runs.unionByName(rejected_runs))


def reject_deliveries(
    landing: Landing, errors_by_feed: Mapping[Feed, str], lake: Lake
) -> DataFrame:
    """Log the given feeds' unattempted deliveries as stopped, and return the runs for all their deliveries."""
    rejected_landing = landing.only(errors_by_feed.get)
    run_log = RunLog(lake)
    new_loads = (
        rejected_landing.loads.join(run_log.runs(), RUN_ID, "left_anti")
        if run_log.exists()
        else rejected_landing.loads
    )
    failure_columns = {
        "outcome": F.lit(STOPPED),
        "error_txt": feed_setting(errors_by_feed, errors_by_feed.get, "string"),
    }
    with run_log.attempt(FILE_LOAD_STAGES) as attempt:
        attempt.record(new_loads.withColumns(failure_columns))
    return _filter_delivery_runs(rejected_landing, run_log.runs())


def _load(
    landing: Landing, reader: Reader, lake: Lake, options: LoadOptions
) -> LoadResult:
    run_log = RunLog(lake)
    work = remaining_work(landing, reader, run_log, options)
    if work.fresh is None and work.resumed is None:
        _compact(landing, lake, options)
        return LoadResult(lake, _filter_delivery_runs(landing, work.history))
    with run_log.attempt(FILE_LOAD_STAGES) as attempt:
        result = _LoadJob(landing, reader, lake, options, attempt, work).run()
    _compact(landing, lake, options)
    return (
        result
        if work.history is None
        else LoadResult(lake, _filter_delivery_runs(landing, run_log.runs()))
    )


def _compact(landing: Landing, lake: Lake, options: LoadOptions) -> None:
    """Compact runs for the delivered sites and dates, for feeds that enable it. If interrupted, the next load catches up."""

    def compact_feed(feed: Feed) -> None:
        delivered_runs = landing.with_child_runs(landing.loads).where(
            feed_matches([feed])
        )
        compaction.compact_runs(
            lake, lake.table(feed.table), only=delivered_runs, verify=options.verify
        )

    feeds_to_compact = [
        feed for feed in landing.table_feeds if feed.compacts and not feed.replaces
    ]
    run_concurrently(
        lake.spark,
        [
            partial(compact_feed, feed)
            for feed in feeds_to_compact
            if lake.table(feed.table).exists()
        ],
    )


@dataclass(frozen=True)
class _LoadJob:
    """A single attempt to process the pending ``work`` for a landing area."""

    landing: Landing
    reader: Reader
    lake: Lake
    options: LoadOptions
    attempt: Attempt
    work: PendingWork

    def run(self) -> LoadResult:
        loads, staged = self._through_staging()

        # Once the loads are logged at this stage, a restart resumes from here.
        self.attempt.enter(STANDARDIZE)
        log_staged = partial(self.attempt.record, self.landing.with_child_runs(loads))
        _, outcomes = self._side_by_side(
            log_staged, partial(self._judge, loads, staged)
        )
        self._announce()
        typed, rejects = self._standardize(staged, outcomes)

        self.attempt.enter(RECONCILE)
        self._announce()
        self._publish(typed, rejects, outcomes.frame.where("decides"))
        return LoadResult(self.lake, self.attempt.record(outcomes.frame), staged)

    def _side_by_side(self, *actions: Callable) -> list:
        return run_concurrently(self.lake.spark, actions)

    def _announce(self) -> None:
        if self.options.on_stage:
            self.options.on_stage(self.attempt.stage)

    def _through_staging(self) -> tuple[DataFrame, DataFrame]:
        """Prepare and stage fresh loads, then return the resumed and fresh loads with their staged records."""
        loads, staged = [], []
        if self.work.resumed is not None:
            loads.append(self._reopened(self.work.resumed))
            staged.append(self._staged_earlier(self.work.resumed))
        if fresh := self.work.fresh:
            claimed_runs = reduce(
                DataFrame.union, loads, select_run_columns(fresh.loads)
            )
            log_claimed = partial(self.attempt.record, claimed_runs)
            _, prepared = self._side_by_side(
                log_claimed, partial(self.reader.prepare, fresh)
            )
            self.attempt.next_stage()
            staged.append(self._stage(fresh, prepared))
            last_stage = F.expr(f"if(outcome IS NULL, {STANDARDIZE}, {PREPARE})")
            loads.append(
                select_run_columns(
                    prepared.loads.withColumns(
                        {
                            "last_stage": last_stage,
                            **staging_metadata(fresh, self.reader),
                        }
                    )
                )
            )
        return reduce(DataFrame.union, loads), reduce(DataFrame.unionByName, staged)

    def _reopened(self, runs: DataFrame) -> DataFrame:
        """Reset runs to the standardize stage, keeping their preparation results and adding this attempt's waivers."""
        resume_columns = {
            "waivers": F.array_union("waivers", self.landing.waivers()),
            "first_stage": F.lit(STANDARDIZE),
            "last_stage": F.lit(STANDARDIZE),
        }
        return select_run_columns(
            runs.withColumns(resume_columns).drop("outcome", "error_txt")
        )

    def _staged_earlier(self, runs: DataFrame) -> DataFrame:
        run_keys = materialize(
            runs.select("biz_dt", F.col(RUN_ID).alias("delivery_run")), "biz_dt"
        )
        staging = (
            self.lake.table(feed_tables.STAGING)
            .read()
            .where(feed_matches(self.landing.table_feeds))
        )
        keyed_staging = staging.withColumn("delivery_run", delivery_run_id())
        return join_lookup(
            keyed_staging, run_keys, run_keys.frame.columns, "left_semi", line_block()
        ).drop("delivery_run")

    def _stage(self, landing: Landing, prepared: PreparedLoads) -> DataFrame:
        writes = [
            partial(
                feed_tables.write_staging,
                self.lake,
                prepared.records,
                landing.table_feeds,
            )
        ]
        if prepared.may_dump:
            writes.append(partial(feed_tables.write_dump, self.lake, prepared.dumped))
        staging_batch, *dump_batches = self._side_by_side(*writes)
        runs = landing.with_child_runs(prepared.loads)
        changes = [batch.replacing(runs) for batch in (staging_batch, *dump_batches)]
        if self.work.superseded is not None:
            tables = map(self.lake.table, (feed_tables.STAGING, feed_tables.DUMP))
            changes += [
                table.dropping(self.work.superseded)
                for table in tables
                if table.exists()
            ]
        self.lake.publish(*changes)
        return staging_batch.rows

    def _judge(self, loads: DataFrame, staged: DataFrame) -> BoundedFrame:
        """Compute each load's outcome, and set ``decides`` on those that are authoritative for their partition.

        Each run of a history feed has its own partition. For feeds that overwrite, the latest load that
        passed preparation is authoritative. Run ids sort by arrival, so loading an older file later does
        not overwrite newer data.
        """
        reconciled = accept_remaining(self.reader.judge(self.landing, loads, staged))
        runs = select_run_columns(
            reconciled.withColumn(
                "last_stage",
                F.expr(f"if(last_stage = {PREPARE}, {PREPARE}, {RECONCILE})"),
            )
        )
        overwrite_feeds = [feed for feed in self.landing.table_feeds if feed.replaces]
        if not overwrite_feeds:
            return materialize(runs.withColumn("decides", F.lit(True)))

        candidate_runs = self.landing.with_child_runs(loads)
        if (history := self.work.history) is not None:
            if self.work.superseded is not None:
                history = history.join(self.work.superseded, RUN_ID, "left_anti")
            candidate_runs = candidate_runs.unionByName(
                history, allowMissingColumns=True
            )
        latest_runs = (
            candidate_runs.where(f"last_stage >= {STANDARDIZE}")
            .groupBy(*FEED_SITE_DATE)
            .agg(F.max(RUN_ID).alias("newest"))
        )
        is_authoritative = ~feed_matches(overwrite_feeds) | F.col(RUN_ID).eqNullSafe(
            F.col("newest")
        )
        return materialize(
            runs.join(latest_runs, [*FEED_SITE_DATE], "left")
            .withColumn("decides", is_authoritative)
            .drop("newest")
        )

    def _standardize(
        self, staged: DataFrame, outcomes: BoundedFrame
    ) -> tuple[dict[Feed, Batch], Batch]:
        """Write all rejects and each feed's typed rows concurrently, starting with the widest schema."""

        def filter_staged(run_condition: Column | str) -> DataFrame:
            return join_lookup(
                staged,
                outcomes.where(run_condition).select(RUN_ID),
                [RUN_ID],
                "left_semi",
                line_block(),
            )

        def write_typed(feed: Feed) -> Batch:
            accepted = filter_staged(
                feed_matches([feed]) & F.expr("decides AND outcome = 'ok'")
            )
            rows = feed_tables.typed_rows(accepted, feed, self.attempt.started_at)
            return feed_tables.write_typed(
                self.lake, feed, rows, is_clustered, self.options.run_folders
            )

        feeds = sorted(
            self.landing.table_feeds, key=lambda feed: len(feed.fields), reverse=True
        )
        # A broadcast join preserves the staged records' clustering by date and site.
        is_clustered = outcomes.is_small
        write_rejects = partial(
            feed_tables.write_rejects,
            self.lake,
            filter_staged("decides"),
            feeds,
            is_clustered,
        )
        rejects, *typed = self._side_by_side(
            write_rejects, *(partial(write_typed, feed) for feed in feeds)
        )
        return dict(zip(feeds, typed)), rejects

    def _publish(
        self, typed: Mapping[Feed, Batch], rejects: Batch, runs_to_publish: DataFrame
    ) -> None:
        """Publish typed rows and rejects. A failed authoritative load has no typed rows, so its partition is cleared.

        Superseded runs are cleared too. If such a run was compacted with others, its rows are deleted from the compacted data.
        """
        if self.options.verify and typed:
            _verify_counts(typed, runs_to_publish.where("outcome = 'ok'"))
        runs_to_publish = runs_to_publish.select(*LOAD_KEY)
        if self.work.superseded is not None:
            runs_to_clear = self.work.superseded.where(
                F.col("held") | ~feed_matches(typed, lambda feed: feed.replaces)
            )
            runs_to_publish = runs_to_publish.union(runs_to_clear.select(*LOAD_KEY))
        changes = overwrite_changes_by_feed(
            {feed.feed_id: batch for feed, batch in typed.items()}, runs_to_publish
        )
        if self.work.files is not None:
            changes += compaction.stage_compacted_row_deletes(
                self.lake, runs_to_publish, self.work.files
            )
        self.lake.publish(
            rejects.replacing(feed_tables.with_slot(runs_to_publish, list(typed))),
            *changes,
        )


def _filter_delivery_runs(landing: Landing, logged_runs: DataFrame) -> DataFrame:
    delivery_runs = landing.loads.select(F.col(RUN_ID).alias("delivery_run"))
    return logged_runs.join(
        delivery_runs, delivery_run_id() == F.col("delivery_run"), "left_semi"
    )


def _verify_counts(typed: Mapping[Feed, Batch], accepted: DataFrame) -> None:
    written_rows = [
        batch.rows.selectExpr(RUN_ID, "1 AS surplus") for batch in typed.values()
    ]
    count_deltas = reduce(
        DataFrame.union,
        [
            *written_rows,
            accepted.where(feed_matches(typed)).selectExpr(RUN_ID, "-loaded_rows"),
        ],
    )
    if (
        mismatch := count_deltas.groupBy(RUN_ID)
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
        .first()
    ):
        raise WriteMismatch(
            f"run {mismatch[RUN_ID]} wrote {mismatch['surplus']:+d} rows against its reconciled count"
        )
