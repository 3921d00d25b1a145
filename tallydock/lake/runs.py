"""The lake's run log and stage log.

Both are derived from a single journal that gets a row on every run state change, so they are always
consistent and persist after the job ends. They expose the columns that the load reports read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.columns import FEED_SITE_DATE
from tallydock.lake.store import Batch, Journal, Lake, Log

PREPARE, STAGE, STANDARDIZE, RECONCILE = FILE_LOAD_STAGES = (211, 212, 213, 214)
WAREHOUSE_STAGES = (331, 332, 333, 334)
EXPORT_STAGES = (711, 712, 713)
FINAL_STAGES = (214, 334, 713)
STAGE_NAMES = {
    211: "prepare",
    212: "stage",
    213: "standardize",
    214: "reconcile",
    331: "prepare",
    332: "snapshot",
    333: "transfer",
    334: "reconcile",
}
STOPPED = "stopped"

_RUN_KEY = ("proc_instance_id", "feed_id", "site_id", "biz_dt")

# Columns a job can set on a run. ``outcome`` is null while the run is in progress. Totals are exact, stored as strings.
RUN_COLUMNS = {
    "proc_instance_id": "string",
    "feed_id": "string",
    "src_sys_cd": "string",
    "site_id": "string",
    "biz_dt": "date",
    "hour_run": "string",
    "file_nm": "string",
    "file_id": "bigint",
    "folder": "string",
    "segments": "bigint",
    "reader": "string",
    "definition": "string",
    "outcome": "string",
    "error_txt": "string",
    "waivers": "array<string>",
    "waived": "array<string>",
    "declared_rows": "bigint",
    "declared_total": "string",
    "declared_scale": "int",
    "rows_input": "bigint",
    "dumped_lines": "bigint",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
    "loaded_total": "string",
    "first_stage": "int",
    "last_stage": "int",
}


def select_run_columns(runs: DataFrame) -> DataFrame:
    """Select and cast the ``RUN_COLUMNS``, filling missing columns with null."""
    existing_columns = set(runs.columns)
    exprs = {name: name if name in existing_columns else "NULL" for name in RUN_COLUMNS}
    return runs.selectExpr(
        *[
            f"try_cast({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in RUN_COLUMNS.items()
        ]
    )


def drop_superseded_runs(runs: DataFrame) -> DataFrame:
    """Drop runs superseded by a completed run of the same delivery with more segments."""
    completed_segments = F.when(F.col("outcome") != STOPPED, F.col("segments"))
    is_superseded = F.col("segments") < F.max(completed_segments).over(
        Window.partitionBy(*FEED_SITE_DATE, "file_nm")
    )
    return (
        runs.withColumn("outgrown", is_superseded)
        .where("outgrown IS NOT TRUE")
        .drop("outgrown")
    )


def current_time() -> Column:
    """Return the current time as a literal. All lake timestamps are in UTC."""
    return F.expr(_timestamp_sql(_now()))


class Attempt:
    """A single job execution, which moves any number of runs through the same stages together."""

    def __init__(self, journal: Journal, stages: Sequence[int]):
        self._journal, self._stages = journal, stages
        self._starts = [_now()]
        self._recorded: Batch | None = None
        self.attempt_id = f"{self._starts[0]:%Y%m%d%H%M%S%f}.{uuid.uuid4().hex[:8]}"

    @property
    def stage(self) -> int:
        return self._stages[len(self._starts) - 1]

    @property
    def started_at(self) -> Column:
        return F.expr(_timestamp_sql(self._starts[0]))

    def run_id(self, *key_columns: Column | str) -> Column:
        """Build a run id for each distinct value of ``key_columns``. Ids from later attempts sort higher."""
        return F.concat_ws(".", F.lit(self.attempt_id), *key_columns)

    def next_stage(self) -> None:
        self._starts.append(_now())

    def enter(self, stage: int) -> None:
        """Advance to ``stage``, passing through any intermediate stages that have no work."""
        while self.stage < stage:
            self.next_stage()

    def record(self, runs: DataFrame) -> DataFrame:
        """Log the current state of ``runs`` and return the logged rows.

        ``first_stage`` and ``last_stage`` default to this attempt's first and current stage.
        """
        status_sql = "CASE WHEN outcome IS NULL THEN 'I' WHEN outcome = 'ok' THEN 'S' ELSE 'F' END"
        entries = select_run_columns(runs).withColumns(
            {
                "error_txt": F.expr("coalesce(error_txt, nullif(outcome, 'ok'))"),
                "first_stage": F.expr(f"coalesce(first_stage, {self._stages[0]})"),
                "last_stage": F.expr(f"coalesce(last_stage, {self.stage})"),
                "status": F.expr(status_sql),
                "started_at": self.started_at,
                "ended_at": F.expr(
                    f"if(outcome IS NULL, NULL, {_timestamp_sql(_now())})"
                ),
                "stage_starts": F.expr(
                    f"array({', '.join(map(_timestamp_sql, self._starts))})"
                ),
            }
        )
        self._recorded = self._journal.append(entries)
        return self._recorded.rows

    def fail(self, reason: str) -> None:
        """Mark the in-progress runs of the last recorded batch as failed."""
        if self._recorded:
            self._journal.append(_mark_stopped(self._recorded.rows, reason))


class _RunJournal(Log):
    """A log whose compaction keeps the latest entry for each run and stage."""

    def condense(self, entries: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*entries.columns), "batch_id").alias("entry")
        return (
            _explode_stages(entries)
            .groupBy(*_RUN_KEY, "stage_id")
            .agg(latest)
            .select("entry.*")
            .distinct()
        )


class RunLog:
    """The run history of all jobs that have written to a lake."""

    def __init__(self, lake: Lake):
        self._journal = _RunJournal(lake.journals, "runs")

    def exists(self) -> bool:
        return self._journal.exists()

    @contextmanager
    def attempt(self, stages: Sequence[int]) -> Iterator[Attempt]:
        """Start a job attempt. If it raises, its unfinished runs are marked as failed and can be resumed."""
        attempt = Attempt(self._journal, stages)
        try:
            yield attempt
        except BaseException as error:
            attempt.fail(f"{type(error).__name__}: {error}")
            raise

    def release(
        self, condition: Column | str, reason: str = "released by an operator"
    ) -> None:
        """Mark in-progress runs matching ``condition`` as failed, to clean up after a killed job."""
        self._journal.append(_mark_stopped(self.runs().where(condition), reason))

    def runs(self) -> DataFrame:
        """Return the latest state of each run. Filters on feed, site and date are pushed down to the file scan."""
        return _latest(self._journal.in_force().frame, *_RUN_KEY)

    def stages(self) -> DataFrame:
        """Return one row per run and stage, from the latest attempt that entered that stage."""
        stages = _explode_stages(self._journal.in_force().frame).selectExpr(
            "proc_instance_id",
            "stage_id",
            "get(stage_starts, stage_id % 10 - 1) AS started_at",
            "coalesce(get(stage_starts, stage_id % 10), ended_at) AS ended_at",
            "if(stage_id < last_stage, 'S', status) AS status",
            "rows_input",
            f"if(stage_id = {PREPARE}, NULL, if(stage_id = {STAGE}, rows_input, loaded_rows)) AS rows_inserted",
            f"if(stage_id IN ({PREPARE}, {STAGE}), NULL, rejected_rows) AS rows_rejected",
            "declared_total",
            "if(stage_id = last_stage, loaded_total, NULL) AS loaded_total",
            "batch_id",
        )
        return _latest(stages, "proc_instance_id", "stage_id")


def _explode_stages(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "stage_id", F.explode(F.sequence("first_stage", "last_stage"))
    )


def _latest(entries: DataFrame, *keys: str) -> DataFrame:
    state = F.struct(*entries.drop("batch_id").columns)
    latest = entries.groupBy(*keys).agg(F.max_by(state, "batch_id").alias("state"))
    return latest.selectExpr(
        *[
            name if name in keys else f"state.{name}"
            for name in entries.drop("batch_id").columns
        ]
    )


def _mark_stopped(entries: DataFrame, reason: str) -> DataFrame:
    updates = {
        "status": F.lit("F"),
        "outcome": F.lit(STOPPED),
        "error_txt": F.lit(reason),
        "ended_at": current_time(),
    }
    return entries.where("status = 'I'").withColumns(updates)


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _timestamp_sql(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment}'"
