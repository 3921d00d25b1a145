"""Delimited extracts for downstream systems, each with a control record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from tallydock.columns import SITE_DATE
from tallydock.functions.dates import format_seconds
from tallydock.functions.numbers import sum_or_zero, total_type
from tallydock.lake.runs import EXPORT_STAGES, RunLog
from tallydock.lake.store import Batch, Lake, Table
from tallydock.operators.cells import split_sql
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import BoundedFrame, materialize


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting options. Strings are always quoted to distinguish empty strings from nulls."""

    delimiter: str = "|"
    quote: str = '"'

    def record(self, rows: DataFrame, columns: Sequence[str]) -> Column:
        """Serialize ``columns`` as a delimited record without a line terminator."""
        cells = [F.coalesce(self._cell(rows, name), F.lit("")) for name in columns]
        return F.concat_ws(self.delimiter, *cells)

    def _cell(self, rows: DataFrame, name: str) -> Column:
        value = F.col(name)
        data_type = rows.schema[name].dataType
        if isinstance(data_type, StringType):
            quote = F.lit(self.quote)
            return F.concat(
                quote, F.replace(value, quote, F.lit(self.quote * 2)), quote
            )
        if isinstance(data_type, (TimestampNTZType, TimestampType)):
            return format_seconds(value)
        return _to_plain_string(value)


class ExportResult(NamedTuple):
    """Each exported ``record`` and each extract's ``control_rows`` and ``control_total``, by site and date."""

    records: DataFrame
    controls: BoundedFrame


class Extracts:
    """A named export consisting of UTF-8 text files and a single-line control file per site and date.

    The control line format is ``yyyyMMdd|site|count|total``. Files from earlier exports are never modified:
    publishing a new export atomically marks them as archived.
    """

    def __init__(self, lake: Lake, name: str, dialect: Dialect | None = None):
        self._lake = lake
        self.dialect = dialect or Dialect()
        self.data = lake.table(f"{name}.extract")
        self.controls = lake.table(f"{name}.control")

    def write(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        total: str | None,
        expected: DataFrame | None = None,
    ) -> ExportResult:
        """Export ``columns`` of ``rows``, reading the input once so that data and control records always match.

        Sites and dates in ``expected`` get a control record even if they have no rows.
        """
        with RunLog(self._lake).attempt(EXPORT_STAGES) as attempt:
            attempt.next_stage()
            amount = (
                F.col(total) if total else F.lit(None).cast("decimal(1,0)")
            ).alias("amount")
            serialized = materialize(
                rows.select(
                    *SITE_DATE,
                    self.dialect.record(rows, columns).alias("value"),
                    amount,
                )
            )
            records = serialized.frame.drop("amount")
            data_batch, (control_totals, control_batch) = run_concurrently(
                self._lake.spark,
                [
                    lambda: self.data.write(records, SITE_DATE, file_format="text"),
                    lambda: self._write_controls(
                        _compute_control_totals(serialized.frame, bool(total), expected)
                    ),
                ],
            )

            attempt.next_stage()
            self._lake.publish(
                data_batch.replacing(control_totals.frame),
                control_batch.replacing(control_totals.frame),
            )
            run_log_columns = {
                "proc_instance_id": attempt.run_id(*SITE_DATE),
                "feed_id": F.lit(self.data.name),
                "outcome": F.lit("ok"),
                "rows_input": F.col("control_rows"),
                "loaded_rows": F.col("control_rows"),
                "loaded_total": F.col("control_total"),
            }
            attempt.record(control_totals.frame.withColumns(run_log_columns))
        return ExportResult(
            records.withColumnRenamed("value", "record"), control_totals
        )

    def read(self) -> DataFrame:
        """Read the current extracts by site and date, parsing each line into ``cells`` as a consumer would."""
        cells_expr = split_sql("value", self.dialect.delimiter, self.dialect.quote)
        return self.data.read().selectExpr(*SITE_DATE, f"{cells_expr} AS cells")

    def listing(self) -> DataFrame:
        """List every extract with its ``data_folder``, ``control_folder`` and ``archived`` flag."""
        current_df = self.data.partitions().frame.withColumnRenamed(
            "batch_id", "current"
        )
        control_folder = _folder(self.controls).alias("control_folder")
        controls_df = (
            self.controls.history()
            .select(*SITE_DATE, "publication", control_folder)
            .distinct()
        )
        versions_df = (
            self.data.history()
            .join(current_df, [*SITE_DATE])
            .join(controls_df, [*SITE_DATE, "publication"])
        )
        return versions_df.select(
            *SITE_DATE,
            _folder(self.data).alias("data_folder"),
            "control_folder",
            F.expr("batch_id != current AS archived"),
        )

    def _write_controls(self, totals_df: DataFrame) -> tuple[BoundedFrame, Batch]:
        control_totals = materialize(totals_df)
        fields = [
            F.date_format("biz_dt", "yyyyMMdd"),
            "site_id",
            "control_rows",
            _to_plain_string(F.col("control_total")),
        ]
        lines = control_totals.frame.select(
            *SITE_DATE, F.concat_ws(self.dialect.delimiter, *fields).alias("value")
        )
        return control_totals, self.controls.write(lines, SITE_DATE, file_format="text")


def _folder(table: Table) -> Column:
    path_segments = [
        F.concat(F.lit(f"{name}="), name) for name in ("batch_id", *SITE_DATE)
    ]
    return F.concat_ws("/", F.lit(table.folder.path), *path_segments)


def _to_plain_string(value: Column) -> Column:
    """Convert to string. Unlike ``cast``, this avoids scientific notation for small decimals in any session config."""
    return value.try_cast("string")


def _compute_control_totals(
    records: DataFrame, has_total: bool, expected: DataFrame | None
) -> DataFrame:
    amounts_df = records.select(*SITE_DATE, F.lit(1).alias("present"), "amount")
    if expected is not None:
        amounts_df = amounts_df.unionByName(
            expected.select(*SITE_DATE), allowMissingColumns=True
        )
    exact_total = sum_or_zero("amount", total_type(amounts_df, "amount"))
    return amounts_df.groupBy(*SITE_DATE).agg(
        F.count("present").alias("control_rows"),
        F.when(F.lit(has_total), exact_total).alias("control_total"),
    )
