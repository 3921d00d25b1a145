"""Readers for fixed-width and delimited text files with a header and trailer, a control file or neither."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import FLAT_LAYOUTS, feed_matches, feed_setting
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY
from tallydock.functions.sql import named
from tallydock.functions.text import normalize_spaces_sql
from tallydock.operators import controls
from tallydock.operators.cells import split_cells, is_whole
from tallydock.operators.outline import body_lines, join_file_lines, outline_files
from tallydock.operators.reconcile import (
    apply_checks,
    reconcile_declared,
    init_outcomes,
)
from tallydock.operators.repair import Repair, repair_files
from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.landing import Landing
from tallydock.sources.reader import (
    PreparedLoads,
    Reader,
    repartition_by_feed_site_date,
)

HISTORY_FREQUENCY = "H"


class FlatFileReader(Reader):
    """Repairs malformed records and rejects any load that still has a record of the wrong size.

    The body of a rejected history extract is dumped to avoid data loss.
    """

    def prepare(self, landing: Landing) -> PreparedLoads:
        repair = repair_landing(landing, control_lines=True)
        load_shapes = repair.with_shape(get_load_declarations(landing, repair.outline))
        checked_loads = apply_checks(
            init_outcomes(load_shapes, landing.feeds), self._failures(landing)
        )
        is_history = feed_matches(
            landing.feeds, lambda feed: feed.frequency == HISTORY_FREQUENCY
        )
        load_statuses = checked_loads.select(
            *build_load_status_columns(landing, undeclared_rows="records"),
            self._error_text(landing).alias("error_txt"),
            (is_history & F.expr("outcome = 'shape'")).alias("is_dumped"),
        )
        loads = materialize(load_statuses, dumped="count_if(is_dumped)")

        raw_records = repair.records(
            *LOAD_KEY, loads=loads.frame.where("outcome IS NULL")
        )
        records = self._with_cells(repartition_by_feed_site_date(raw_records), landing)
        dumped = body_lines(
            landing.lines,
            _filter_files_by_loads(repair.outline, loads.where("is_dumped")),
            *LOAD_KEY,
        )
        return PreparedLoads(
            loads.frame,
            records,
            _to_dump_records(dumped),
            may_dump=loads.figures["dumped"] > 0,
        )

    def judge(self, landing: Landing, loads: DataFrame, staged: DataFrame) -> DataFrame:
        return reconcile_declared(super().judge(landing, loads, staged), landing.feeds)

    def _failures(self, landing: Landing) -> dict[str, Column]:
        return build_pre_staging_checks(landing, ~F.col("well_formed"))

    def _error_text(self, landing: Landing) -> Column:
        template = "shape: the record at line %d has size %d, not %d"
        args = "first_bad_line, found_size, expected_size"
        return F.expr(
            f"if(outcome = 'shape', format_string('{template}', {args}), NULL)"
        )

    def _with_cells(self, records: DataFrame, landing: Landing) -> DataFrame:
        return with_cells(records, landing)


class SkipMalformedReader(Reader):
    """Loads lines of the expected size and dumps the rest, without merging lines to repair records.

    A file's declared values cannot match once lines are skipped, so the threshold, count and total checks
    are recorded as waived.
    """

    mode = "skipping"

    def prepare(self, landing: Landing) -> PreparedLoads:
        outline = outline_files(landing.deliveries, landing.lines, landing.feeds)
        pending = init_outcomes(get_load_declarations(landing, outline), landing.feeds)
        with_waivers = pending.withColumn(
            "waivers", F.array_union("waivers", F.lit(["threshold", "count", "total"]))
        )
        checked = apply_checks(
            with_waivers, build_pre_staging_checks(landing, F.lit(False))
        )
        row_count = F.expr("if(outcome IS NULL, body_lines, NULL) AS rows_input")
        loads = materialize(
            checked.select(
                *build_load_status_columns(landing, undeclared_rows="body_lines"),
                row_count,
            )
        )

        files = _filter_files_by_loads(outline, loads.where("outcome IS NULL"))
        is_valid = is_whole("line", landing.feeds)
        body = body_lines(landing.lines, files, *LOAD_KEY)
        records = with_cells(
            repartition_by_feed_site_date(body.where(is_valid)).withColumnRenamed(
                "line", "record"
            ),
            landing,
        )
        dump_candidates = body_lines(
            landing.lines, files.where("size(rough_blocks) > 0"), *LOAD_KEY
        )
        return PreparedLoads(
            loads.frame,
            records,
            _to_dump_records(dump_candidates.where(~is_valid)),
            may_dump=True,
        )

    def judge(self, landing: Landing, loads: DataFrame, staged: DataFrame) -> DataFrame:
        """Set each run's ``rows_input`` to its body line count, and count unstaged lines as dumped."""
        with_metrics = super().judge(
            landing, loads.withColumnRenamed("rows_input", "body_lines"), staged
        )
        with_dump_counts = with_metrics.withColumns(
            {
                "dumped_lines": F.expr("body_lines - rows_input"),
                "rows_input": F.col("body_lines"),
            }
        )
        return apply_checks(
            with_dump_counts,
            {"all_rejected": F.expr("dumped_lines > 0 AND dumped_lines = body_lines")},
        )


def is_flat() -> Column:
    """Return a predicate for the rows of ``feeds`` that have a flat-file layout."""
    return F.col("layout").isin(*FLAT_LAYOUTS)


def repair_landing(landing: Landing, control_lines: bool = False) -> Repair:
    """Outline the landed flat files, optionally including ``control_lines``, and repair their records."""
    outline = outline_files(
        landing.deliveries, landing.lines, landing.feeds, control_lines
    )
    return repair_files(landing.lines, outline, landing.feeds)


def read_well_formed_records(landing: Landing, *columns: str) -> DataFrame:
    """Parse the records of every well-formed file into ``cells``, ignoring its control records."""
    return with_cells(repair_landing(landing.file_by_file()).records(*columns), landing)


def with_cells(records: DataFrame, landing: Landing) -> DataFrame:
    """Replace the ``record`` text column with its parsed ``cells``."""
    return records.withColumn(
        "cells", split_cells(normalize_spaces_sql("record"), landing.feeds)
    ).drop("record")


def get_load_declarations(landing: Landing, outline: BoundedFrame) -> DataFrame:
    """Return one row per load, with its ``body_lines`` count and the values ``declared`` in its control records."""
    files = controls.read_header_trailer(outline.frame, landing.feeds)
    if control_feeds := [feed for feed in landing.feeds if feed.control == "C"]:
        control_files = (
            landing.in_folder("control")
            .where(feed_matches(control_feeds))
            .select("file_id", *FEED_SITE_DATE)
        )
        control_lines = join_file_lines(landing.lines, control_files)
        files = controls.match_control_files(
            files, controls.read_control_files(control_lines, control_feeds)
        )
    if any(feed.segmented for feed in landing.feeds):
        return controls.merge_segments(
            files, ["load_id", "folder", "delivery", *LOAD_KEY], landing.feeds
        )
    return files.withColumn("segments", F.lit(1))


def build_pre_staging_checks(
    landing: Landing, is_malformed: Column
) -> dict[str, Column]:
    """Build failure conditions for missing control records, site or date mismatches, and malformed records."""
    return {
        "control": feed_matches(landing.feeds, lambda feed: feed.control != "N")
        & F.col("declared").isNull(),
        "site": ~controls.site_matches(),
        "shape": is_malformed,
        "date": ~controls.date_matches(
            feed_setting(landing.feeds, lambda feed: feed.date_period, "string")
        ),
    }


def build_load_status_columns(
    landing: Landing, undeclared_rows: str
) -> list[Column | str]:
    """Build the run log columns for a checked load. Declared values are null for rejected loads.

    ``undeclared_rows`` is a SQL expression for the fallback row count of a load without control records.
    """
    declared_columns = named(
        declared_rows=f"if(outcome IS NULL, coalesce(declared.rows, {undeclared_rows}), NULL)",
        declared_total="if(outcome IS NULL, declared.total, NULL)",
        declared_scale="if(outcome IS NULL, declared.scale, NULL)",
    )
    return [
        *landing.load_columns(),
        "load_id",
        "segments",
        "outcome",
        "waivers",
        "waived",
        *declared_columns,
    ]


def _filter_files_by_loads(outline: BoundedFrame, loads: BoundedFrame) -> BoundedFrame:
    return outline.narrow(lambda files: files.join(loads.frame, "load_id", "left_semi"))


def _to_dump_records(lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed("line", "dump_record")
