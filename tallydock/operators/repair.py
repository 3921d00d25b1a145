"""Reassemble records split across multiple lines, and validate the structure of each load.

An incomplete line is merged with the following lines until the record is complete. To avoid reading a file
sequentially, each line gets a weight such that a complete record sums to ``target``. The cumulative weight
of all preceding lines, divided by ``target``, is then the line's record number. This holds up to and
including the first record of the wrong size, and a load with such a record is rejected anyway.

A complete line that follows another complete line is a standalone record. This covers nearly all lines,
and their text is never shuffled; a block containing only such lines is not even sorted. Only the
remaining lines, the repair candidates (``Repair.loose``), are numbered, materialized and merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_setting
from tallydock.operators import running
from tallydock.operators.cells import is_whole, line_weight, record_weight
from tallydock.operators.outline import block_slot, body_lines
from tallydock.operators.quotes import lines_inside_quotes
from tallydock.operators.running import BLOCK, line_block, with_preceding_aggregates
from tallydock.runtime.scratch import BoundedFrame, materialize


@dataclass(frozen=True)
class Repair:
    """Outlined flat files, with a ``record_no`` assigned to each repair candidate in ``loose``."""

    feeds: Sequence[Feed]
    lines: DataFrame
    outline: BoundedFrame
    loose: BoundedFrame

    def with_shape(self, loads: DataFrame) -> DataFrame:
        """Add structural validation results to ``loads``, which must have ``load_id``, ``feed_id`` and ``body_lines``.

        A ``well_formed`` load gets ``records`` and ``repaired`` counts. A malformed load gets the
        ``first_bad_line`` and its ``found_size``, for comparison with ``expected_size``.
        """
        well_formed = F.col("bad").isNull()
        expected_size = feed_setting(self.feeds, lambda feed: feed.record_size, "int")
        result_columns = {
            "expected_size": expected_size,
            "well_formed": well_formed,
            "records": F.when(
                well_formed, F.col("body_lines") - F.coalesce("continuations", F.lit(0))
            ),
            "repaired": F.when(well_formed, F.coalesce("repaired", F.lit(0))),
            "first_bad_line": F.col("bad.line_no"),
            "found_size": (expected_size + F.col("bad.excess")).cast("int"),
        }
        return (
            loads.join(self._findings(), "load_id", "left")
            .withColumns(result_columns)
            .drop("bad", "continuations")
        )

    def records(self, *columns: str, loads: DataFrame | None = None) -> DataFrame:
        """Return the ``record`` text of all well-formed loads, or of the given well-formed ``loads``.

        Each record includes its first line's ``file_id`` and ``line_no``, its ``line_count``, its ``feed_id`` and
        the given outline ``columns``, which must be constant within a load.
        """
        if loads is None:
            load_filter, how = self._findings().where("bad IS NOT NULL"), "left_anti"
        else:
            load_filter, how = loads, "left_semi"
        outline = self.outline.narrow(
            lambda files: files.join(load_filter.select("load_id"), "load_id", how)
        )
        load_columns = ["feed_id", *(name for name in columns if name != "feed_id")]

        complete_df = body_lines(self.lines, outline, *load_columns).where(
            is_whole("line", self.feeds)
        )
        if merged_count := self.loose.figures["absorbed"]:
            merged_lines = BoundedFrame(
                self.loose.frame.where("absorbed").select("file_id", "line_no"),
                merged_count,
            )
            complete_df = complete_df.join(
                merged_lines.broadcast_if_small(), ["file_id", "line_no"], "left_anti"
            )

        fragments = body_lines(
            self.loose.frame.where("NOT looks_whole OR absorbed"),
            outline,
            *load_columns,
        )
        repaired_df = (
            fragments.groupBy("load_id", "record_no", *load_columns)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "file_id", "line_no", "line"))
                ).alias("pieces")
            )
            .selectExpr(
                "pieces[0].file_id",
                "pieces[0].line_no",
                *load_columns,
                "size(pieces)",
                "array_join(pieces.line, ' ')",
            )
        )
        return complete_df.selectExpr(
            "file_id", "line_no", *load_columns, "1 AS line_count", "line AS record"
        ).union(repaired_df)

    def _findings(self) -> DataFrame:
        """Return the repair counts and the first malformed record for each load.

        Sizes are summed without collecting the text, so a file consisting of one huge record is safe to process.
        """
        records = self.loose.frame.groupBy("load_id", "record_no", "target").agg(
            F.count(F.lit(1)).alias("line_count"),
            (F.sum("weight") - F.col("target")).alias("excess"),
            F.min_by("line_no", "position").alias("line_no"),
        )
        return records.groupBy("load_id").agg(
            F.sum(F.col("line_count") - 1).alias("continuations"),
            F.count_if(F.col("line_count") > 1).alias("repaired"),
            F.min(
                F.when(F.col("excess") != 0, F.struct("record_no", "line_no", "excess"))
            ).alias("bad"),
        )


def repair_files(
    lines: DataFrame, outline: BoundedFrame, feeds: Sequence[Feed]
) -> Repair:
    """Determine which lines of the files in ``outline`` belong to the same record."""
    is_complete = F.col("regular")
    candidates = (
        _compute_line_weights(lines, outline, feeds)
        .withColumn(BLOCK, line_block("position"))
        .withColumn(
            "settled", is_complete & F.lag(is_complete, 1, False).over(_block_window())
        )
        .where("NOT settled")
    )
    numbered_df = _with_weight_before(
        candidates, outline.figures["last_position"] or 0
    ).selectExpr(
        f"* EXCEPT ({BLOCK}, regular, settled, before, previous)",
        "before div target AS record_no",
        # Flag lines that look like complete records but are actually continuation lines.
        "looks_whole AND (before % target > 0 OR previous.weight <=> 0) AS absorbed",
    )
    return Repair(
        feeds, lines, outline, materialize(numbered_df, absorbed="count_if(absorbed)")
    )


def _with_weight_before(candidates: DataFrame, last_position: int) -> DataFrame:
    """Add the cumulative weight of a load's preceding candidates as ``before``, and the last one as ``previous``.

    If every load fits in one block, reuse the window that selected the candidates to avoid a shuffle.
    """
    weight = F.col("weight")
    line = F.struct("position", "weight")
    if last_position < running.BLOCK_LINES:
        running_total = F.sum(weight).over(
            _block_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return candidates.withColumns(
            {
                "before": running_total - weight,
                "previous": F.lag(line).over(_block_window()),
            }
        )
    materialized_df = materialize(candidates).frame
    return with_preceding_aggregates(
        materialized_df,
        ["load_id"],
        ["position"],
        sums={"before": weight},
        maxima={"previous": line},
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("load_id", BLOCK).orderBy("position")


def _compute_line_weights(
    lines: DataFrame, outline: BoundedFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Compute weights for lines that may need repair, keeping text only if it may be part of a multi-line record."""

    def get_weighted_lines(files: BoundedFrame) -> DataFrame:
        body = body_lines(
            lines,
            files,
            "load_id",
            "feed_id",
            "shift",
            "rough_blocks",
            "joining_blocks",
        )
        weights = {"weight": line_weight("line", feeds), "target": record_weight(feeds)}
        flags = {
            flag: F.array_contains(f"{flag}_blocks", block_slot())
            for flag in ("rough", "joining")
        }
        return body.withColumns(
            {**weights, **flags, "position": F.col("line_no") + F.col("shift")}
        )

    body = get_weighted_lines(outline.where("size(rough_blocks) > 0"))
    if (last_position := outline.figures["last_quoted_position"]) is None:
        body = body.withColumn("weight_inside", F.lit(None).cast("int"))
    else:
        quoted_lines = materialize(
            lines_inside_quotes(
                get_weighted_lines(outline.where("odd_quotes")), feeds, last_position
            )
        )
        body = body.join(
            quoted_lines.broadcast_if_small(), ["load_id", "position"], "left"
        )
    return body.where("rough OR weight_inside IS NOT NULL").selectExpr(
        *("load_id", "position", "file_id", "line_no", "target"),
        "weight = target AS looks_whole",
        "weight = target AND weight_inside IS NULL AS regular",
        "if(weight = target AND weight_inside IS NULL AND NOT joining, NULL, line) AS line",
        "coalesce(weight_inside, weight) AS weight",
    )
