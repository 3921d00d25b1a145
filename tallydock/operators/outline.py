"""Locate the header, body and trailer of each flat file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches
from tallydock.functions.sql import literal, named
from tallydock.operators.cells import has_odd_quotes, line_weight, record_weight
from tallydock.operators.joins import SALT_BUCKETS, join_lookup
from tallydock.operators.running import line_block
from tallydock.runtime.scratch import BoundedFrame, materialize

EOF_MARKER = "\x1a"

_BOUNDARY_AGGREGATES = {
    "lines": "sum(lines)",
    "first_no": "min(first_no)",
    "last_no": "max(last_no)",
    "first_line": "min_by(first_line, first_no)",
    "last_line": "max_by(last_line, last_no)",
    "first_weight": "min_by(first_weight, first_no)",
    "last_weight": "max_by(last_weight, last_no)",
    "odd_quotes": "bool_or(odd_quotes)",
}


def outline_files(
    files: BoundedFrame,
    lines: DataFrame,
    feeds: Sequence[Feed],
    control_lines: bool = True,
) -> BoundedFrame:
    """Return one row per delivered file, using a single aggregation pass that shuffles no body text.

    Adds these columns to ``files``:

    * ``header`` and ``trailer``: the control lines, or null if the file has none. Spark must sort lines to
      aggregate their text, so disable ``control_lines`` in jobs that do not need these columns;
    * ``body_first``, ``body_last`` and ``body_lines``: the body's first and last line numbers and its line count;
    * ``shift``: the offset added to ``line_no`` to get the line's position in its load, across segments;
    * ``odd_quotes``: whether any line in the load has unbalanced quotes;
    * ``rough_blocks``: the :func:`block_slot` of each block where that block or the previous one has a line
      that is not a complete record. Only these blocks need record repair;
    * ``joining_blocks``: likewise for lines with unbalanced quotes or no delimiter, which a complete-looking
      line may be merged with.

    The result's ``figures`` hold the maximum position overall and among loads with ``odd_quotes``.
    """
    metadata_df = files.frame.drop("content")
    summary_df = metadata_df.join(
        _summarize_lines(files, lines, feeds), "file_id", "left"
    ).withColumns(
        {
            "shift": -F.col("first_no"),
            "framed": feed_matches(feeds, lambda feed: feed.control == "HT"),
        }
    )
    if any(feed.segmented for feed in feeds):
        summary_df = _combine_segments(summary_df)
    outline = summary_df.selectExpr(
        *metadata_df.columns,
        "if(framed AND lines >= 2, first_line, NULL) AS header",
        "if(framed AND lines >= 2, last_line, NULL) AS trailer",
        "first_no + int(framed) AS body_first",
        "last_no - int(framed) AS body_last",
        "greatest(lines - 2 * int(framed), 0) AS body_lines",
        "shift",
        "odd_quotes",
        "rough_blocks",
        "joining_blocks",
    )
    return materialize(
        outline if control_lines else outline.drop("header", "trailer"),
        "file_id",
        last_position="max(body_last + shift)",
        last_quoted_position="max(if(odd_quotes, body_last + shift, NULL))",
    )


def body_lines(lines: DataFrame, outline: BoundedFrame, *columns: str) -> DataFrame:
    """Return the body lines of the files in ``outline``, joined with the given file-level ``columns``."""
    files = outline.select("file_id", "body_first", "body_last", *columns)
    if files.is_small:
        joined_df = join_file_lines(lines, files)
    else:
        # Derive each file's blocks from its line numbers to salt the join without another scan of the lines.
        first_block = line_block("body_first")
        last_block = line_block("body_last")
        blocks = F.sequence(
            first_block, F.least(last_block, first_block + SALT_BUCKETS - 1)
        )
        salted_df = files.frame.withColumn(
            "_slot",
            F.explode(F.transform(blocks, lambda block: F.pmod(block, SALT_BUCKETS))),
        )
        pruned_lines = lines.where(F.col("file_id").between(*files.ranges["file_id"]))
        joined_df = (
            pruned_lines.withColumn("_slot", block_slot())
            .join(salted_df, ["file_id", "_slot"])
            .drop("_slot")
        )
    return joined_df.where("line_no >= body_first AND line_no <= body_last").drop(
        "body_first", "body_last"
    )


def block_slot() -> Column:
    """Return a line's block number modulo ``SALT_BUCKETS``, which bounds the size of per-file block lists."""
    return F.pmod(line_block(), SALT_BUCKETS)


def join_file_lines(lines: DataFrame, files: BoundedFrame) -> DataFrame:
    """Join ``lines`` to ``files`` on ``file_id``, keeping large files distributed across many tasks."""
    return join_lookup(lines, files, ["file_id"], spread=line_block())


def _summarize_lines(
    files: BoundedFrame, lines: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Aggregate line statistics per file.

    Each candidate EOF marker is grouped separately so it can be dropped if it turns out to be the last line.
    """
    line_stats = join_file_lines(lines, files.select("file_id", "feed_id")).withColumns(
        {
            "block": line_block(),
            "mark_no": F.expr(
                f"if(startswith(line, {literal(EOF_MARKER)}), line_no, NULL)"
            ),
            "odd_quotes": has_odd_quotes("line", feeds),
            "weight": line_weight("line", feeds),
        }
    )
    partial_stats = line_stats.groupBy("file_id", "feed_id", "block", "mark_no").agg(
        *named(
            lines="count(1)",
            first_no="min(line_no)",
            last_no="max(line_no)",
            odd_quotes="bool_or(odd_quotes)",
        ),
        *named(
            first_line="min_by(line, line_no)",
            last_line="max_by(line, line_no)",
            lightest="min(weight)",
        ),
        *named(
            first_weight="min_by(weight, line_no)",
            last_weight="max_by(weight, line_no)",
        ),
        F.count_if(F.col("weight") != record_weight(feeds)).alias("misfits"),
    )
    stats_without_eof = partial_stats.selectExpr(
        "*", "max(last_no) OVER (PARTITION BY file_id) AS end_no"
    ).where("NOT mark_no <=> end_no")
    blocks = stats_without_eof.groupBy("file_id", "feed_id", "block").agg(
        *named(
            **_BOUNDARY_AGGREGATES,
            misfits="sum(misfits)",
            joins="bool_or(odd_quotes OR lightest = 0)",
        )
    )
    slot = F.pmod("block", SALT_BUCKETS)
    slot_sets = [
        F.collect_set(F.when(F.col(flag), slot)).alias(f"{flag}_blocks")
        for flag in ("rough", "joining")
    ]
    return (
        _mark_blocks(blocks, feeds)
        .groupBy("file_id")
        .agg(*named(**_BOUNDARY_AGGREGATES), *slot_sets)
    )


def _mark_blocks(blocks: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``rough`` and ``joining`` flags to each block.

    Headers and trailers do not count as size mismatches. A segment may start mid-record, so its first
    block is always flagged.
    """
    file_window = Window.partitionBy("file_id").orderBy("block")
    is_first = F.lag("block").over(file_window).isNull()
    is_last = F.lead("block").over(file_window).isNull()
    has_control_lines = feed_matches(feeds, lambda feed: feed.control == "HT")
    is_segmented = feed_matches(feeds, lambda feed: feed.segmented)
    header_mismatch, trailer_mismatch = (
        (
            has_control_lines
            & is_boundary
            & (F.col(weight_column) != record_weight(feeds))
        ).cast("int")
        for is_boundary, weight_column in (
            (is_first, "first_weight"),
            (is_last, "last_weight"),
        )
    )
    flags = {
        "rough": (F.col("misfits") > header_mismatch + trailer_mismatch)
        | F.col("odd_quotes")
        | is_segmented & is_first,
        "joining": F.col("joins") | is_segmented & is_first,
    }
    return blocks.withColumns(flags).withColumns(
        {flag: F.max(flag).over(file_window.rowsBetween(-1, 0)) for flag in flags}
    )


def _combine_segments(files: DataFrame) -> DataFrame:
    """Make positions contiguous across a load's segments, and propagate ``odd_quotes`` to all of them."""
    window_sql = "PARTITION BY load_id ORDER BY file_name, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return files.selectExpr(
        "* EXCEPT (shift, odd_quotes)",
        f"shift + coalesce(sum(last_no - first_no + 1) OVER ({window_sql}), 0) AS shift",
        "max(odd_quotes) OVER (PARTITION BY load_id) AS odd_quotes",
    )
