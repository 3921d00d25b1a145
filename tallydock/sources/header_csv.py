"""Reader for CSV reports whose preamble, column order and column names vary from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import feed_setting
from tallydock.columns import LOAD_KEY
from tallydock.functions.numbers import NumberRule
from tallydock.functions.sql import regex_for, with_column_computed_once
from tallydock.functions.text import trim_sql
from tallydock.operators.cells import split_sql
from tallydock.operators.headers import rows_after_header, find_headers
from tallydock.operators.outline import join_file_lines
from tallydock.runtime.scratch import materialize
from tallydock.sources.landing import Landing
from tallydock.sources.reader import (
    PreparedLoads,
    Reader,
    repartition_by_feed_site_date,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class HeaderCsvReader(Reader):
    """Detects each file's header using the field aliases and reorders the data cells to match the feed's fields.

    Lines with too few cells, such as footers, are dropped, as are extra columns.
    Thousands separators are stripped from numeric cells. Files without a header are rejected.
    """

    def prepare(self, landing: Landing) -> PreparedLoads:
        files = landing.deliveries
        delivery_lines = join_file_lines(landing.lines, files.select("file_id"))
        first_line_nos = delivery_lines.groupBy("file_id").agg(
            F.min("line_no").alias("first_no")
        )
        file_starts = files.narrow(
            lambda df: df.select("file_id", "feed_id").join(first_line_nos, "file_id")
        )
        lines = join_file_lines(landing.lines, file_starts)
        strip_bom_sql = f"if(line_no = first_no AND startswith(line, '{BYTE_ORDER_MARK}'), substr(line, 2), line)"
        title_sql = "lower(" + trim_sql("""replace(text, '"')""") + ")"
        # Limit header parsing to lines that contain an alias of a feed's first field.
        aliases = [
            alias.replace('"', "").strip()
            for feed in landing.feeds
            for alias in feed.fields[0].aliases
        ]
        contains_alias = F.replace("line", F.lit('"')).rlike(
            "(?iu)" + "|".join(map(regex_for, aliases))
        )
        # Prevent predicate pushdown below the join, which would run the regex on every other feed's lines too.
        candidates = with_column_computed_once(lines, "mentions", contains_alias).where(
            "mentions"
        )
        headers = find_headers(
            _with_cells(candidates, strip_bom_sql),
            landing.feeds,
            title_sql,
            by_alias_order=False,
        )

        outcome = F.when(F.col("header_no").isNull(), "no_header").alias("outcome")
        loads = materialize(
            landing.loads.join(headers, "file_id", "left").select("*", outcome),
            "file_id",
        )
        column_mappings = loads.select(
            "file_id",
            *LOAD_KEY,
            "header_no",
            F.expr("layouts[0].positions AS positions"),
        )
        numeric_flags = feed_setting(
            landing.feeds,
            lambda feed: [
                isinstance(feed.rule(field), NumberRule) for field in feed.fields
            ],
            "array<boolean>",
        )
        align_sql = "zip_with(positions, numeric, (at, is_number) -> if(is_number, replace(cells[at], ','), cells[at]))"
        records = (
            _with_cells(
                repartition_by_feed_site_date(
                    rows_after_header(landing.lines, column_mappings)
                ),
                "line",
            )
            .where("size(cells) > array_max(positions)")
            .withColumn("numeric", numeric_flags)
        )
        return PreparedLoads(
            loads.frame, records.withColumn("cells", F.expr(align_sql))
        )


def _with_cells(lines: DataFrame, text: str) -> DataFrame:
    return with_column_computed_once(lines, "cells", F.expr(split_sql(text, ",", '"')))
