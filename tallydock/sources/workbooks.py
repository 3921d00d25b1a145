"""Read spreadsheets with a detected header row, with no header, or with one column per measure and year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed, ParseRule, feed_matches, feed_setting
from tallydock.columns import LOAD_KEY
from tallydock.functions.dates import DateRule
from tallydock.functions.sql import switch_sql, let_sql, literal
from tallydock.functions.text import trim_sql
from tallydock.operators.headers import (
    YEAR_POSITION,
    rows_after_header,
    find_headers,
    has_column_collision,
)
from tallydock.runtime.scratch import materialize
from tallydock.sources.containers import unpack_files
from tallydock.sources.landing import Landing
from tallydock.sources.reader import (
    PreparedLoads,
    Reader,
    repartition_by_feed_site_date,
)
from tallydock.sources.xlsx import ROW_SCHEMA, sheet_rows

# Placeholders that users enter for missing numeric values, in lowercase.
NULL_MARKERS = ("na", "nm", "n.a.")

_LAYOUTS_TYPE = "array<struct<year int, positions array<int>>>"
_WHITESPACE, _NOT_PART_OF_A_TITLE = literal(r"\s+"), literal(r"[\s$#@]")


@dataclass(frozen=True)
class WorkbookReader(Reader):
    """Produces one record per sheet row with a non-empty mapped cell, or one per row and year for yearly layouts.

    Header matching ignores case, whitespace, ``$``, ``#`` and ``@``. A workbook may be rejected as
    unreadable, no_sheet, no_header or shared_column.
    """

    first_year: int = 2019

    def prepare(self, landing: Landing) -> PreparedLoads:
        feeds = landing.feeds
        sheet_name = feed_setting(feeds, lambda feed: feed.sheet_name, "string").alias(
            "sheet_name"
        )
        files = landing.deliveries.frame.select(
            "file_id", "feed_id", "content", sheet_name
        )
        normalize_sql = f"transform(cells, cell -> regexp_replace({trim_sql('cell')}, {_WHITESPACE}, ' '))"
        parsed_df = materialize(
            unpack_files(files, sheet_rows, ROW_SCHEMA, "sheet_name").withColumn(
                "cells", F.expr(normalize_sql)
            )
        ).frame
        rows = parsed_df.where("line_no IS NOT NULL")

        read_errors = parsed_df.where("problem IS NOT NULL").select(
            "file_id", "problem"
        )
        reject_reason = F.when(F.col("layouts").isNull(), "no_header").when(
            has_column_collision(), "shared_column"
        )
        loads_with_layouts = self._with_layouts(
            landing.loads.join(read_errors, "file_id", "left"), rows, feeds
        )
        loads = materialize(
            loads_with_layouts.withColumn(
                "outcome", F.coalesce("problem", reject_reason)
            )
        )

        valid_loads = loads.where("outcome IS NULL").select(
            "file_id", *LOAD_KEY, "header_no", "layouts"
        )
        return PreparedLoads(
            loads.frame,
            repartition_by_feed_site_date(
                _extract_records(
                    rows_after_header(rows.drop("feed_id"), valid_loads), feeds
                )
            ),
        )

    def _with_layouts(
        self, files: DataFrame, rows: DataFrame, feeds: Sequence[Feed]
    ) -> DataFrame:
        """Add each file's ``header_no`` and ``layouts``. Headerless feeds map fields by position from column A."""
        header_feeds = [feed for feed in feeds if feed.layout == "XLSX"]
        header_key_sql = f"lower(regexp_replace(text, {_NOT_PART_OF_A_TITLE}, ''))"
        candidates = rows.where(feed_matches(header_feeds))
        headers = find_headers(
            candidates,
            header_feeds,
            header_key_sql,
            by_alias_order=True,
            first_year=self.first_year,
        )
        headerless_feeds = [feed for feed in feeds if feed not in header_feeds]
        positional_layouts = feed_setting(
            headerless_feeds,
            lambda feed: [{"positions": list(range(len(feed.fields)))}],
            _LAYOUTS_TYPE,
        )
        layout_columns = {
            "header_no": F.coalesce("header_no", F.lit(0)),
            "layouts": F.coalesce("layouts", positional_layouts),
        }
        return files.join(headers, "file_id", "left").withColumns(layout_columns)


def _extract_records(rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Select each layout's cells and normalize numbers and dates to the formats their fields expect."""
    rule_to_index: dict[ParseRule | None, int] = {}
    rule_indexes: Column = feed_setting(
        feeds,
        lambda feed: [
            rule_to_index.setdefault(feed.rule(field), len(rule_to_index))
            for field in feed.fields
        ],
        "array<int>",
    )
    cell_sql = let_sql(
        switch_sql("rule", [_build_cell_sql(rule) for rule in rule_to_index]),
        text=f"if(at = {YEAR_POSITION}, string(year), coalesce(get(cells, at), ''))",
    )
    exploded_df = (
        rows.where("exists(flatten(layouts.positions), at -> get(cells, at) != '')")
        .selectExpr(
            *LOAD_KEY, "file_id", "line_no", "cells", "date_cells", "inline(layouts)"
        )
        .withColumn("rules", rule_indexes)
    )
    return exploded_df.withColumn(
        "cells", F.expr(f"zip_with(positions, rules, (at, rule) -> string({cell_sql}))")
    )


def _build_cell_sql(rule: ParseRule | None) -> str:
    if rule is None:
        return "text"
    if isinstance(rule, DateRule):
        format_sql = (
            f"coalesce(date_format(try_cast(text AS date), {literal(rule.format)}), '')"
        )
        return f"if(array_contains(date_cells, at), {format_sql}, if(isnull({rule.parse_sql('text')}), '', text))"
    return f"if(lower(text) IN ({', '.join(map(literal, NULL_MARKERS))}), '', replace(text, ','))"
