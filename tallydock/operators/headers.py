"""Map columns to feed fields using a header row that may appear anywhere in the file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import YEAR_MARK, Feed, feed_setting
from tallydock.functions.sql import let_sql, literal, with_column_computed_once
from tallydock.operators.outline import join_file_lines
from tallydock.runtime.scratch import BoundedFrame

# Sentinel position for a field populated with the year instead of a cell value.
YEAR_POSITION = -1


def find_headers(
    rows: DataFrame,
    feeds: Sequence[Feed],
    title_sql: str,
    *,
    by_alias_order: bool,
    first_year: int = 0,
) -> DataFrame:
    """Search the ``cells`` of ``rows`` for headers, and return ``header_no`` and ``layouts`` for each file that has one.

    The header is the first row in which every field has a cell matching one of its aliases, after both
    are normalized by ``title_sql``, an expression over ``text``. If several cells match, the leftmost is
    used or, with ``by_alias_order``, the rightmost cell for the alphabetically first matching alias.

    A layout contains the zero-based ``positions`` of the fields. Aliases with a year placeholder produce one layout
    per ``year``, starting at ``first_year`` and continuing while the header has all of that year's columns.
    """

    def get_aliases(feed: Feed) -> list[list[str] | None]:
        return [
            None if field in feed.year_fields else sorted(field.aliases)
            for field in feed.fields
        ]

    setting_columns = {
        "aliases": feed_setting(feeds, get_aliases, "array<array<string>>"),
        "by_year": feed_setting(feeds, lambda feed: feed.has_year_columns, "boolean"),
    }
    has_title = (
        f"arrays_overlap({_field_titles_sql(title_sql, str(first_year))}, titles)"
    )
    headers = (
        with_column_computed_once(
            rows, "titles", F.expr(f"transform(cells, text -> {title_sql})")
        )
        .withColumns(setting_columns)
        .where(f"forall(aliases, names -> names IS NULL OR {has_title})")
        .groupBy("file_id", "feed_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("titles", "line_no").alias("titles"),
        )
    )
    layouts = _layouts_sql(title_sql, by_alias_order, first_year)
    return headers.withColumns(setting_columns).selectExpr(
        "file_id", "header_no", f"{layouts} AS layouts"
    )


def has_column_collision() -> Column:
    """Check whether any of a file's ``layouts`` maps two fields to the same column."""
    return F.expr(
        "exists(layouts, layout -> size(array_distinct(layout.positions)) < size(layout.positions))"
    )


def rows_after_header(rows: DataFrame, headers: BoundedFrame) -> DataFrame:
    """Return the rows after each file's header, joined with the columns of ``headers``."""
    return join_file_lines(rows, headers).where("line_no > header_no")


def _field_titles_sql(title_sql: str, year: str) -> str:
    """Build SQL that substitutes the year into a field's aliases (``names``) and normalizes them into header titles."""
    resolved_aliases = (
        f"transform(names, name -> replace(name, {literal(YEAR_MARK)}, string({year})))"
    )
    return f"transform({resolved_aliases}, text -> {title_sql})"


def _layouts_sql(title_sql: str, by_alias_order: bool, first_year: int) -> str:
    """Build SQL for one layout per year, bounded by the number of ``titles``, keeping those before the first incomplete one."""
    matched_titles = f"array_intersect({_field_titles_sql(title_sql, 'year')}, titles)"
    if by_alias_order:
        position = (
            f"size(titles) - array_position(reverse(titles), get({matched_titles}, 0))"
        )
    else:
        position = f"array_min(transform({matched_titles}, title -> array_position(titles, title))) - 1"
    positions = f"transform(aliases, names -> if(names IS NULL, {YEAR_POSITION}, int({position})))"
    years = f"sequence({first_year}, {first_year} + if(by_year, size(titles), 0))"
    return let_sql(
        "slice(tried, 1, array_position(array_append(gaps, true), true) - 1)",
        tried=f"transform({years}, year -> struct(year AS year, {positions} AS positions))",
        gaps="transform(tried, layout -> exists(layout.positions, position -> position IS NULL))",
    )
