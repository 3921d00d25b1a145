"""Split records into cells, and measure how much of a record a line contains.

These functions take a SQL string expression, usually a column name, and select each row's layout by ``feed_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.catalog import (
    Feed,
    Field,
    case_by_feed_sql,
    feed_setting,
    feed_setting_sql,
)
from tallydock.functions.sql import let_sql, literal, regex_for


def split_cells(
    text: str,
    feeds: Sequence[Feed],
    get_fields: Callable[[Feed], Sequence[Field]] = lambda feed: feed.fields,
) -> Column:
    """Split a record into untrimmed cells. ``get_fields`` supplies the field widths for fixed-width layouts."""

    def get_field_slices(feed: Feed) -> list[dict[str, int]]:
        widths = [field.length for field in get_fields(feed)]
        return [
            {"start": start, "width": width}
            for start, width in zip(accumulate(widths, initial=1), widths)
        ]

    layout = feed_setting_sql(
        [feed for feed in feeds if feed.is_fixed],
        get_field_slices,
        "array<struct<start int, width int>>",
    )
    # Slicing by character rescans the string from the start for every cell. Seeking to a byte offset takes constant time.
    char_slices = f"transform({layout}, cut -> substr(whole, cut.start, cut.width))"
    byte_slices = let_sql(
        f"transform({layout}, cut -> string(substr(octets, cut.start, cut.width)))",
        octets="binary(whole)",
    )
    fixed_width_sql = let_sql(
        f"if(length(whole) = octet_length(whole), {byte_slices}, {char_slices})",
        whole=text,
    )

    def build_cells_sql(feed: Feed) -> str:
        return (
            fixed_width_sql
            if feed.is_fixed
            else split_sql(text, feed.delimiter, feed.quote)
        )

    return F.expr(case_by_feed_sql(feeds, build_cells_sql, "array<string>"))


def split_sql(text: str, delimiter: str, quote: str | None = None) -> str:
    """Build SQL that splits on a literal delimiter, preserving empty cells.

    A delimiter after an odd number of quotes is treated as data. Quoted cells have their enclosing
    quotes stripped and doubled quotes unescaped.
    """
    delimiter_regex = regex_for(delimiter)
    if not quote:
        return f"split({text}, {literal(delimiter_regex)}, -1)"
    quote_regex = regex_for(quote)
    quote_sql = literal(quote)
    escaped_quote_sql = literal(quote * 2)
    cell_pattern = literal(
        f"{delimiter_regex}((?:{quote_regex}[^{quote_regex}]*+{quote_regex}?|[^{quote_regex}{delimiter_regex}]++|(?!{delimiter_regex})[^{quote_regex}])*+)"
    )
    unquoted = f"""if(startswith(raw, {quote_sql}) AND endswith(raw, {quote_sql}) AND raw != {quote_sql},
        replace(substr(raw, 2, length(raw) - 2), {escaped_quote_sql}, {quote_sql}), raw)"""
    return f"transform(regexp_extract_all(concat({literal(delimiter)}, {text}), {cell_pattern}, 1), raw -> {unquoted})"


def line_weight(
    line: str, feeds: Sequence[Feed], inside_quotes: bool = False
) -> Column:
    """Measure how much of a record a line contains, as a weight that is additive when lines are joined by a space.

    The weight is the length plus one for fixed-width layouts, and otherwise the number of unquoted
    delimiters. ``inside_quotes`` treats the line as the continuation of an open quoted string.
    """

    def build_weight_sql(feed: Feed) -> str:
        if feed.is_fixed:
            return f"length({line}) + 1"
        text = line
        if feed.quote:
            quote_regex = regex_for(feed.quote)
            input_sql = (
                f"concat({literal(feed.quote)}, {line})" if inside_quotes else line
            )
            text = f"regexp_replace({input_sql}, {literal(f'({quote_regex})[^{quote_regex}]*+{quote_regex}?')}, {literal('$1')})"
        return f"{_count_occurrences_sql(text, feed.delimiter)} + {int(len(feed.fields) == 1)}"

    return F.expr(case_by_feed_sql(feeds, build_weight_sql, "int"))


def record_weight(feeds: Sequence[Feed]) -> Column:
    """Return the :func:`line_weight` of a complete record, which is never 0."""
    return feed_setting(
        feeds,
        lambda feed: (
            feed.record_size + 1 if feed.is_fixed else max(feed.record_size - 1, 1)
        ),
        "int",
    )


def is_whole(line: str, feeds: Sequence[Feed]) -> Column:
    """Check whether a line is exactly the size of one complete record."""
    return line_weight(line, feeds) - record_weight(feeds) == 0


def has_odd_quotes(line: str, feeds: Sequence[Feed]) -> Column:
    """Check whether a line has unbalanced quotes, meaning it opens or closes a multiline quoted string."""

    def build_odd_quotes_sql(feed: Feed) -> str:
        return (
            f"{_count_occurrences_sql(line, feed.quote)} % 2 = 1"
            if feed.quote and not feed.is_fixed
            else "false"
        )

    return F.expr(case_by_feed_sql(feeds, build_odd_quotes_sql, "boolean"))


def _count_occurrences_sql(text: str, substring: str) -> str:
    return f"int((octet_length({text}) - octet_length(replace({text}, {literal(substring)}))) div {len(substring.encode())})"
