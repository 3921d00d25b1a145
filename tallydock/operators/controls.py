"""Parse control records: the metadata and control totals a sender declares in a header, trailer or control file."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed, Field, case_by_feed_sql, feed_setting
from tallydock.functions.dates import DateRule
from tallydock.functions.numbers import MAX_PRECISION, NumberRule, exact_sum_sql
from tallydock.functions.sql import switch_sql, let_sql, literal
from tallydock.functions.text import normalize_spaces_sql, trim, trim_sql
from tallydock.operators.cells import split_cells

# Field names used to identify the fields of a control record.
LABELS = {
    "marker": "Record Type",
    "base_file": "Base File",
    "date": "Business date",
    "site": "Country Code",
    "count": "Record count",
    "total": "Hashsum",
}
DEFAULT_DATE_FORMAT = "yyyy-MM-dd"

# Trailer totals may have more decimal places than the total field, so sum them at this scale unless that overflows.
_FINE_SCALE = 18


def read_header_trailer(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse each file's ``header`` and ``trailer`` lines into ``control_state`` and ``declared``.

    The state is missing, bad_header, bad_trailer or ok. ``declared`` is populated only when the state is ok,
    and contains ``date``, ``site``, ``rows``, ``total`` and the total's decimal ``scale``.
    """
    files = _with_record(files, "head", "header", feeds, lambda feed: feed.header, "H")
    files = _with_record(
        files, "tail", "trailer", feeds, lambda feed: feed.trailer, "T"
    )
    state = """CASE WHEN header IS NULL THEN 'missing' WHEN head.declared IS NULL THEN 'bad_header'
                    WHEN tail.declared IS NULL THEN 'bad_trailer' ELSE 'ok' END"""
    header = F.col("head.declared")
    trailer = F.col("tail.declared")
    declared = F.struct(
        *[
            F.coalesce(header[name], trailer[name]).alias(name)
            for name in ("date", "site")
        ],
        *[
            F.coalesce(trailer[name], header[name]).alias(name)
            for name in ("rows", "total", "scale")
        ],
    )
    files_with_state = files.withColumn("control_state", F.expr(state))
    return files_with_state.withColumn(
        "declared", F.when(F.col("control_state") == "ok", declared)
    ).drop("header", "trailer", "head", "tail")


def read_control_files(control_lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse shared control files, keeping the first entry per feed, site, date and ``base_file``.

    ``base_file`` is lowercased. ``listed`` has the same schema as ``declared``, and is null if the entry is malformed.
    """
    records = _with_record(
        control_lines, "record", "line", feeds, lambda feed: feed.control_line
    )
    return records.groupBy(
        "feed_id", "site_id", "biz_dt", F.lower("record.base_file").alias("base_file")
    ).agg(F.min_by("record.declared", F.struct("file_id", "line_no")).alias("listed"))


def match_control_files(files: DataFrame, control_entries: DataFrame) -> DataFrame:
    """Fill null ``declared`` values from the matching entries returned by :func:`read_control_files`."""
    keyed_files = files.withColumn("base_file", F.lower(trim("file_name")))
    joined = keyed_files.join(
        control_entries, ["feed_id", "site_id", "biz_dt", "base_file"], "left"
    )
    return joined.withColumn("declared", F.coalesce("declared", "listed")).drop(
        "base_file", "listed"
    )


def merge_segments(
    files: DataFrame, load_columns: Sequence[str], feeds: Sequence[Feed]
) -> DataFrame:
    """Aggregate to one row per load, using the last segment's header and the sum of all trailers if all are valid."""

    def build_total_sql(feed: Feed) -> str:
        scales = (max(feed.total_scale, _FINE_SCALE), feed.total_scale)
        return f"coalesce({', '.join(exact_sum_sql('declared.total', scale) for scale in scales)})"

    segment_order = F.struct("file_name", "file_id")
    merged = F.struct(
        F.max_by("declared.date", segment_order).alias("date"),
        F.max_by("declared.site", segment_order).alias("site"),
        F.try_sum("declared.rows").alias("rows"),
        F.expr(case_by_feed_sql(feeds, build_total_sql, "string")).alias("total"),
        F.max("declared.scale").alias("scale"),
    )
    is_total_valid = merged["total"].isNotNull() | (F.count("declared.total") == 0)
    return files.groupBy(*load_columns).agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("body_lines").alias("body_lines"),
        F.when(
            F.bool_and(F.col("declared").isNotNull()) & is_total_valid, merged
        ).alias("declared"),
    )


def declared_site() -> Column:
    """Return the site declared in a control record, falling back to the file's site if the record omits it."""
    return F.when(F.col("declared").isNotNull(), F.coalesce("declared.site", "site_id"))


def site_matches() -> Column:
    return F.lower(declared_site()) == F.lower("site_id")


def date_matches(period: Column | None = None) -> Column:
    """Check whether the declared date equals the business date or, given a ``period`` such as month, is in the same period."""
    same_day = F.col("declared.date") == F.col("biz_dt")
    if period is None:
        return same_day
    declared, expected = (
        F.call_function("trunc", F.col(date_column), period)
        for date_column in ("declared.date", "biz_dt")
    )
    return F.coalesce(declared == expected, same_day)


def _with_record(
    df: DataFrame,
    output_column: str,
    line_column: str,
    feeds: Sequence[Feed],
    get_fields: Callable[[Feed], Sequence[Field]],
    default_marker: str | None = None,
) -> DataFrame:
    """Parse ``line_column`` into the struct ``output_column``. Fields absent from a feed's record layout are null."""
    feeds = [feed for feed in feeds if get_fields(feed)]
    date_rules: dict[DateRule, int] = {}
    total_rules: dict[NumberRule, int] = {}

    def build_layout(feed: Feed) -> dict:
        fields = get_fields(feed)
        field_names = [field.name for field in fields]
        layout = {
            key: field_names.index(label)
            for key, label in LABELS.items()
            if label in field_names
        }
        if "marker" in layout:
            layout["expected"] = fields[layout["marker"]].default or default_marker
        if "date" in layout:
            rule = DateRule(fields[layout["date"]].pattern or DEFAULT_DATE_FORMAT)
            layout["date_rule"] = date_rules.setdefault(rule, len(date_rules))
        if "total" in layout:
            field = fields[layout["total"]]
            rule = NumberRule(
                min(field.length, MAX_PRECISION), field.scale, feed.implied_decimals
            )
            layout["total_rule"] = total_rules.setdefault(rule, len(total_rules))
            layout["implied_scale"] = field.scale if feed.implied_decimals else None
        return layout

    int_fields_ddl = ", ".join(
        f"{key} int" for key in (*LABELS, "date_rule", "total_rule", "implied_scale")
    )
    layout = feed_setting(
        feeds, build_layout, f"struct<{int_fields_ddl}, expected string>"
    )
    cells = split_cells(normalize_spaces_sql(line_column), feeds, get_fields)
    record = F.expr(_record_sql(list(date_rules), list(total_rules)))
    return (
        df.withColumns({"_layout": layout, "_cells": cells})
        .withColumn(output_column, record)
        .drop("_layout", "_cells")
    )


def _record_sql(
    date_rules: Sequence[DateRule], total_rules: Sequence[NumberRule]
) -> str:
    """Build SQL that parses ``_cells`` using ``_layout`` into ``base_file`` and ``declared``, which is null if malformed."""
    digits_pattern = literal(r"\A\d+\z")
    decimals_pattern = literal(r"\.(\d*)")
    field_exprs = [
        f"if(layout.{key} IS NULL, NULL, coalesce({trim_sql(f'get(cells, layout.{key})')}, '')) AS {key}"
        for key in LABELS
    ]
    date = switch_sql(
        "layout.date_rule", [rule.parse_sql("text.date") for rule in date_rules]
    )
    total = switch_sql(
        "layout.total_rule",
        [f"try_cast({rule.parse_sql('text.total')} AS string)" for rule in total_rules],
    )
    declared = f"""struct(
        CAST({date} AS date) AS date,
        if(text.site = '', NULL, text.site) AS site,
        CASE WHEN text.count = '' THEN 0 WHEN text.count rlike {digits_pattern} THEN try_cast(text.count AS bigint)
        END AS rows,
        CASE WHEN text.total = '' THEN '0' WHEN layout.implied_scale IS NOT NULL THEN {total}
             WHEN {total} IS NOT NULL THEN text.total
        END AS total,
        coalesce(layout.implied_scale, length(regexp_extract(text.total, {decimals_pattern}, 1))) AS scale)"""
    is_valid = f"""
        (layout.expected IS NULL OR lower(text.marker) = lower(layout.expected)
            OR text.marker rlike {digits_pattern} AND ltrim('0', text.marker) = ltrim('0', layout.expected))
        AND (text.date IS NULL OR declared.date IS NOT NULL)
        AND (text.count IS NULL OR declared.rows IS NOT NULL)
        AND (text.total IS NULL OR declared.total IS NOT NULL)"""
    record = f"struct(text.base_file AS base_file, if({is_valid}, declared, NULL) AS declared)"
    return let_sql(
        record,
        layout="_layout",
        cells="_cells",
        text=f"struct({', '.join(field_exprs)})",
        declared=declared,
    )
