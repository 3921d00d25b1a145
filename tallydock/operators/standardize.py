"""Standardize text cells into typed values: clean, apply defaults, validate and convert.

Validation reads the fields to check from a per-feed constant, so one expression serves any number
of feeds and grows only with the number of distinct rules. Conversion to a feed's table schema is a
single generated projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import (
    SHEET_LAYOUTS,
    Feed,
    Field,
    ParseRule,
    case_by_feed_sql,
    feed_setting_sql,
)
from tallydock.functions.dates import DateRule
from tallydock.functions.numbers import NUMBER_PATTERN, NumberRule
from tallydock.functions.sql import (
    switch_sql,
    let_sql,
    literal,
    with_column_computed_once,
)
from tallydock.functions.text import clean_sql, strip_control_chars_sql

_SPEC_TYPE = (
    "array<struct<cell int, name string, format string, default string, rule int>>"
)

# Java's regex engine is recursive, so the pattern for a very wide feed is split into several.
_FIELDS_PER_PATTERN = 50


class _Fields:
    """Builds SQL over the cleaned text of a subset of each feed's fields."""

    def __init__(
        self,
        feeds: Sequence[Feed],
        get_rule: Callable[[Feed, Field], ParseRule | bool | None],
    ):
        """``get_rule`` returns a field's rule, ``True`` to treat it as plain text, or a falsy value to exclude it."""
        self._rules: dict[ParseRule | bool, int] = {}

        def build_specs(feed: Feed) -> list[dict]:
            return [
                {
                    "cell": index,
                    "name": field.name,
                    "format": field.format,
                    "default": _default(feed, field),
                }
                | {"rule": self._rules.setdefault(rule, len(self._rules))}
                for index, field in enumerate(feed.fields)
                if (rule := get_rule(feed, field))
            ]

        self._specs = feed_setting_sql(feeds, build_specs, _SPEC_TYPE)

    def each_sql(self, body_sql: str) -> str:
        """Build an array expression applying ``body_sql`` to each field's ``spec`` and cleaned or default ``text``."""
        cleaned = clean_sql("cells[spec.cell]")
        text = (
            f"if(spec.default IS NOT NULL AND {cleaned} = '', spec.default, {cleaned})"
        )
        return f"zip_with({self._specs}, transform({self._specs}, spec -> {text}), (spec, text) -> {body_sql})"

    def rows(self, df: DataFrame, struct_sql: str, *passthrough_cols: str) -> DataFrame:
        """Explode to one row per record and field, with ``passthrough_cols`` and the fields of ``struct_sql``."""
        return with_column_computed_once(df, "cells", F.col("cells")).selectExpr(
            *passthrough_cols, f"inline({self.each_sql(struct_sql)})"
        )

    def by_rule_sql(self, build_sql: Callable[[ParseRule], str]) -> str:
        """Build SQL that dispatches on the field's rule, for use in the body of :meth:`each_sql`."""
        return switch_sql("spec.rule", [build_sql(rule) for rule in self._rules])


def with_errors(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``errors``, the names of the fields that fail number or date validation, in field order.

    As a fast path, one regular expression per feed accepts records in the usual format. Only the
    remaining records are parsed cell by cell.
    """
    typed_fields = _Fields(feeds, Feed.rule)
    is_invalid = typed_fields.by_rule_sql(
        lambda rule: f"isnull({rule.parse_sql('text')}) AND NOT {rule.is_absent_sql('text')}"
    )
    invalid_names = typed_fields.each_sql(f"if(boolean({is_invalid}), spec.name, NULL)")
    errors = f"if({case_by_feed_sql(feeds, _fast_path_valid_sql, 'boolean')}, array(), filter({invalid_names}, name -> name IS NOT NULL))"
    return df.withColumn("errors", F.expr(errors))


def total_field_value(feeds: Sequence[Feed]) -> Column:
    """Return each record's total field as a string. A text field is used only where its value is numeric."""

    def build_total_sql(feed: Feed) -> str:
        if not (field := feed.total_field):
            return "string(NULL)"
        text = _or_default("text", feed, field)
        rule = feed.rule(field)
        if isinstance(rule, NumberRule):
            value = f"try_cast({rule.parse_sql(text)} AS string)"
        else:
            value = f"if({text} rlike {literal(NUMBER_PATTERN)}, {text}, NULL)"
        return let_sql(value, text=clean_sql(f"cells[{feed.fields.index(field)}]"))

    return F.expr(case_by_feed_sql(feeds, build_total_sql, "string"))


def to_typed(
    df: DataFrame,
    feed: Feed,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    fields: Sequence[Field] | None = None,
    all_valid: bool = False,
) -> DataFrame:
    """Project one typed column per field of ``feed``, between the SQL expressions ``before`` and ``after``.

    Missing or invalid values become null. ``fields`` limits the result to a subset of the feed's fields.
    ``all_valid`` skips revalidation; set it only if :func:`with_errors` found no errors in ``df``.
    """
    index_by_field = {field: index for index, field in enumerate(feed.fields)}

    def build_column_sql(field: Field) -> str:
        rule = feed.rule(field)
        index = index_by_field[field]
        value_sql = _or_default(f"trim(_texts[{index}])", feed, field)
        if _is_verbatim(feed) and not rule:
            value_sql = f"cells[{index}]"
        if rule:
            value_sql = (
                rule.convert_sql(value_sql) if all_valid else rule.parse_sql(value_sql)
            )
        return f"{value_sql} AS `{field.column}`"

    cleaned_df = df.withColumn("_texts", F.expr(strip_control_chars_sql("cells")))
    return cleaned_df.selectExpr(
        *before,
        *map(build_column_sql, feed.fields if fields is None else fields),
        *after,
    )


def date_values(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per record and date field, with its ``text``, parsed ``value`` and parse ``state``."""
    return _values(df, feeds, DateRule, "timestamp_ntz")


def number_values(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per record and numeric field. Field types differ, so ``value`` is the exact number as a string."""
    return _values(df, feeds, NumberRule, "string").drop("fld_format")


def profile_text_fields(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Compute counts, maximum length and a distinct estimate (standard error below 1%) per profiled text field."""
    profiled_fields = _Fields(
        feeds, lambda feed, field: field.is_profiled and feed.rule(field) is None
    )
    values_df = profiled_fields.rows(
        df, "struct(spec.name AS fld_nm, text AS text)", "feed_id"
    )
    distinct_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.nullif("text", F.lit("")), 15)
    )
    return values_df.groupBy("feed_id", "fld_nm").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.count_if(F.col("text") == "").alias("blank_count"),
        F.max(F.length("text")).alias("max_length"),
        distinct_estimate.alias("distinct_estimate"),
    )


def _values(
    df: DataFrame, feeds: Sequence[Feed], rule_type: type, value_type: str
) -> DataFrame:
    fields = _Fields(
        feeds,
        lambda feed, field: (
            rule if isinstance(rule := feed.rule(field), rule_type) else None
        ),
    )
    value_sql = fields.by_rule_sql(
        lambda rule: f"try_cast({rule.parse_sql('text')} AS {value_type})"
    )
    is_absent = fields.by_rule_sql(lambda rule: rule.is_absent_sql("text"))
    struct_sql = f"""struct(spec.name AS fld_nm, spec.format AS fld_format, text AS text,
        boolean({is_absent}) AS absent, CAST({value_sql} AS {value_type}) AS value)"""
    state_sql = """CASE WHEN text = '' THEN 'blank' WHEN absent THEN 'placeholder'
                    WHEN value IS NULL THEN 'invalid' ELSE 'parsed' END AS state"""
    values_df = fields.rows(df, struct_sql, "file_id", "line_no")
    return values_df.selectExpr(
        "file_id", "line_no", "fld_nm", "fld_format", "text", state_sql, "value"
    )


def _fast_path_valid_sql(feed: Feed) -> str:
    """Build a predicate that only valid records pass: every checked cell is blank or in its rule's usual format."""
    typed_fields = [
        (index, field, rule)
        for index, field in enumerate(feed.fields)
        if (rule := feed.rule(field))
    ]
    predicates = []
    for start in range(0, len(typed_fields), _FIELDS_PER_PATTERN):
        chunk = typed_fields[start : start + _FIELDS_PER_PATTERN]
        patterns = [
            f" *+(?:{rule.usual_form}){'' if field.default else '?'} *+"
            for _, field, rule in chunk
        ]
        cells_sql = ", ".join(f"cells[{index}]" for index, _, _ in chunk)
        predicates.append(
            f"concat_ws(chr(0), {cells_sql}) rlike "
            + literal(r"\A" + r"\x00".join(patterns) + r"\z")
        )
    return " AND ".join(predicates) or "true"


def _or_default(text: str, feed: Feed, field: Field) -> str:
    default = _default(feed, field)
    return f"if({text} = '', {literal(default)}, {text})" if default else text


def _is_verbatim(feed: Feed) -> bool:
    """Return whether the reader's output is used as is, which applies to spreadsheet cells and log regex matches."""
    return feed.layout in (*SHEET_LAYOUTS, "REGX")


def _default(feed: Feed, field: Field) -> str | None:
    return None if _is_verbatim(feed) else field.default
