"""Feed definitions: source file formats and their target tables.

Definitions are configuration. They are read from the ``feeds`` and ``feed_fields`` tables, which do
not grow with data volume, and are compiled into column expressions.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.dates import DateRule
from tallydock.functions.format_names import NAMED_FORMATS
from tallydock.functions.numbers import MAX_PRECISION, DEFAULT_SCALE, NumberRule
from tallydock.functions.sql import switch_sql, literal, map_lookup_sql
from tallydock.functions.text import column_name
from tallydock.operators.replacements import Replacement

# Codes used in the catalog tables.
DATA_ROLES = ("PK", "FI", "FK", "BK")
NUMBER_TYPES = ("N", "S", "P")
FIELD_TYPES = ("A", "O", "N", "S", "P", "D", "T", "F")
FLAT_LAYOUTS = ("FXD", "DEL")
FIXED_LAYOUTS = ("FXD", "FXD2DEL")
SHEET_LAYOUTS = ("XLSX", "XLSX_NOHDR")
OVERWRITE_LOAD_TYPES = ("FLL", "APD")
FILE_LOAD, WAREHOUSE_LOAD = 21, 33

# For sheets with one column per year: the year placeholder in column headers, and the alias of the year field.
YEAR_MARK, YEAR_ALIAS = "{$year}", "YEAR"

# The child feed that a bundle manifest's record count refers to, unless the catalog specifies one.
COUNTED_CHILDREN = {"site_bundle": "site_hits"}

LINEAGE_COLUMNS = (
    "file_id",
    "line_no",
    "proc_instance_id",
    "proc_ts",
    "site_id",
    "biz_dt",
)

ParseRule = DateRule | NumberRule


class DefinitionError(ValueError):
    """Raised when a feed definition is invalid."""


@dataclass(frozen=True)
class Field:
    """One field of a data record or control record.

    Attributes:
        data_type: A or O (text), N, S or P (number), D or T (date), or F (document file name).
        format: A date pattern or named format. If set, the field is a timestamp regardless of its type.
        role: PK for the primary key; other values are only used by the catalog.
        optionality: How many documents of a file field may be missing: M, O, a count or a proportion.
        is_total: Whether the source's control total is the sum of this field.
        regex: The pattern that extracts the field from a log line.
        aliases: Accepted column headers for the field.
    """

    name: str
    data_type: str = "A"
    length: int = 1
    scale: int = 0
    format: str | None = None
    default: str | None = None
    role: str = "FI"
    description: str | None = None
    optionality: str | None = None
    is_total: bool = False
    is_profiled: bool = False
    regex: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def column(self) -> str:
        return column_name(self.name)

    @property
    def pattern(self) -> str | None:
        return NAMED_FORMATS.get(self.format, self.format)


@dataclass(frozen=True)
class Route:
    """A routing rule that maps a site, file type and document type to a search collection and search pattern."""

    site_id: str | None
    file_type: str | None
    doc_type: str | None
    collection: str | None
    regex: str | None = None


@dataclass(frozen=True)
class Feed:
    """The definition of a file feed that is delivered per site and business date.

    Attributes:
        layout: FXD (fixed width), DEL (delimited), FXD2DEL (fixed width in a site's charset), CSV (with
            header detection), XLSX, XLSX_NOHDR (without a header), REGX (logs) or BUNDLE.
        control: Location of the source's control counts: HT (header and trailer), C (control file) or N (none).
        implied_decimals: Whether numbers omit the decimal point, with the last ``scale`` digits as the fraction.
        century_start: The earliest year that a two-digit year can resolve to.
        segmented: Whether a delivery is split into files with the suffixes ``_01``, ``_02`` and so on.
        load_type: FLL (full) and APD (delta) overwrite their site and date partition; HST and ADD append a run.
        compacts: For append feeds, whether each load ends by compacting the runs for its site and date.
        error_threshold: Invalid records allowed per load: a fraction if below 1, otherwise a count.
        date_period: If set (e.g. month), the declared date only has to be in the same period as the business date.
        parent_id: The bundle that contains this feed as the member ``file_name``.
        counted_child: For a bundle, the child feed whose valid records are counted in the manifest.
        replacements: Rules for the ``replace_text`` hook.
    """

    feed_id: str
    table: str
    layout: str | None
    fields: tuple[Field, ...]
    header: tuple[Field, ...] = ()
    trailer: tuple[Field, ...] = ()
    control_line: tuple[Field, ...] = ()
    control: str = "N"
    delimiter: str = "|"
    quote: str | None = None
    implied_decimals: bool = False
    century_start: int = DateRule.first_year
    segmented: bool = False
    load_type: str = "HST"
    compacts: bool = False
    frequency: str = "D"
    source_system: str | None = None
    error_threshold: Decimal = Decimal(0)
    date_period: str | None = None
    waived_checks: tuple[str, ...] = ()
    file_name: str | None = None
    sheet_name: str | None = None
    parent_id: str | None = None
    counted_child: str | None = None
    routes: tuple[Route, ...] = ()
    replacements: tuple[Replacement, ...] = ()
    prepare_hook: str | None = None
    document_hook: str | None = None

    @property
    def is_fixed(self) -> bool:
        return self.layout in FIXED_LAYOUTS

    @property
    def record_size(self) -> int:
        """The record length in characters for fixed-width layouts, otherwise the number of fields."""
        return (
            sum(field.length for field in self.fields)
            if self.is_fixed
            else len(self.fields)
        )

    @property
    def replaces(self) -> bool:
        """Whether a load overwrites its site and date partition instead of appending a run."""
        return self.load_type in OVERWRITE_LOAD_TYPES

    @property
    def total_field(self) -> Field | None:
        return next((field for field in self.fields if field.is_total), None)

    @property
    def total_scale(self) -> int:
        """The decimal scale used to sum the control total field."""
        rule = self.total_field and self.rule(self.total_field)
        return rule.scale if isinstance(rule, NumberRule) else DEFAULT_SCALE

    @property
    def version(self) -> str:
        """A hash of the settings that determine how records are split, typed and stored."""
        fields = [
            (f.name, f.data_type, f.length, f.scale, f.format, f.default, f.is_total)
            for f in self.fields
        ]
        settings = (
            self.table,
            self.layout,
            self.delimiter,
            self.quote,
            self.implied_decimals,
            self.replaces,
        )
        return hashlib.sha256(repr((fields, settings)).encode()).hexdigest()[:16]

    @property
    def has_year_columns(self) -> bool:
        return any(
            YEAR_MARK in alias for field in self.fields for alias in field.aliases
        )

    @property
    def year_fields(self) -> tuple[Field, ...]:
        """Fields that are populated with the year instead of being read from a source column."""
        return tuple(
            field
            for field in self.fields
            if YEAR_ALIAS in field.aliases and self.has_year_columns
        )

    def rule(self, field: Field) -> ParseRule | None:
        """Return the rule that validates and parses a field, or ``None`` for plain text."""
        if field.format:
            return DateRule(field.pattern, self.century_start)
        if field.data_type in NUMBER_TYPES:
            return NumberRule(
                min(field.length, MAX_PRECISION), field.scale, self.implied_decimals
            )
        return None

    def check(self) -> None:
        """Validate the definition, raising :class:`DefinitionError` if its tables cannot be created."""
        name_counts = Counter(
            [*LINEAGE_COLUMNS, *(field.column.lower() for field in self.fields)]
        )
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise DefinitionError(
                f"{self.feed_id}: column names collide: {', '.join(duplicates)}"
            )
        if not self.fields or "" in name_counts:
            raise DefinitionError(
                f"{self.feed_id}: every feed needs fields, and every field a name"
            )
        for field in (*self.fields, *self.header, *self.trailer, *self.control_line):
            try:
                rule = self.rule(field)
            except ValueError as error:
                raise DefinitionError(f"{self.feed_id}: {error}") from error
            if isinstance(rule, NumberRule) and not (
                rule.precision > 0 and 0 <= rule.scale <= rule.precision
            ):
                raise DefinitionError(
                    f"{self.feed_id}: {field.name} has no room for its digits"
                )


def feed_setting(
    feeds: Iterable[Feed], get_setting: Callable[[Feed], Any], sql_type: str
) -> Column:
    """Look up a feed setting by each row's ``feed_id`` in a constant map, so one query plan handles all feeds."""
    return F.expr(feed_setting_sql(feeds, get_setting, sql_type))


def feed_setting_sql(
    feeds: Iterable[Feed], get_setting: Callable[[Feed], Any], sql_type: str
) -> str:
    """Return the SQL equivalent of :func:`feed_setting`."""
    return map_lookup_sql(
        "feed_id", {feed.feed_id: get_setting(feed) for feed in feeds}, sql_type
    )


def case_by_feed_sql(
    feeds: Iterable[Feed], build_expr: Callable[[Feed], str], sql_type: str
) -> str:
    """Return SQL that evaluates the expression built for each row's feed. Identical expressions share a branch."""
    branches: dict[str, int] = {}
    index = feed_setting_sql(
        feeds, lambda feed: branches.setdefault(build_expr(feed), len(branches)), "int"
    )
    return switch_sql(index, list(branches) or [f"CAST(NULL AS {sql_type})"])


def feed_matches(
    feeds: Iterable[Feed], predicate: Callable[[Feed], Any] = bool
) -> Column:
    """Check whether a row's ``feed_id`` belongs to one of the ``feeds`` that satisfy ``predicate``."""
    return F.expr(feed_id_in_sql([feed.feed_id for feed in feeds if predicate(feed)]))


def is_registered() -> Column:
    """Check whether a row of the ``feeds`` table has passed registration."""
    return F.col("feed_state") != "draft"


def explode_site_ids() -> Column:
    """Explode ``sites`` in the ``feeds`` table into one row per distinct non-null ``site_id``."""
    return F.explode(F.array_distinct(F.array_compact("sites"))).alias("site_id")


def read_feeds(feeds_df: DataFrame, fields_df: DataFrame) -> list[Feed]:
    """Collect the given rows of the ``feeds`` table and build their definitions."""
    return build_feeds(feeds_df.toArrow().to_pylist(), fields_df)


def build_feeds(
    feed_rows: Sequence[Mapping[str, Any]], fields_df: DataFrame
) -> list[Feed]:
    """Build definitions from ``feeds`` rows and their fields, skipping fields that have no position yet."""
    selected_df = fields_df.where(
        feed_id_in_sql([row["feed_id"] for row in feed_rows])
    ).where("fld_num IS NOT NULL")
    fields = defaultdict(list)
    for row in sorted(
        selected_df.toArrow().to_pylist(),
        key=lambda row: (row["fld_num"], row["field_id"]),
    ):
        fields[row["feed_id"]].append(_build_field(row))
    return [
        _build_feed(row, fields[row["feed_id"]])
        for row in sorted(feed_rows, key=lambda row: row["feed_id"])
    ]


def feed_id_in_sql(feed_ids: Sequence[str]) -> str:
    """Return SQL that checks whether a row's ``feed_id`` is in ``feed_ids``."""
    return f"feed_id IN ({', '.join(map(literal, feed_ids))})" if feed_ids else "false"


def _build_feed(row: Mapping[str, Any], fields: Sequence[Field]) -> Feed:
    def filter_by_role(*roles: str) -> tuple[Field, ...]:
        return tuple(field for field in fields if field.role in roles)

    return Feed(
        feed_id=row["feed_id"],
        table=row["tbl_nm"],
        layout=row["layout"],
        fields=filter_by_role(*DATA_ROLES),
        header=filter_by_role("HR"),
        trailer=filter_by_role("FR"),
        control_line=filter_by_role("C"),
        control=row["ctrl_info"] or "N",
        delimiter=row["col_delim"]
        or ("\a" if row["layout"] == "FXD2DEL" else Feed.delimiter),
        quote=row["txt_delim"] or None,
        implied_decimals=bool(row["implied_dec"]),
        segmented=bool(row["segmented"]),
        load_type=row["load_type"],
        compacts=bool(row.get("compact_runs")),
        frequency=row["freq_cd"],
        source_system=row["src_sys_cd"],
        error_threshold=row["err_threshold"] or Decimal(0),
        waived_checks=tuple(check for check in row["waived_checks"] or () if check),
        file_name=row["file_nm"],
        sheet_name=row["sheet_nm"] or None,
        parent_id=row["parent_feed_id"],
        counted_child=row.get("counted_child") or COUNTED_CHILDREN.get(row["feed_id"]),
        routes=tuple(Route(**route) for route in row["routes"] or () if route),
        prepare_hook=row.get("prepare_hook") or None,
        document_hook=row.get("document_hook"),
    )


def _build_field(row: Mapping[str, Any]) -> Field:
    default = row["default_val"]
    return Field(
        name=row["fld_nm"],
        data_type=row["data_type"],
        length=row["fld_len"],
        scale=row["fld_scale"] or 0,
        format=row["fld_format"] or None,
        default=default if default and max(default) > " " else None,
        role=row["rcrd_typ"],
        description=row["fld_desc"],
        optionality=row["optionality"],
        is_total=bool(row["is_total"]),
        is_profiled=bool(row["is_profiled"]),
        regex=row["regex"],
        aliases=tuple(alias for alias in row["aliases"] or () if alias is not None),
    )
