"""Restrict table access by hiding columns, masking values and filtering rows by site."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallydock.functions.sql import literal
from tallydock.functions.text import column_name

HIDING_POLICIES = ("denied", "suppressed")
MASKING_POLICY = "sensitive"


@dataclass(frozen=True)
class Scope:
    """A row filter that treats ``sites`` as an allowlist, or as a denylist if ``excluding`` is set."""

    sites: tuple[str, ...]
    excluding: bool = False

    @property
    def sql(self) -> str:
        predicate = (
            f"site_id IN ({', '.join(map(literal, self.sites))})"
            if self.sites
            else "false"
        )
        return f"NOT {predicate}" if self.excluding else predicate

    def admits(self) -> Column:
        return F.expr(self.sql)


# View access scopes: group-wide, sites without data residency rules, and individual sites.
SCOPES = {
    "gd": Scope(("ID",), excluding=True),
    "so": Scope(("MY", "TH", "CN", "ID"), excluding=True),
    "my": Scope(("MY",)),
    "th": Scope(("TH",)),
    "cn": Scope(("CN",)),
    "id": Scope(("ID",)),
}


@dataclass(frozen=True)
class ColumnProtection:
    """Lowercase names of a table's columns that are ``hidden`` from all readers or ``masked`` for unprivileged ones."""

    hidden: frozenset[str]
    masked: frozenset[str]

    @classmethod
    def of(
        cls,
        rules: Iterable[Row],
        source_system: str | None,
        table: str,
        fields: Iterable[str],
    ) -> ColumnProtection:
        """Resolve field protection ``rules`` to the columns that store a table's ``fields``.

        Table and field names must match exactly, ignoring case.
        """
        table_rules = [
            row
            for row in rules
            if (row.src_sys_cd, row.tbl_nm.lower()) == (source_system, table.lower())
        ]
        column_by_field = {name.lower(): column_name(name).lower() for name in fields}

        def get_columns(*policies: str) -> frozenset[str]:
            protected = column_by_field.keys() & {
                row.fld_nm.lower() for row in table_rules if row.policy in policies
            }
            return frozenset(protected | {column_by_field[name] for name in protected})

        return cls(
            hidden=get_columns(*HIDING_POLICIES), masked=get_columns(MASKING_POLICY)
        )

    def is_clear(self, column: str) -> bool:
        return column.lower() not in self.hidden | self.masked

    def hide(self, df: DataFrame) -> DataFrame:
        """Return the view for privileged readers, with only the hidden columns dropped."""
        return df.drop(*[name for name in df.columns if name.lower() in self.hidden])

    def mask(self, df: DataFrame) -> DataFrame:
        """Return the view for unprivileged readers.

        Hidden columns are dropped. Masked columns keep their name and position but become null strings.
        """
        visible_df = self.hide(df)
        null_string = F.lit(None).cast("string")
        return visible_df.withColumns(
            {
                name: null_string
                for name in visible_df.columns
                if name.lower() in self.masked
            }
        )


def register_scoped_views(
    df: DataFrame, name: str, scopes: Mapping[str, Scope] = SCOPES
) -> None:
    """Register the temporary view ``<name>_<scope>`` for every scope."""
    for label, scope in scopes.items():
        df.where(scope.admits()).createOrReplaceTempView(f"{name}_{label}")


def explode_by_scope(df: DataFrame, scopes: Mapping[str, Scope] = SCOPES) -> DataFrame:
    """Emit each row once per matching ``scope``, producing the contents of all scoped views in one scan."""
    matching_scopes = F.array(
        *[F.when(scope.admits(), label) for label, scope in scopes.items()]
    )
    return df.select(F.explode(matching_scopes).alias("scope"), "*").where(
        "scope IS NOT NULL"
    )
