"""Exact parsing of numeric strings, and arithmetic on control totals.

No single decimal type fits the totals of all feeds, so totals are passed as strings, then summed and compared at
each feed's own scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql import literal

MAX_PRECISION = 38
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*|\.\d+)\z"

# Scale for totals over values with no declared scale, such as strings. Values that exceed it fail the load.
DEFAULT_SCALE = 10


@dataclass(frozen=True)
class NumberRule:
    """A parsing rule for digits with an optional sign and decimal point.

    With ``implied``, the last ``scale`` digits are the fractional part.
    """

    precision: int
    scale: int = 0
    implied: bool = False

    @property
    def sql_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"

    @property
    def usual_form(self) -> str:
        """A regex for values guaranteed to be valid because they fit the decimal type without rounding."""
        if self.implied:
            return rf"[+-]?\d{{1,{self.precision}}}+"
        return rf"[+-]?(?=\.?\d)\d{{0,{self.precision - self.scale}}}+(?:\.\d{{0,{self.scale}}}+)?"

    def parse_sql(self, text: str) -> str:
        """Return SQL that parses the SQL expression ``text`` as a decimal, or null if it is malformed or overflows."""
        pattern = r"\A[+-]?\d+\z" if self.implied else NUMBER_PATTERN
        return f"if({text} rlike {literal(pattern)}, {self._cast_sql(text)}, NULL)"

    def convert_sql(self, text: str) -> str:
        """Like :meth:`parse_sql`, but skip validation for text already known to be valid or missing."""
        return f"if({self.is_absent_sql(text)}, NULL, {self._cast_sql(text)})"

    def is_absent_sql(self, text: str) -> str:
        """Return SQL that checks whether ``text`` is empty, which represents a missing number."""
        return f"{text} = ''"

    def _cast_sql(self, text: str) -> str:
        # An exponent shifts the decimal point exactly, whereas decimal division would round to six places.
        number = (
            f"concat({text}, 'E-{self.scale}')" if self.implied and self.scale else text
        )
        return f"try_cast({number} AS {self.sql_type})"


def sum_or_zero(value: Column | str, sql_type: str) -> Column:
    """Return the exact sum of a decimal column, or 0 if it has no non-null values."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(column.cast(sql_type)), F.lit(0).cast(sql_type))


def total_type(df: DataFrame, column: Column | str) -> str:
    """Return the maximum-precision decimal type with the scale of ``column``, or ``DEFAULT_SCALE`` if it has none."""
    return _max_precision_decimal(
        getattr(df.select(column).schema[0].dataType, "scale", DEFAULT_SCALE)
    )


def exact_sum_sql(total: str, scale: int) -> str:
    """Return a SQL aggregate that sums totals. It is null if there are none, or if any total or the sum overflows."""
    number = f"try_cast({total} AS {_max_precision_decimal(scale)})"
    return f"if(count({total}) = count({number}), try_cast(try_sum({number}) AS string), NULL)"


def round_half_up_sql(total: str, scale: int, target_scale_col: str) -> str:
    """Return SQL that rounds a total of the given ``scale`` to the number of decimal places in ``target_scale_col``."""
    number = f"try_cast({total} AS {_max_precision_decimal(scale)})"
    cases = " ".join(
        f"WHEN {n} THEN try_cast(round({number}, {n}) AS string)"
        for n in range(scale + 1)
    )
    return f"CASE {target_scale_col} {cases} ELSE {total} END"


def truncate_to_cents_sql(total: str) -> str:
    """Return SQL that truncates a total toward zero to two decimal places."""
    return f"regexp_replace({total}, {literal(r'(?<=[.]\d\d)\d+')}, '')"


def totals_differ_sql(total: str, other: str, scale: int) -> str:
    """Return SQL that checks whether two totals differ, or null if either is null.

    ``total`` must have at most ``scale`` decimal places; ``other`` may have any scale.
    """
    equal = f"try_cast({total} AS {_max_precision_decimal(scale)}) = try_cast({other} AS {_max_precision_decimal(scale)})"
    return f"if({total} IS NULL OR {other} IS NULL, NULL, {exceeds_scale_sql(other, scale)} OR ({equal}) IS NOT TRUE)"


def exceeds_scale_sql(total: str, scale: int) -> str:
    """Return SQL that checks whether rounding a total to ``scale`` decimal places would change its value."""
    excess_digits_regex = literal(rf"\.\d{{{scale}}}0*[1-9]")
    return f"{total} rlike {excess_digits_regex}"


def _max_precision_decimal(scale: int) -> str:
    return f"decimal({MAX_PRECISION},{scale})"
