"""Strict, time-zone-independent conversion between timestamps and fixed-width source formats.

Spark's parsers depend on the session time zone, map two-digit years to 2000-2099 and are too lenient
for these formats. Instead, text is validated against a regex for its format, rearranged into ISO
order and cast, so Spark only handles the calendar logic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.sql import literal, regex_for

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Date format tokens, mapped to their width and validation regex.
TOKENS = {
    "yyyy": (4, r"(?!0000)\d{4}"),
    "yy": (2, r"\d\d"),
    "MMM": (3, f"(?i:{'|'.join(MONTHS)})"),
    "MM": (2, r"(?:0[1-9]|1[0-2])"),
    "dd": (2, r"(?:0[1-9]|[12]\d|3[01])"),
    "DDD": (3, r"(?!000)(?:[0-2]\d\d|3[0-5]\d|36[0-6])"),
    "HH": (2, r"(?:[01]\d|2[0-3])"),
    "hh": (2, r"(?:0[1-9]|1[0-2])"),
    "a": (2, "(?i:AM|PM)"),
    "mm": (2, r"[0-5]\d"),
    "ss": (2, r"[0-5]\d"),
    "SSSSSS": (6, r"\d{6}"),
    "SS": (2, r"\d\d"),
}
TOKEN_PATTERN = "|".join(TOKENS)

# Formats that accept only some of the three null date placeholders (0, all zeros, all nines).
ONLY_ZERO_PLACEHOLDER = ("yyyy", "dd-MMM-yyyy")
NO_ZERO_PLACEHOLDER = ("dd/MM/yyyy HH:mm", "dd/MM/yyyy HH:mm:ss")

# Formats that are already in ISO order and can be cast directly.
_ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Components missing from a format default to those of 1900-01-01 00:00:00.
_TOKEN_DEFAULTS = {
    "yyyy": "1900",
    "MM": "01",
    "dd": "01",
    "HH": "00",
    "mm": "00",
    "ss": "00",
    "SSSSSS": "0",
    "a": "AM",
}

# Day-of-month patterns, mapped to the months in which they are valid in every year.
_VALID_MONTHS_BY_DAY = {
    r"0[1-9]|1\d|2[0-8]": range(1, 13),
    "29|30": (1, *range(3, 13)),
    "31": (1, 3, 5, 7, 8, 10, 12),
}
_LEAP_YEARS = r"\d\d(?:0[48]|[2468][048]|[13579][26])"

# Patterns for a format's first token without leading zeros, where any such value is valid with the rest of the date.
_UNPADDED_PATTERNS = {"dd": "[1-9]", "DDD": r"[1-9]\d?", "HH": r"\d", "yy": r"\d"}


@dataclass(frozen=True)
class DateRule:
    """A parsing rule for a date or time format. Two-digit years map to the 100 years starting at ``first_year``."""

    format: str
    first_year: int = 1950

    sql_type = "timestamp_ntz"

    def __post_init__(self) -> None:
        if any(char.isalpha() for char in re.sub(TOKEN_PATTERN, "", self.format)):
            raise ValueError(f"unknown date format: {self.format!r}")

    @property
    def placeholders(self) -> tuple[str, ...]:
        sentinels = tuple(re.sub("[A-Za-z]", digit, self.format) for digit in "09")
        if self.format in ONLY_ZERO_PLACEHOLDER:
            return ("0",)
        return sentinels if self.format in NO_ZERO_PLACEHOLDER else ("0", *sentinels)

    @property
    def usual_form(self) -> str:
        """A regex for values guaranteed to be valid: null placeholders and dates that need no calendar check."""
        months_by_day = (
            _VALID_MONTHS_BY_DAY if "dd" in self._parts else {"": range(1, 13)}
        )
        patterns = [
            self._form(day_regex, months, TOKENS["yyyy"][1])
            for day_regex, months in months_by_day.items()
        ]
        if {"dd", "yyyy"} <= set(self._parts) and "yy" not in self._parts:
            patterns.append(self._form("29", [2], _LEAP_YEARS))
        return "|".join([*patterns, *map(regex_for, self.placeholders)])

    def _form(self, day_regex: str, months: Sequence[int], year_regex: str) -> str:
        overrides = {
            "yyyy": year_regex,
            "dd": day_regex,
            "MM": "|".join(f"{month:02d}" for month in months),
            "MMM": f"(?i:{'|'.join(MONTHS[month - 1] for month in months)})",
            "DDD": f"(?!366){TOKENS['DDD'][1]}",
        }
        fragments = [
            f"(?:{overrides[part]})" if part in overrides else _token_regex(part)
            for part in self._parts
        ]
        if self._may_lack_zeros and (
            unpadded_regex := _UNPADDED_PATTERNS.get(self._parts[0])
        ):
            fragments[0] = f"(?:{fragments[0]}|{unpadded_regex})"
        return "".join(fragments)

    @property
    def _parts(self) -> list[str]:
        return re.findall(f"{TOKEN_PATTERN}|.", self.format)

    @property
    def _may_lack_zeros(self) -> bool:
        return self.format.isalnum() and not {"MMM", "a"} & set(self._parts)

    def is_absent_sql(self, text: str) -> str:
        """Return SQL that checks whether the SQL expression ``text`` is empty or a null date placeholder."""
        return f"{text} IN ('', {', '.join(map(literal, self.placeholders))})"

    def parse_sql(self, text: str) -> str:
        """Return SQL that parses ``text`` as a timestamp. Missing, malformed and nonexistent dates become null."""
        guards = [f"NOT {self.is_absent_sql(text)}"]
        if self._may_lack_zeros:
            guards.append(f"octet_length({text}) <= {len(self.format)}")
        text = self._padded_sql(text)
        guards.append(
            f"{text} rlike "
            + literal(rf"\A{''.join(map(_token_regex, self._parts))}\z")
        )
        if "DDD" in self._parts:
            day = self._pick_sql(text, "DDD")
            guards.append(
                f"({day} != '366' OR isnotnull(try_cast({self._year_sql(text)} || '-02-29' AS date)))"
            )
        return f"if({' AND '.join(guards)}, {self._cast_sql(text)}, NULL)"

    def convert_sql(self, text: str) -> str:
        """Like :meth:`parse_sql`, but skip validation for text already known to be valid or missing."""
        return f"if({self.is_absent_sql(text)}, NULL, {self._cast_sql(self._padded_sql(text))})"

    def _padded_sql(self, text: str) -> str:
        return (
            f"lpad({text}, {len(self.format)}, '0')" if self._may_lack_zeros else text
        )

    def _cast_sql(self, text: str) -> str:
        expr = f"try_cast({text if self.format in _ISO_FORMATS else self._iso_sql(text)} AS timestamp_ntz)"
        if "DDD" in self._parts:
            expr += f" + make_dt_interval({self._number_sql(text, 'DDD')} - 1)"
        return expr

    def _iso_sql(self, text: str) -> str:
        """Return SQL that rearranges well-formed text into ISO order, computing components that cannot be copied."""
        computed = {}
        if "yy" in self._parts:
            computed["yyyy"] = self._year_sql(text)
        if "MMM" in self._parts:
            computed["MM"] = (
                f"string(find_in_set(upper({self._pick_sql(text, 'MMM')}), '{','.join(MONTHS)}'))"
            )
        if "hh" in self._parts:
            pm_offset = f"if(upper({self._pick_sql(text, 'a')}) = 'PM', 12, 0)"
            computed["HH"] = (
                f"string({self._number_sql(text, 'hh')} % 12 + {pm_offset})"
            )

        iso_parts = ["yyyy", "-", "MM", "-", "dd"]
        if set(self._parts) & {"HH", "hh", "mm", "ss", "SS", "SSSSSS"}:
            iso_parts += [
                " ",
                "HH",
                ":",
                "mm",
                ":",
                "ss",
                ".",
                "SS" if "SS" in self._parts else "SSSSSS",
            ]
        fragments = []
        for is_computed, group in groupby(iso_parts, computed.__contains__):
            fragments.append(
                computed[next(group)] if is_computed else self._pick_sql(text, *group)
            )
        return " || ".join(fragments)

    def _year_sql(self, text: str) -> str:
        if "yy" not in self._parts:
            return self._pick_sql(text, "yyyy")
        return f"string({self.first_year} + pmod({self._number_sql(text, 'yy')} - {self.first_year}, 100))"

    def _number_sql(self, text: str, token: str) -> str:
        return f"try_cast({self._pick_sql(text, token)} AS int)"

    def _pick_sql(self, text: str, *selected: str) -> str:
        """Return SQL that concatenates the ``selected`` tokens of well-formed text and literal characters, in order."""
        parts = self._parts
        widths = [TOKENS[part][0] if part in TOKENS else 1 for part in parts]
        indices = {
            token: parts.index(token)
            for token in selected
            if token in TOKENS and token in parts
        }
        if len(selected) == len(indices) == 1:
            (index,) = indices.values()
            return f"substr({text}, {sum(widths[:index]) + 1}, {widths[index]})"
        template = "".join(
            (
                f"${indices[part] + 1}"
                if part in indices
                else _TOKEN_DEFAULTS.get(part, part)
            )
            for part in selected
        )
        groups = "".join(f"(.{{{width}}})" for width in widths)
        return (
            f"regexp_replace({text}, '{groups}', {literal(template)})"
            if indices
            else literal(template)
        )


def format_seconds(timestamp: Column, date_pattern: str = "yyyy-MM-dd") -> Column:
    """Format a timestamp as ``date_pattern`` followed by ``HH:mm:ss``, even in a DST gap of the session time zone."""
    time_of_day = F.substring_index(timestamp.cast("string"), " ", -1).substr(1, 8)
    return F.concat(
        F.date_format(timestamp.cast("date"), date_pattern), F.lit(" "), time_of_day
    )


def _token_regex(part: str) -> str:
    return TOKENS[part][1] if part in TOKENS else regex_for(part)
