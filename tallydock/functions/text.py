"""Helpers for cleaning text cells, lines, flags and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.sql import literal

# Characters that source systems send in place of a space: NUL, CR, SO, SI, NEL and no-break space.
SPACE_PLACEHOLDERS = r"[\x00\x0D\x0E\x0F\x85\xA0]"

# Characters that the warehouse cannot store: SUB, the replacement character and unassigned code points.
UNSUPPORTED_CHARACTERS = r"[\x1A\x{FFFD}-\x{FFFF}\p{Cn}]"

# Accepted boolean flag values, in lowercase.
TRUE_FLAGS = ("y", "true", "1")
FALSE_FLAGS = ("n", "false", "0")

_CONTROL_CHARACTERS = literal(r"[\x00-\x1F\x7F]")
_NAME_SEPARATORS = "[^A-Za-z0-9]+"
_TRIMMED = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing spaces and control characters (up to U+0020)."""
    return F.regexp_extract(text, _TRIMMED, 0)


def trim_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`trim`."""
    return f"regexp_extract({text}, {literal(_TRIMMED)}, 0)"


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, or empty after trimming."""
    return F.coalesce(trim(text) == "", F.lit(True))


def normalize_spaces_sql(line: str) -> str:
    """Return SQL that replaces each space placeholder with a space, preserving the line length."""
    return f"regexp_replace({line}, {literal(SPACE_PLACEHOLDERS)}, ' ')"


def clean_sql(cell: str) -> str:
    """Return SQL that removes control characters from a cell and trims surrounding spaces."""
    return f"trim(regexp_replace({cell}, {_CONTROL_CHARACTERS}, ''))"


def strip_control_chars_sql(cells: str) -> str:
    """Return SQL that removes control characters from an array of cells.

    Records usually have none, so a single regex check lets them skip the per-cell replacement.
    """
    stripped = (
        f"transform({cells}, cell -> regexp_replace(cell, {_CONTROL_CHARACTERS}, ''))"
    )
    return (
        f"if(concat_ws('', {cells}) rlike {_CONTROL_CHARACTERS}, {stripped}, {cells})"
    )


def replace_unsupported(
    text: Column | str,
    replacement: str = " ",
    unsupported_regex: str = UNSUPPORTED_CHARACTERS,
) -> Column:
    """Replace characters that a UTF-16 warehouse rejects, once per code unit (twice for an emoji's surrogate pair)."""
    replacement = re.sub(r"[\\$]", r"\\\g<0>", replacement)
    bmp_text = F.regexp_replace(text, r"[\x{10000}-\x{10FFFF}]", replacement * 2)
    return F.regexp_replace(bmp_text, unsupported_regex, replacement)


def parse_flag(flag: Column) -> Column:
    """Parse a text flag as a boolean. Null and blank values become false; unrecognized values become null."""
    matches_true = flag.rlike(rf"(?i)\A(?:{'|'.join(TRUE_FLAGS)})\z")
    matches_false = flag.rlike(
        rf"(?i)\A(?:{'|'.join(FALSE_FLAGS)}|\p{{javaWhitespace}}*)\z"
    )
    return F.when(matches_true, True).when(flag.isNull() | matches_false, False)


def column_name(field_name: str) -> str:
    """Sanitize a field name for use as a column name: ``_Net  Amt (%)`` becomes ``Net_Amt``."""
    return re.sub(_NAME_SEPARATORS, "_", field_name).strip("_")


def to_column_name(field_name: Column | str) -> Column:
    """Sanitize a column of field names in the same way as :func:`column_name`."""
    return F.btrim(F.regexp_replace(field_name, _NAME_SEPARATORS, "_"), F.lit("_"))
