"""Character-by-character reference parsers for cells, numbers and dates."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

INVALID = object()
EXACT_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)

_TRIM_CHARS = "".join(map(chr, range(33)))
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def trim(text):
    return text.strip(_TRIM_CHARS)


def normalize_spaces(line):
    return "".join(" " if char in "\r\0\x0e\x0f\x85\xa0" else char for char in line)


def split(text, delimiter, quote=None):
    cells, quote_count, pos = [""], 0, 0
    while pos < len(text):
        if quote_count % 2 == 0 and text.startswith(delimiter, pos):
            cells.append("")
            pos += len(delimiter)
        else:
            quote_count += text[pos] == quote
            cells[-1] += text[pos]
            pos += 1
    return [
        (
            c[1:-1].replace(quote * 2, quote)
            if len(c) > 1 and c[0] == c[-1] == quote
            else c
        )
        for c in cells
    ]


def cleaned(cell, default=None):
    return (
        trim("".join(char for char in cell if char >= " " and char != "\x7f"))
        or default
        or ""
    )


def number(text, precision, scale, implied_decimal=False):
    if text == "":
        return None
    digits = text[1:] if text[0] in "+-" else text
    if not implied_decimal:
        digits = digits.replace(".", "", 1)
    if not (digits.isascii() and digits.isdigit()):
        return INVALID
    value = EXACT_DECIMAL_CONTEXT.quantize(
        Decimal(text).scaleb(-scale if implied_decimal else 0, EXACT_DECIMAL_CONTEXT),
        Decimal(1).scaleb(-scale),
    )
    return (
        EXACT_DECIMAL_CONTEXT.plus(value)
        if value.copy_abs() < 10 ** (min(precision, 38) - scale)
        else INVALID
    )


def is_placeholder(text, pattern):
    if text == "0":
        return pattern not in ("dd/MM/yyyy HH:mm", "dd/MM/yyyy HH:mm:ss")
    placeholders = [
        "".join(digit if char.isalpha() else char for char in pattern) for digit in "09"
    ]
    return text in placeholders and pattern not in ("yyyy", "dd-MMM-yyyy")


def timestamp(text, pattern):
    if text == "" or is_placeholder(text, pattern):
        return None
    tokens = [match[0] for match in re.finditer(r"([A-Za-z])\1*|.", pattern)]
    if pattern.isalnum() and "MMM" not in tokens and "a" not in tokens:
        text = text.rjust(len(pattern), "0")
    parts = {}
    for token in tokens:
        width = 2 if token == "a" else len(token)
        token_text, text = text[:width], text[width:]
        if token == "MMM" and token_text.lower() in _MONTHS:
            parts["MM"] = _MONTHS.index(token_text.lower()) + 1
        elif token == "a" and token_text.lower() in ("am", "pm"):
            parts["a"] = 12 * (token_text.lower() == "pm")
        elif (
            token.isalpha()
            and token not in ("MMM", "a")
            and re.fullmatch("[0-9]" * width, token_text)
        ):
            parts[token] = int(token_text)
        elif token.isalpha() or token_text != token:
            return INVALID
    return INVALID if text else _build_datetime(parts)


def _build_datetime(parts):
    year = (
        parts["yy"] + (1900 if parts["yy"] >= 50 else 2000)
        if "yy" in parts
        else parts.get("yyyy", 1900)
    )
    hour = parts["hh"] % 12 + parts["a"] if "hh" in parts else parts.get("HH", 0)
    time_parts = (
        hour,
        parts.get("mm", 0),
        parts.get("ss", 0),
        parts.get("SSSSSS", parts.get("SS", 0) * 10_000),
    )
    try:
        value = datetime(
            year, parts.get("MM", 1), parts.get("dd", 1), *time_parts
        ) + timedelta(parts.get("DDD", 1) - 1)
    except (ValueError, OverflowError):
        return INVALID
    return value if value.year == year and 1 <= parts.get("hh", 1) <= 12 else INVALID
