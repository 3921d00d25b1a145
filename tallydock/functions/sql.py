"""Helpers for generating expressions from feed definitions.

A feed can have thousands of fields, so per-field rules are written as SQL strings and parsed in one
call instead of being assembled node by node.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return (
        "'"
        + re.sub(r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def regex_for(text: str) -> str:
    """Escape ``text`` for a literal match in a Java regex, in a form that allows Java's split fast path."""
    return "".join(f"\\{char}" if char in string.punctuation else char for char in text)


def switch_sql(index: str, branches: Sequence[str], offset: int = 0) -> str:
    """Return SQL that evaluates only ``branches[index]``, selected by binary search."""
    if len(branches) <= 1:
        return branches[0] if branches else "NULL"
    mid = len(branches) // 2
    lower = switch_sql(index, branches[:mid], offset)
    upper = switch_sql(index, branches[mid:], offset + mid)
    return f"if({index} < {offset + mid}, {lower}, {upper})"


def let_sql(body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with named bindings, each computed once and visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def map_lookup_sql(key: str, values: Mapping[str, Any], sql_type: str) -> str:
    """Return SQL that looks up ``key`` in a constant map of JSON-serializable ``values``. Missing keys yield null."""
    return f"from_json({literal(json.dumps(values))}, 'map<string, {sql_type}>', map('mode', 'FAILFAST'))[{key}]"


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using the keyword names as aliases."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer inlines a regular column's expression into downstream filters and array lambdas, where an
    expensive expression would be re-evaluated for every element. It does not inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
