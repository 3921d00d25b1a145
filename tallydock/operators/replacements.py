"""Per-feed and per-site character replacements on whole lines."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql import (
    switch_sql,
    literal,
    map_lookup_sql,
    with_column_computed_once,
)
from tallydock.functions.text import SPACE_PLACEHOLDERS


@dataclass(frozen=True)
class Replacement:
    """A rule that replaces each regex match with literal text, optionally limited to a feed or site."""

    pattern: str
    text: str = " "
    feed_id: str | None = None
    site_id: str | None = None


STANDARD_REPLACEMENTS = (Replacement(SPACE_PLACEHOLDERS),)


def read_replacements(char_replacements: DataFrame) -> list[Replacement]:
    """Return the replacement rules in the order they apply. Rows with a null ``site_id`` are ignored."""
    rules = char_replacements.where("site_id IS NOT NULL").collect()
    sorted_rules = sorted(rules, key=lambda rule: (rule.step_no, rule.rule_id))
    return [
        Replacement(rule.pattern, rule.replacement or "", rule.feed_id, rule.site_id)
        for rule in sorted_rules
    ]


def replace_in_lines(
    lines: DataFrame, replacements: Sequence[Replacement]
) -> DataFrame:
    """Apply ``replacements`` in order to each ``line``, and count the matches as ``replaced``.

    The query plan has one step per rule in the longest rule list of any feed and site, regardless of how
    many feeds and sites have rules.
    """
    lines = lines.withColumn("replaced", F.lit(0))
    if all(rule.feed_id is None and rule.site_id is None for rule in replacements):
        for rule in replacements:
            lines = lines.withColumns(
                {
                    name: F.expr(sql)
                    for name, sql in _step_sql(rule.pattern, rule.text).items()
                }
            )
        return lines

    # The empty string is the fallback key for feeds and sites without rules of their own.
    rule_indices = {None: 0}
    rule_lists = defaultdict(dict)
    for feed_id in {"", *(rule.feed_id or "" for rule in replacements)}:
        feed_rules = [rule for rule in replacements if rule.feed_id in (None, feed_id)]
        for site_id in {"", *(rule.site_id or "" for rule in feed_rules)}:
            site_rules = [
                (rule.pattern, rule.text)
                for rule in feed_rules
                if rule.site_id in (None, site_id)
            ]
            rule_lists[feed_id][site_id] = [
                rule_indices.setdefault(rule, len(rule_indices)) for rule in site_rules
            ]
    by_site = ", ".join(
        map_lookup_sql(key, rule_lists, "map<string, array<int>>")
        for key in ("feed_id", "''")
    )
    lines = lines.withColumn(
        "_rules",
        F.expr(f"coalesce(coalesce({by_site})[site_id], coalesce({by_site})[''])"),
    )
    steps = [
        _step_sql(*rule) if rule else {"line": "line", "replaced": "replaced"}
        for rule in rule_indices
    ]
    branches = [
        f"struct({step['line']} AS line, {step['replaced']} AS replaced)"
        for step in steps
    ]
    for step_no in range(
        max(len(indices) for sites in rule_lists.values() for indices in sites.values())
    ):
        step_df = with_column_computed_once(
            lines,
            "_step",
            F.expr(switch_sql(f"coalesce(get(_rules, {step_no}), 0)", branches)),
        )
        lines = step_df.withColumns(
            {name: F.col("_step")[name] for name in steps[0]}
        ).drop("_step")
    return lines.drop("_rules")


def _step_sql(pattern: str, text: str) -> dict[str, str]:
    regex = literal(pattern)
    replacement = literal(re.sub(r"[\\$]", r"\\\g<0>", text))
    return {
        "line": f"regexp_replace(line, {regex}, {replacement})",
        "replaced": f"replaced + regexp_count(line, {regex})",
    }
