"""Hooks that a feed definition can set as its ``prepare_hook`` or ``document_hook``, for all sites or a single site.

Only registered hooks can be referenced, so the catalog cannot be used to execute arbitrary code.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import DefinitionError, Feed
from tallydock.functions.sql import regex_for
from tallydock.lake.store import Lake
from tallydock.operators.cells import line_weight, record_weight
from tallydock.operators.replacements import replace_in_lines

Hook = TypeVar("Hook", bound=Callable)


class Registry(Generic[Hook]):
    """A registry for one type of hook, keyed by function name."""

    def __init__(self) -> None:
        self._hooks: dict[str, Hook] = {}

    def register(self, hook: Hook) -> Hook:
        """Register the decorated function so that feed definitions can reference it."""
        self._hooks[hook.__name__] = hook
        return hook

    def __contains__(self, name: str) -> bool:
        return name in self._hooks

    def find(self, name: str) -> Hook:
        if name not in self._hooks:
            raise DefinitionError(f"no hook is registered as {name!r}")
        return self._hooks[name]


# Prepare hooks replace the built-in cleaning step. They take the body of a feed's files (file_id, line_no, line,
# feed_id, site_id, biz_dt) and return file_id, line_no and line. Records are then built from those lines as usual.
prepare_hooks: Registry[Callable[[DataFrame, Feed], DataFrame]] = Registry()

# Document hooks run after the load. They take the routed documents of a feed's published records, including content,
# and return site_id, biz_dt and base_name for each one processed. Any state other than indexed indicates a failure.
document_hooks: Registry[Callable[[DataFrame, Feed, Lake], DataFrame]] = Registry()


@prepare_hooks.register
def pad_short_lines(body: DataFrame, feed: Feed) -> DataFrame:
    """Pad lines to the record size and drop empty ones, for sources that omit trailing spaces or empty cells."""
    pad_count = record_weight([feed]) - line_weight("line", [feed])
    padding = F.repeat(F.lit(" " if feed.is_fixed else feed.delimiter), pad_count)
    return body.where("line != ''").withColumn("line", F.concat("line", padding))


@prepare_hooks.register
def cut_excess(body: DataFrame, feed: Feed) -> DataFrame:
    """Truncate lines to the record size, for sources that append extra characters or cells."""
    if feed.is_fixed:
        return body.withColumn("line", F.left("line", F.lit(feed.record_size)))
    sep = regex_for(feed.delimiter)
    quote = regex_for(feed.quote or "")
    quoted = f"{quote}[^{quote}]*+{quote}?|" if quote else ""
    prefixed_line = F.concat(F.lit(feed.delimiter), "line")
    cells = F.regexp_extract_all(
        prefixed_line,
        F.lit(f"(?s){sep}((?:{quoted}[^{quote}{sep}]++|(?!{sep}).)*+)"),
        1,
    )
    return body.withColumn(
        "line", F.array_join(F.slice(cells, 1, feed.record_size), feed.delimiter)
    )


@prepare_hooks.register
def replace_text(body: DataFrame, feed: Feed) -> DataFrame:
    """Apply each of the feed's replacement rules to the lines from that rule's site."""
    return replace_in_lines(body, feed.replacements)
