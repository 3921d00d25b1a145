"""Reader for flat files whose feed defines a custom preprocessing hook."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed, feed_matches, feed_setting
from tallydock.columns import FEED_SITE_DATE
from tallydock.hooks import prepare_hooks
from tallydock.lake.runs import STOPPED
from tallydock.operators.cells import split_cells
from tallydock.operators.outline import body_lines, join_file_lines, outline_files
from tallydock.runtime.scratch import materialize
from tallydock.sources.flat_files import FlatFileReader
from tallydock.sources.landing import Landing
from tallydock.sources.reader import PreparedLoads

_LINE_COLUMNS = ("file_id", "line_no", "line")


class PrepareHookReader(FlatFileReader):
    """Applies each feed's ``prepare_hook`` to the body lines. The hook's output skips space normalization.

    If the hook is not registered, files that pass the control and site checks are marked as stopped for a later retry.
    """

    def prepare(self, landing: Landing) -> PreparedLoads:
        outline = outline_files(landing.deliveries, landing.lines, landing.feeds)

        def apply_hook(feed: Feed) -> DataFrame:
            body = body_lines(
                landing.lines, outline.where(feed_matches([feed])), *FEED_SITE_DATE
            )
            return prepare_hooks.find(feed.prepare_hook)(body, feed).select(
                *_LINE_COLUMNS
            )

        lines = join_file_lines(
            landing.lines, outline.select("file_id", "body_first", "body_last")
        )
        control_lines = lines.where(
            "line_no < body_first OR line_no > body_last"
        ).select(*_LINE_COLUMNS)
        rewritten = reduce(
            DataFrame.union,
            [apply_hook(feed) for feed in landing.feeds if not _get_hook_error(feed)],
            control_lines,
        )
        return super().prepare(replace(landing, lines=materialize(rewritten).frame))

    def _failures(self, landing: Landing) -> dict[str, Column]:
        checks = super()._failures(landing)
        return {
            "control": checks["control"],
            "site": checks["site"],
            STOPPED: feed_matches(landing.feeds, _get_hook_error),
        } | checks

    def _error_text(self, landing: Landing) -> Column:
        hook_error = feed_setting(landing.feeds, _get_hook_error, "string")
        return F.when(F.col("outcome") == STOPPED, hook_error).otherwise(
            super()._error_text(landing)
        )

    def _with_cells(self, records: DataFrame, landing: Landing) -> DataFrame:
        return records.withColumn("cells", split_cells("record", landing.feeds)).drop(
            "record"
        )


def _get_hook_error(feed: Feed) -> str | None:
    return (
        None
        if feed.prepare_hook in prepare_hooks
        else f"no prepare hook is registered as {feed.prepare_hook!r}"
    )
