"""A dispatching reader for landing areas that contain multiple file layouts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import FLAT_LAYOUTS, Feed, feed_matches
from tallydock.functions.sql import with_column_computed_once
from tallydock.lake.feed_tables import select_record_columns
from tallydock.lake.runs import select_run_columns
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize
from tallydock.sources.bundles import BundleReader
from tallydock.sources.charset_files import CharsetReader
from tallydock.sources.flat_files import FlatFileReader
from tallydock.sources.header_csv import HeaderCsvReader
from tallydock.sources.hooked_files import PrepareHookReader
from tallydock.sources.landing import Landing
from tallydock.sources.reader import PreparedLoads, Reader
from tallydock.sources.workbooks import WorkbookReader
from tallydock.sources.zipped_logs import ZippedLogReader

READERS: dict[str, type[Reader]] = {
    "FXD": FlatFileReader,
    "DEL": FlatFileReader,
    "FXD2DEL": CharsetReader,
    "CSV": HeaderCsvReader,
    "XLSX": WorkbookReader,
    "XLSX_NOHDR": WorkbookReader,
    "REGX": ZippedLogReader,
    "BUNDLE": BundleReader,
}


class DispatchingReader(Reader):
    """Routes each feed to a reader based on its definition. The readers run concurrently as part of a single load."""

    def check(self, feed: Feed) -> None:
        reader_for(feed)().check(feed)

    def prepare(self, landing: Landing) -> PreparedLoads:
        results = run_concurrently(
            landing.spark,
            [
                partial(reader.prepare, subset)
                for reader, subset in _split_by_reader(landing)
            ],
        )
        dumped_dfs = [result.dumped for result in results if result.may_dump]
        records = _union_by_name(
            select_record_columns(result.records) for result in results
        )
        return PreparedLoads(
            loads=materialize(
                _union_by_name(
                    select_run_columns(result.loads) for result in results
                ).hint("rebalance")
            ).frame,
            # Prevent the optimizer from pushing every feed's validation down into each branch of the union.
            records=with_column_computed_once(
                records, "line_count", F.col("line_count")
            ),
            dumped=_union_by_name(dumped_dfs) if dumped_dfs else None,
            may_dump=bool(dumped_dfs),
        )

    def judge(self, landing: Landing, loads: DataFrame, staged: DataFrame) -> DataFrame:
        return _union_by_name(
            select_run_columns(
                reader.judge(
                    subset,
                    loads.where(feed_matches(subset.feeds)),
                    staged.where(feed_matches(subset.table_feeds)),
                )
            )
            for reader, subset in _split_by_reader(landing)
        ).hint("rebalance")


def reader_for(feed: Feed) -> type[Reader] | None:
    """Return the reader class for a feed, or ``None`` if its layout is unknown."""
    uses_prepare_hook = feed.prepare_hook is not None and feed.layout in FLAT_LAYOUTS
    return PrepareHookReader if uses_prepare_hook else READERS.get(feed.layout)


def _split_by_reader(landing: Landing) -> list[tuple[Reader, Landing]]:
    reader_classes = dict.fromkeys(map(reader_for, landing.feeds)) or [FlatFileReader]
    return [
        (
            reader_cls(),
            landing.only(
                lambda feed, reader_cls=reader_cls: reader_for(feed) is reader_cls
            ),
        )
        for reader_cls in reader_classes
    ]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
