"""The landing area: tracks landed files and groups them into loads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.catalog import (
    DefinitionError,
    Feed,
    build_feeds,
    feed_matches,
    feed_setting,
    read_feeds,
)
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY
from tallydock.functions.sql import named
from tallydock.operators.outline import join_file_lines
from tallydock.operators.reconcile import feed_waivers
from tallydock.operators.replacements import Replacement, replace_in_lines
from tallydock.runtime.scratch import BoundedFrame
from tallydock.sources.tables import Tables, read_table

_LOADED_FOLDERS = ("data", "control", "archive")


@dataclass(frozen=True)
class Selection:
    """Restricts a job to a feed, site or business date. Unset fields match all values."""

    feed_id: str | None = None
    site_id: str | None = None
    biz_dt: date | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by the selected feed, site and date, skipping any columns it lacks."""
        for name in FEED_SITE_DATE:
            if getattr(self, name) is not None and name in df.columns:
                df = df.where(F.col(name) == getattr(self, name))
        return df

    def as_row(self, spark: SparkSession) -> DataFrame | None:
        """Return ``site_id`` and ``biz_dt`` as a single-row DataFrame, or ``None`` if either is unset."""
        if self.site_id is None or self.biz_dt is None:
            return None
        return spark.sql(
            "SELECT ? AS site_id, ? AS biz_dt", [self.site_id, self.biz_dt]
        )


SELECT_ALL = Selection()


class FileStats(NamedTuple):
    """File count and file id range for one feed and folder."""

    files: int
    first_id: int
    last_id: int


@dataclass(frozen=True)
class Landing:
    """Landed files and their lines, with the corresponding feed definitions.

    Attributes:
        stock: File statistics by feed and folder, excluding documents.
        children: The child feeds delivered inside bundles.
        chosen: If set, restricts loading to the deliveries with these ``file_id`` values.
    """

    feeds: tuple[Feed, ...]
    files: DataFrame
    lines: DataFrame
    stock: Mapping[tuple[str, str], FileStats]
    children: tuple[Feed, ...] = ()
    chosen: BoundedFrame | None = None

    @classmethod
    def of(
        cls,
        feeds: Iterable[Feed],
        files: DataFrame,
        lines: DataFrame,
        children: Iterable[Feed] = (),
    ) -> Landing:
        """Create a landing area from feeds defined in code."""
        feeds = tuple(feeds)
        files = files.where(feed_matches(feeds))
        return cls(
            feeds,
            files,
            lines,
            _index_file_stats(_compute_file_stats(files).collect()),
            tuple(children),
        )

    @classmethod
    def from_catalog(
        cls,
        feeds: DataFrame,
        feed_fields: DataFrame,
        files: DataFrame,
        lines: DataFrame,
        feed_filter: Column | str,
    ) -> Landing:
        """Create a landing area for the rows of the ``feeds`` table that match ``feed_filter``."""
        rows = (
            feeds.where(feed_filter)
            .join(_compute_file_stats(files), "feed_id")
            .toArrow()
            .to_pylist()
        )
        feed_defs = build_feeds(
            list({row["feed_id"]: row for row in rows}.values()), feed_fields
        )
        bundle_ids = [feed.feed_id for feed in feed_defs if feed.layout == "BUNDLE"]
        children = (
            read_feeds(
                feeds.where(F.col("parent_feed_id").isin(bundle_ids)), feed_fields
            )
            if bundle_ids
            else []
        )
        return cls(
            tuple(feed_defs),
            files.where(feed_matches(feed_defs)),
            lines,
            _index_file_stats(rows),
            tuple(children),
        )

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    @property
    def table_feeds(self) -> tuple[Feed, ...]:
        """The feeds that have tables: a bundle has none, but its children do."""
        return (
            *(feed for feed in self.feeds if feed.layout != "BUNDLE"),
            *self.children,
        )

    def children_of(self, bundle: Feed) -> list[Feed]:
        return [child for child in self.children if child.parent_id == bundle.feed_id]

    def only(self, predicate: Callable[[Feed], Any]) -> Landing:
        """Return a copy restricted to the feeds that satisfy ``predicate``."""
        feeds = tuple(feed for feed in self.feeds if predicate(feed))
        parent_ids = {feed.feed_id for feed in feeds}
        children = tuple(
            child for child in self.children if child.parent_id in parent_ids
        )
        return replace(
            self,
            feeds=feeds,
            children=children,
            files=self.files.where(feed_matches(feeds)),
        )

    def where(self, condition: Column | str) -> Landing:
        """Return a copy restricted to the files that match ``condition``."""
        return replace(self, files=self.files.where(condition))

    def check(self, feed: Feed) -> None:
        """Raise :class:`DefinitionError` unless a feed, or each child of a bundle, can be loaded."""
        if feed.layout != "BUNDLE":
            return feed.check()
        if feed.counted_child not in [
            child.feed_id for child in self.children_of(feed)
        ]:
            raise DefinitionError(
                f"{feed.feed_id}: name the child that its manifests count"
            )
        for child in self.children_of(feed):
            child.check()

    def redefine(self, transform: Callable[[Feed], Feed]) -> Landing:
        """Return a copy with ``transform`` applied to each feed definition."""
        return replace(self, feeds=tuple(map(transform, self.feeds)))

    def file_by_file(self) -> Landing:
        """Return a copy that treats each segment as a separate load."""
        return self.redefine(lambda feed: replace(feed, segmented=False))

    def with_replacements(self, replacements: Sequence[Replacement]) -> Landing:
        """Return a copy with character replacements applied to the lines before any parsing."""
        files = self.in_folder("data", "control").select(
            "file_id", "feed_id", "site_id"
        )
        replaced_lines = replace_in_lines(
            join_file_lines(self.lines, files), replacements
        )
        return replace(self, lines=replaced_lines.select(*self.lines.columns))

    def in_folder(self, *folders: str) -> BoundedFrame:
        """Return the files in the given folders (``data``, ``control`` or ``archive``)."""
        keys = product([feed.feed_id for feed in self.feeds], folders)
        file_stats = [self.stock[key] for key in keys if key in self.stock]
        ids = [
            file_id
            for stats in file_stats
            for file_id in (stats.first_id, stats.last_id)
        ]
        ranges = {"file_id": (min(ids, default=None), max(ids, default=None))}
        files = self.files.where(F.col("folder").isin(*folders))
        return BoundedFrame(
            files, sum(stats.files for stats in file_stats), ranges=ranges
        )

    @cached_property
    def deliveries(self) -> BoundedFrame:
        """The files to load, each with its load's ``load_id``, ``proc_instance_id`` and ``delivery`` name.

        A bundle is represented by its manifest. Log feeds fall back to archives when no data file has landed.
        The numbered segments of one delivery share a load, identified by the last segment to arrive.
        """
        is_manifest = feed_matches(self.feeds, lambda feed: feed.layout == "BUNDLE")
        files = self.files.where(
            F.col("folder") == F.when(is_manifest, "control").otherwise("data")
        )
        if log_feeds := [feed for feed in self.feeds if feed.layout == "REGX"]:
            files = with_archive_fallback(
                files, self.files.where(feed_matches(log_feeds))
            )

        if any(feed.segmented for feed in self.feeds):
            grouped = _group_segments(
                files, feed_matches(self.feeds, lambda feed: feed.segmented)
            )
        else:
            grouped = files.selectExpr(
                "*", "file_name AS delivery", "struct(arrived_at, file_id) AS last"
            )
        with_load_ids = grouped.withColumns(
            {
                "load_id": F.col("last.file_id"),
                "proc_instance_id": run_id("last.arrived_at", "last.file_id"),
            }
        ).drop("last")
        if self.chosen is None:
            return replace(self.in_folder(*_LOADED_FOLDERS), frame=with_load_ids)
        return replace(
            self.chosen,
            frame=with_load_ids.join(
                self.chosen.broadcast_if_small(), "file_id", "left_semi"
            ),
        )

    @cached_property
    def loads(self) -> DataFrame:
        """One row per load, with the run log columns."""
        return self.deliveries.frame.where("file_id = load_id").select(
            *self.load_columns()
        )

    def load_columns(self) -> list[Column | str]:
        """Return the run log columns that describe a delivery."""
        source_system = feed_setting(
            self.feeds, lambda feed: feed.source_system, "string"
        ).alias("src_sys_cd")
        return [
            *LOAD_KEY,
            source_system,
            "folder",
            F.col("load_id").alias("file_id"),
            F.col("delivery").alias("file_nm"),
        ]

    def waivers(self) -> Column:
        """Return the checks that are waived for each row's feed."""
        return feed_waivers(self.feeds)

    def with_child_runs(self, loads: DataFrame) -> DataFrame:
        """Append one run per child feed for each bundle in ``loads``, linked to its parent by ``bundle_run``."""
        base_runs = loads.withColumn("bundle_run", F.lit(None).cast("string"))
        if not self.children:
            return base_runs
        child_ids = {
            bundle: [child.feed_id for child in self.children_of(bundle)]
            for bundle in self.feeds
        }
        child_runs = loads.withColumn(
            "feed_id",
            F.explode(feed_setting(self.feeds, child_ids.get, "array<string>")),
        )
        id_columns = {
            "bundle_run": F.col("proc_instance_id"),
            "proc_instance_id": child_run_id(),
        }
        return base_runs.unionByName(
            child_runs.withColumns(id_columns).drop("declared_rows"),
            allowMissingColumns=True,
        )


def open_landing(
    spark: SparkSession,
    tables: Tables,
    feed_filter: Column | str = "true",
    selection: Selection = SELECT_ALL,
) -> Landing:
    """Open the landing area in ``tables`` for the rows of its ``feeds`` table that match ``feed_filter``."""
    feeds, feed_fields, files, lines = (
        read_table(spark, tables, name)
        for name in ("feeds", "feed_fields", "landed_files", "landed_lines")
    )
    return Landing.from_catalog(
        feeds, feed_fields, selection.apply(files), lines, feed_filter
    )


def open_feed(
    spark: SparkSession, tables: Tables, feed_id: str, selection: Selection = SELECT_ALL
) -> Landing:
    """Open the landing area of one feed, even if it has no files. A feed in ``selection`` overrides ``feed_id``."""
    feed_id = selection.feed_id or feed_id
    landing = open_landing(
        spark,
        tables,
        (F.col("feed_id") == feed_id) & F.col("layout").isNotNull(),
        selection,
    )
    return (
        landing
        if landing.feeds
        else replace(landing, feeds=(read_feed(spark, tables, feed_id),))
    )


def read_feed(spark: SparkSession, tables: Tables, feed_id: str) -> Feed:
    """Read one feed definition from the catalog in ``tables``."""
    matching_feeds = read_table(spark, tables, "feeds").where(
        F.col("feed_id") == feed_id
    )
    for feed in read_feeds(matching_feeds, read_table(spark, tables, "feed_fields")):
        return feed
    raise LookupError(f"no such feed: {feed_id}")


def run_id(arrived_at: str, file_id: str) -> Column:
    """Build the id of the run that loads a delivery.

    Ids sort lexicographically by arrival time, then file id. They depend on nothing else, so reloading a
    delivery is idempotent: it overwrites its own rows instead of duplicating them.
    """
    timestamp_sql = f"rpad(regexp_replace(string({arrived_at}), '[^0-9]', ''), 20, '0')"
    # The offset preserves the sort order of negative ids, such as path hashes.
    file_id_sql = f"lpad(string({file_id} + 10000000000000000000BD), 20, '0')"
    return F.expr(f"concat({timestamp_sql}, '.', {file_id_sql})")


def child_run_id() -> Column:
    """Build the run id of a bundle's child from the bundle's ``proc_instance_id`` and the child's ``feed_id``."""
    return F.concat_ws(".", "proc_instance_id", "feed_id")


def delivery_run_id() -> Column:
    """Extract the delivery's run id from ``proc_instance_id``, dropping any child feed suffix."""
    return F.substring_index("proc_instance_id", ".", 2)


def with_archive_fallback(data_files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union ``data_files`` with the archived ``candidates`` for each feed, site and date that has no data file."""
    landed_keys = data_files.select(*FEED_SITE_DATE).distinct()
    return data_files.unionByName(
        candidates.where("folder = 'archive'").join(
            landed_keys, [*FEED_SITE_DATE], "left_anti"
        )
    )


def filter_by_file_pattern(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the files whose name fully matches their feed's ``file_pattern`` after substituting ``{date}``."""
    pattern = F.replace(
        "file_pattern", F.lit("{date}"), F.date_format("biz_dt", "yyyyMMdd")
    )
    is_full_match = F.regexp_like(
        "file_name", F.concat(F.lit(r"\A(?:"), pattern, F.lit(r")\z"))
    )
    matching = files.join(
        feeds.select("feed_id", "layout", "file_pattern"), "feed_id"
    ).where(is_full_match)
    selected_files = with_archive_fallback(
        matching.where("folder = 'data'"), matching.where("layout = 'REGX'")
    )
    return selected_files.select(*files.columns)


def _group_segments(files: DataFrame, is_segmented: Column) -> DataFrame:
    """Add each file's ``delivery`` name and a ``last`` struct identifying the latest file to arrive in its load."""
    delivery = F.when(
        is_segmented, F.regexp_replace("file_name", r"_\d\d\z", "")
    ).otherwise(F.col("file_name"))
    load_window = Window.partitionBy(
        *FEED_SITE_DATE, "delivery", F.when(~is_segmented, F.col("file_id"))
    )
    latest_file = F.max(F.struct("arrived_at", "file_id")).over(load_window)
    return files.withColumn("delivery", delivery).withColumn("last", latest_file)


def _compute_file_stats(files: DataFrame) -> DataFrame:
    by_folder = files.where(f"folder IN {_LOADED_FOLDERS}").groupBy("feed_id", "folder")
    return by_folder.agg(
        *named(files="count(1)", first_id="min(file_id)", last_id="max(file_id)")
    )


def _index_file_stats(
    rows: Iterable[Mapping[str, Any]],
) -> dict[tuple[str, str], FileStats]:
    return {
        (row["feed_id"], row["folder"]): FileStats(
            *(row[name] for name in FileStats._fields)
        )
        for row in rows
    }
