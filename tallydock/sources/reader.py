"""The interface between the loader and the layout-specific readers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydock.catalog import Feed
from tallydock.columns import FEED_SITE_DATE
from tallydock.operators.reconcile import with_load_metrics
from tallydock.sources.landing import Landing


@dataclass(frozen=True)
class PreparedLoads:
    """The result of reading a landing area.

    Attributes:
        loads: One row per load, with an ``outcome`` if it was rejected.
        records: Records of the remaining loads, partitioned by :func:`repartition_by_feed_site_date`. Contains the
            load key, ``file_id``, ``line_no`` and ``cells``, and optionally ``member``, ``line_count``, ``delimited``
            and the ``unreadable`` fields.
        dumped: Lines that were not loaded as records, in a ``dump_record`` column.
        may_dump: False if ``dumped`` is known to be empty.
    """

    loads: DataFrame
    records: DataFrame
    dumped: DataFrame | None = None
    may_dump: bool = False


class Reader(ABC):
    """Parses the files of one layout into records and validates the loads after staging.

    Attributes:
        mode: Distinguishes readers that produce different records from the same file.
    """

    mode = "regular"

    @abstractmethod
    def prepare(self, landing: Landing) -> PreparedLoads:
        """Read the landing area's deliveries."""

    def check(self, feed: Feed) -> None:
        """Raise ``DefinitionError`` if a feed's definition lacks something that this reader needs."""

    def judge(self, landing: Landing, loads: DataFrame, staged: DataFrame) -> DataFrame:
        """Add metrics to pending loads and set an ``outcome`` on those that fail validation."""
        return with_load_metrics(loads, staged, landing.feeds)


def repartition_by_feed_site_date(df: DataFrame) -> DataFrame:
    """Rebalance rows by feed, site and date into evenly sized partitions, splitting skewed ones.

    This is the only shuffle of a load's text: the staging and typed tables are written without another.
    Readers call it before splitting records into cells, while each record is still one compact string.
    """
    return df.hint("rebalance", *FEED_SITE_DATE)
