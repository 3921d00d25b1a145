"""Index zip central directories as a table, so that any task can fetch any member by its byte range.

Each central directory is read once, from the end of its file. Members are then selected with regular joins and grouped
into size-bounded batches (the ``share`` column). This spreads a large zip across many tasks, packs small zips into one
task, and avoids ever loading a whole zip as a single value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.sources import openers
from tallydock.sources.containers import get_source_column, unpack_files

# Target decompressed bytes per task. A larger member is still read by a single task.
SHARE_BYTES = 32 * 1024 * 1024


class ZipIndex:
    """The members of ``zips``, which have a ``file_id`` and a ``path``. Their other columns are carried along."""

    def __init__(self, zips: DataFrame):
        self._columns = zips.drop("path").columns
        parallelism = zips.sparkSession.sparkContext.defaultParallelism
        partitioned_zips = zips.repartition(parallelism, "file_id").withColumn(
            "share_bytes", F.lit(SHARE_BYTES)
        )
        listing = materialize(
            unpack_files(
                partitioned_zips,
                openers.zip_directory,
                openers.DIRECTORY_SCHEMA,
                "share_bytes",
                source="path",
            ),
            weight=f"coalesce(sum(least(coalesce(place.size, 0) + {openers.MEMBER_WEIGHT}, {SHARE_BYTES})), 0)",
        )
        self._listed = listing.frame
        self._tasks = max(parallelism, listing.figures["weight"] // SHARE_BYTES)

    def members(self) -> DataFrame:
        """Return every member in the central directories, with its batch (``share``) and location (``place``)."""
        return self._listed.where("share IS NOT NULL").drop("readable")

    def chunks(self) -> DataFrame:
        """Return ``openers.CHUNK_SCHEMA`` rows. A single corrupt member marks its entire zip as unreadable."""
        chunks = self._with_directories(
            self._open(self.members(), openers.share_chunks, openers.CHUNK_SCHEMA)
        )
        return self._whole_or_nothing(materialize(chunks).frame)

    def checks(self) -> DataFrame:
        """Read every member in full and return one ``openers.CHECK_SCHEMA`` row per member and per central directory."""
        return self._with_directories(
            self._open(self.members(), openers.share_checks, openers.CHECK_SCHEMA)
        )

    def names(self) -> DataFrame:
        """Return the ``member`` names of all fully readable zips."""
        validated_df = self._whole_or_nothing(
            materialize(
                self.checks().select(*self._columns, "readable", "member")
            ).frame
        )
        return validated_df.where("member IS NOT NULL").select(*self._columns, "member")

    def entries(self, member_keys: DataFrame) -> DataFrame:
        """Return ``openers.ENTRY_SCHEMA`` rows for ``member_keys``: (``file_id``, ``member``) pairs from :meth:`names`.

        Members with duplicate names are deduplicated by keeping the last. No other members are decompressed.
        """
        members = self.members().withColumn("member", F.col("place.member"))
        matched_df = members.join(member_keys, ["file_id", "member"], "left_semi")
        deduped_df = matched_df.groupBy(*self._columns, "path", "share", "member").agg(
            F.max("place").alias("place")
        )
        return self._open(deduped_df, openers.share_entries, openers.ENTRY_SCHEMA)

    def _open(
        self, members: DataFrame, opener: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        grouped = members.repartition(self._tasks, "file_id", "share").groupBy(
            *self._columns, "path", "share"
        )
        batches = grouped.agg(
            F.sort_array(F.collect_list("place")).alias("places")
        ).drop("share")
        return unpack_files(batches, opener, schema, "places", source="path")

    def _with_directories(self, member_rows: DataFrame) -> DataFrame:
        directories = self._listed.where("share IS NULL").select(
            *self._columns, "readable"
        )
        return member_rows.unionByName(directories, allowMissingColumns=True)

    def _whole_or_nothing(self, materialized_df: DataFrame) -> DataFrame:
        """Return one status row (null ``member``) per zip, plus the member rows of fully ``readable`` zips."""
        zip_statuses = materialize(
            materialized_df.groupBy(*self._columns).agg(
                F.bool_and("readable").alias("readable")
            )
        ).frame
        corrupt_zips = materialize(
            zip_statuses.where("NOT readable").select("file_id")
        ).broadcast_if_small()
        valid_members = materialized_df.where("member IS NOT NULL").join(
            corrupt_zips, "file_id", "left_anti"
        )
        return valid_members.unionByName(zip_statuses, allowMissingColumns=True)


def check_zip_members(zips: DataFrame) -> DataFrame:
    """Check zip integrity, using :meth:`ZipIndex.checks` if there is a ``path`` and reading ``content`` otherwise."""
    if get_source_column(zips) == "path":
        return ZipIndex(zips).checks()
    return unpack_files(zips, openers.zip_checks, openers.CHECK_SCHEMA)
