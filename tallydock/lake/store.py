"""Write-audit-publish on plain partitioned files.

Every write is staged in a new *batch* folder that readers cannot see. Publishing appends rows to a small
log that maps each partition to its current batch, and readers semi-join the data with that log. A load can
therefore overwrite, truncate or drop partitions of several tables atomically, a job that fails midway
changes nothing, and no stored file is ever overwritten or deleted.

Partitions are logical and need not map to folders. Runs of the same site and date can share files and still be
published independently.

    <root>/tables/<table>/batch_id=<id>/<partition folders>/part-*
    <root>/journals/<journal>/batch_id=<id>/part-*
"""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallydock.functions.sql import literal, map_lookup_sql
from tallydock.lake.small_files import write_small_files
from tallydock.lake.sql_catalog import SqlCatalog
from tallydock.operators.joins import join_lookup
from tallydock.runtime.folders import Folder
from tallydock.runtime.scratch import (
    PARQUET_OPTIONS,
    BoundedFrame,
    materialize,
    create_scratch_folder,
)
from tallydock.runtime.session import listing_in_few_tasks

# Number of log batches between compacted snapshots, which save readers from scanning the whole log.
SNAPSHOT_INTERVAL = 32

_RECEIPT = "_batch.json"
_COVERAGE = "_coverage.json"
_ARCHIVE_MARKER = ".until_"

# Line numbers and the combined cells of all fields have too many distinct values to benefit from dictionary encoding.
_HIGH_CARDINALITY_COLUMNS = ("line_no", "cells.list.element")
_WRITE_OPTIONS = PARQUET_OPTIONS | {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}


class WriteMismatch(RuntimeError):
    """The written data does not match the expected data. Nothing has been published."""


class SchemaChanged(ValueError):
    """The schema or partitioning does not match that of the target table."""


@dataclass(frozen=True)
class Batch:
    """The files of one completed write.

    ``keys`` are the columns that identify a logical partition, the unit of publishing.
    ``rows_to_date`` is the cumulative row count, including earlier batches.
    """

    name: str
    folder: Folder
    schema: StructType
    partition_by: tuple[str, ...]
    keys: tuple[str, ...]
    file_format: str
    rows_to_date: int

    @property
    def batch_id(self) -> str:
        return self.folder.name.removeprefix("batch_id=")

    @property
    def number(self) -> int:
        return int(self.batch_id.split("-")[0])

    @cached_property
    def rows(self) -> DataFrame:
        """All rows in the batch, whether published or not."""
        with listing_in_few_tasks(self.folder.spark):
            return self.folder.spark.read.load(
                self.folder.path, self.file_format, self.schema
            )

    def replacing(self, partitions: DataFrame | None = None) -> DataFrame:
        """Build the change that overwrites ``partitions`` with this batch, by default those it has rows for.

        A listed partition for which the batch has no rows becomes empty.
        """
        if partitions is None:
            partitions = self.rows.select(*self.keys).distinct()
        return _build_publication_change(
            partitions, self.keys, literal(self.name), literal(self.batch_id)
        )


class BatchSeries:
    """The batches of one table or journal. A batch is committed once its ``_batch.json`` manifest is written."""

    def __init__(self, parent: Folder, name: str):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"not a table name: {name!r}")
        self.name, self.folder = name, parent / name

    def exists(self) -> bool:
        return self._last() is not None

    def latest(self) -> Batch:
        if batch := self._last():
            return batch
        raise LookupError(f"nothing has been written to {self.folder.path}")

    def stored(self) -> DataFrame:
        """Read all committed batches, with a ``batch_id`` column. Later batches have greater ids."""
        manifest_paths = self.folder.glob(f"batch_id=*/{_RECEIPT}")
        return self._load(
            [path.split("/")[-2].removeprefix("batch_id=") for path in manifest_paths],
            self.latest(),
        )

    def _load(self, batch_ids: Sequence[str], layout: Batch) -> DataFrame:
        spark = self.folder.spark
        schema = StructType([*layout.schema, StructField("batch_id", StringType())])
        paths = [self._batch_folder(batch_id).path for batch_id in batch_ids]
        with listing_in_few_tasks(spark):
            return spark.read.load(
                paths, layout.file_format, schema, basePath=self.folder.path
            )

    def _add(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        small_files: bool = False,
    ) -> Batch:
        layout = tuple(partition_by), tuple(keys), file_format
        schema = StructType(
            [column for column in rows.schema if not column.name.startswith("_")]
        )
        if latest := self._last():
            schema_matches = latest.schema.simpleString() == schema.simpleString()
            if not schema_matches or layout != (
                latest.partition_by,
                latest.keys,
                latest.file_format,
            ):
                raise SchemaChanged(
                    f"{self.name} is stored with other columns or partitions; set it aside first"
                )
        folder = self._next_folder(latest)
        if (
            small_files
            and file_format == "parquet"
            and (url := folder.qualified().path).startswith("file:")
        ):
            row_count = write_small_files(rows, url, partition_by)
        else:
            row_count = _write_files(rows, folder, partition_by, file_format)
        cumulative_rows = row_count + (latest.rows_to_date if latest else 0)
        return _with_receipt(Batch(self.name, folder, schema, *layout, cumulative_rows))

    def _declare(self, template: Batch) -> None:
        """Add an empty batch that gives the series the schema and partitioning of ``template``."""
        _with_receipt(
            replace(template, name=self.name, folder=self._next_folder(self._last()))
        )

    def _next_folder(self, latest: Batch | None) -> Folder:
        return self._batch_folder(
            f"{latest.number + 1 if latest else 1:010d}-{uuid.uuid4().hex[:12]}"
        )

    def _batch_folder(self, batch_id: str) -> Folder:
        return self.folder / f"batch_id={batch_id}"

    def _begun(self) -> list[str]:
        return [path.rpartition("=")[2] for path in self.folder.glob("batch_id=*")]

    def _is_finished(self, batch_id: str) -> bool:
        return (self._batch_folder(batch_id) / _RECEIPT).exists()

    def _last(self) -> Batch | None:
        for folder in map(
            self._batch_folder, filter(self._is_finished, reversed(self._begun()))
        ):
            manifest = json.loads(folder.read_text(_RECEIPT))
            layout = (
                tuple(manifest["partition_by"]),
                tuple(manifest["keys"]),
                manifest["file_format"],
            )
            return Batch(
                self.name,
                folder,
                StructType.fromJson(manifest["schema"]),
                *layout,
                manifest["rows_to_date"],
            )
        return None


class Journal(BatchSeries):
    """An unpartitioned dataset with atomic appends.

    Use ``stored()`` to read it as a log, or ``latest()`` to read it as a snapshot table.
    """

    def append(self, rows: DataFrame) -> Batch:
        return self._add(rows)

    def current(self, initial: DataFrame) -> DataFrame:
        """Return the latest snapshot with the columns of ``initial``, or ``initial`` itself if there is none."""
        return self.latest().rows.select(*initial.columns) if self.exists() else initial


class Log(Journal, ABC):
    """A journal in which later entries supersede earlier ones.

    Active entries are periodically compacted into a snapshot, so a read lists a bounded number of batches.
    """

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent, name)
        self._snapshots = Journal(parent, f"{name}.snapshots")

    @abstractmethod
    def condense(self, entries: DataFrame) -> DataFrame:
        """Return the ``entries`` that are not superseded by an entry with a greater ``batch_id``."""

    def append(self, rows: DataFrame) -> Batch:
        # Snapshot before appending, so that on failure the caller can safely assume nothing was logged.
        all_ids = self._begun()
        if (
            len(all_ids) >= SNAPSHOT_INTERVAL
            and len(all_ids) - self._coverage(all_ids)[1]["count"] >= SNAPSHOT_INTERVAL
        ):
            self._take_snapshot(all_ids)
        return super().append(rows)

    def in_force(self) -> BoundedFrame:
        """Return all active entries, and possibly some superseded ones, each with its ``batch_id``."""
        return self._from_snapshot(self._begun())[0]

    def folders_in_force(self) -> list[Folder]:
        """List the folders that :meth:`in_force` reads. Only snapshot files store ``batch_id`` as a column."""
        snapshot, committed_ids, _ = self._since_snapshot(self._begun())
        return [
            *([snapshot.folder] if snapshot else []),
            *map(self._batch_folder, committed_ids),
        ]

    def _take_snapshot(self, all_ids: list[str]) -> None:
        if self.exists():
            entries, pending_ids = self._from_snapshot(all_ids)
            snapshot = self._snapshots.append(self.condense(entries.frame))
            coverage = {
                "count": len(all_ids),
                "last": all_ids[-1],
                "unfinished": pending_ids,
            }
            snapshot.folder.write_text(_COVERAGE, json.dumps(coverage))

    def _from_snapshot(self, all_ids: list[str]) -> tuple[BoundedFrame, list[str]]:
        """Return the latest snapshot unioned with the committed batches it lacks, and the uncommitted batch ids."""
        latest, (snapshot, committed_ids, pending_ids) = (
            self.latest(),
            self._since_snapshot(all_ids),
        )
        entries = self._load(committed_ids, latest)
        if snapshot:
            entries = entries.unionByName(snapshot.rows)
        return BoundedFrame(entries, latest.rows_to_date), pending_ids

    def _since_snapshot(
        self, all_ids: list[str]
    ) -> tuple[Batch | None, list[str], list[str]]:
        """Return the latest snapshot and the ids of the committed and uncommitted batches it does not cover."""
        snapshot, coverage = self._coverage(all_ids)
        uncovered_ids = coverage["unfinished"] + all_ids[coverage["count"] :]
        committed_ids = list(filter(self._is_finished, uncovered_ids))
        return snapshot, committed_ids, sorted({*uncovered_ids} - {*committed_ids})

    def _coverage(self, all_ids: list[str]) -> tuple[Batch | None, dict]:
        """Return the latest snapshot and its coverage: the ``count`` of batches and which were ``unfinished``.

        The snapshot is ignored if a slow concurrent job has since added a batch within the range it covers.
        """
        snapshot = (
            self._snapshots._last() if len(all_ids) >= SNAPSHOT_INTERVAL else None
        )
        if snapshot and (snapshot.folder / _COVERAGE).exists():
            coverage = json.loads(snapshot.folder.read_text(_COVERAGE))
            if all_ids[: coverage["count"]][-1] == coverage["last"]:
                return snapshot, coverage
        return None, {"count": 0, "unfinished": []}


class Publications(Log):
    """The log that maps each partition (``table_name``, ``key``) to its batch (``holder``) as of each publication."""

    def __init__(self, parent: Folder):
        super().__init__(parent, "publications")

    def condense(self, entries: DataFrame) -> DataFrame:
        # Keep drops as tombstones, since they must also supersede an earlier publication that is still being written.
        latest_df = entries.groupBy("table_name", "key").agg(
            F.expr("max(struct(batch_id, holder)) AS last")
        )
        return latest_df.select("table_name", "key", "last.*")

    def in_force(self) -> BoundedFrame:
        return super().in_force() if self.exists() else BoundedFrame(self.stored(), 0)

    def stored(self) -> DataFrame:
        if self.exists():
            return super().stored()
        return self.folder.spark.sql(
            "SELECT '' AS table_name, array('') AS key, '' AS holder, '' AS batch_id LIMIT 0"
        )


class Table(BatchSeries):
    """A partitioned table that exposes only published data."""

    def __init__(self, parent: Folder, name: str, publications: Publications):
        super().__init__(parent, name)
        self._parent = parent
        self._publications = publications
        # Archived data stays in the folders of its source table.
        self._home = BatchSeries(parent, name.partition(_ARCHIVE_MARKER)[0])

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        *,
        keys: Sequence[str] | None = None,
        file_format: str = "parquet",
        clustered: bool = False,
        small_files: bool = False,
    ) -> Batch:
        """Write an unpublished batch.

        Rows are rebalanced, which coalesces small partitions into one task and splits skewed ones across
        many. Pass ``clustered`` to skip that shuffle if the rows are already clustered by partition.
        A string column whose name starts with an underscore is a *note*: stored, but not part of the table schema.
        Pass ``small_files`` to minimize per-file overhead when there may be a very large number of partitions.
        """
        if not clustered:
            rows = rows.hint("rebalance", *partition_by)
        return self._add(
            rows,
            partition_by,
            partition_by if keys is None else keys,
            file_format,
            small_files,
        )

    def write_runs(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        run_folders: bool = False,
        **options,
    ) -> Batch:
        """:meth:`write` rows that are published by ``keys``, the last of which identifies the run.

        Runs that match on the other keys share files, so the number of files to write, list and open does not grow
        with the number of runs. ``run_folders`` writes one folder per run instead. An existing table keeps its layout.
        """
        if latest := self._last():
            run_folders = keys[-1] in latest.partition_by
        if run_folders:
            return self.write(rows, keys, **options)
        return self.write(rows, keys[:-1], keys=keys, **options)

    def read(
        self, partitions: BoundedFrame | None = None, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Read the published rows, optionally for a subset of :meth:`partitions`.

        Unreferenced batches are pruned before their files are listed.
        """
        latest, partitions = self.latest(), partitions or self.partitions()
        latest = replace(
            latest,
            schema=StructType(
                [*latest.schema, *(StructField(n, StringType()) for n in notes)]
            ),
        )
        if latest.number == 1 and self._home._begun() == [latest.batch_id]:
            batch_ids = [latest.batch_id]
        else:
            batch_ids = sorted(
                row.batch_id
                for row in partitions.frame.select("batch_id").distinct().collect()
            )
        join_keys = [*latest.keys, "batch_id"]
        df = join_lookup(
            self._home._load(batch_ids, latest),
            partitions.select(*join_keys),
            join_keys,
            "left_semi",
        )
        return df.select(*latest.schema.names)

    def partitions(self) -> BoundedFrame:
        """Return the keys and current ``batch_id`` of every published partition."""
        partitions = self._holders(F.col("table_name") == self.name)
        # The initial row bound covers all publications of all tables. If it is too high, materialize for an exact count.
        return partitions if partitions.is_small else materialize(partitions.frame)

    def history(self) -> DataFrame:
        """Return every ``publication`` of every partition. A null ``batch_id`` marks a drop."""
        log = self._publications.stored().where(F.col("table_name") == self.name)
        return log.select(
            *self._typed_keys(),
            log.holder.alias("batch_id"),
            log.batch_id.alias("publication"),
        )

    def dropping(self, partitions: DataFrame) -> DataFrame:
        """Build the change that drops ``partitions`` from the table."""
        return _build_publication_change(
            partitions, self.latest().keys, literal(self.name), "string(NULL)"
        )

    def setting_aside(
        self, label: str, condition: Column | str = "true"
    ) -> tuple[Table, DataFrame]:
        """Return the archive table ``<name>.until_<label>`` and the change that moves matching partitions to it.

        This is a metadata-only operation.
        """
        latest = self.latest()
        archive = Table(
            self._parent, f"{self.name}{_ARCHIVE_MARKER}{label}", self._publications
        )
        archive._declare(latest)
        partitions = self.partitions().frame.where(condition)
        return archive, _build_publication_change(
            partitions, latest.keys, literal(archive.name), "batch_id"
        ).union(self.dropping(partitions))

    def start_over(self, schema: StructType, partition_by: Sequence[str]) -> None:
        """Give other columns and partitions to a table that has no published ones."""
        if not self.partitions().frame.isEmpty():
            raise SchemaChanged(f"{self.name} still has published partitions")
        self._declare(
            replace(
                self.latest(),
                schema=schema,
                partition_by=tuple(partition_by),
                keys=tuple(partition_by),
            )
        )

    def retired_files(self) -> DataFrame:
        """Return the ``path`` of each data file with no published or archived rows, for storage cleanup.

        Call this only while no job is writing to the table: staged batches awaiting publication are listed too.
        """
        join_keys = [*self.latest().keys, "batch_id"]
        files_df = (
            self.stored()
            .select(F.col("_metadata.file_path").alias("path"), *join_keys)
            .distinct()
        )
        flagged_df = files_df.join(
            self.partitions().frame.withColumn("live", F.lit(True)), join_keys, "left"
        )
        archived_df = self._holders(
            F.col("table_name").startswith(self.name + _ARCHIVE_MARKER)
        ).frame
        unarchived_df = flagged_df.join(archived_df, "batch_id", "left_anti")
        return (
            unarchived_df.groupBy("path")
            .agg(F.count("live").alias("live"))
            .where("live = 0")
            .select("path")
        )

    def _holders(self, tables: Column) -> BoundedFrame:
        latest = (
            self._publications.in_force()
            .where(tables)
            .narrow(self._publications.condense)
        )
        return latest.where("holder IS NOT NULL").select(
            *self._typed_keys(), F.col("holder").alias("batch_id")
        )

    def _typed_keys(self) -> list[Column]:
        latest = self.latest()
        return [
            F.get("key", i).try_cast(latest.schema[key].dataType).alias(key)
            for i, key in enumerate(latest.keys)
        ]


class Lake:
    """The tables and journals under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the lake at ``root``, or create an empty temporary one that lasts as long as the application."""
        self.spark = spark
        self.root = Folder(spark, root) if root else create_scratch_folder(spark)
        self.journals = self.root / "journals"
        self.publications = Publications(self.journals)

    def table(self, name: str) -> Table:
        return Table(self.root / "tables", name, self.publications)

    def journal(self, name: str) -> Journal:
        return Journal(self.journals, name)

    def publish(self, *changes: DataFrame) -> None:
        """Atomically publish ``changes`` to any number of tables.

        If a partition is both dropped and overwritten, the overwrite takes precedence.
        """
        SqlCatalog(self).follow(
            self.publications.append(reduce(DataFrame.union, changes))
        )

    def store(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> Table:
        """Write and publish ``rows``, overwriting the partitions they belong to."""
        table = self.table(name)
        self.publish(table.write(rows, partition_by).replacing())
        return table


def overwrite_changes_by_feed(
    batches: Mapping[str, Batch], partitions: DataFrame
) -> list[DataFrame]:
    """Build the :meth:`Batch.replacing` changes for many feeds without scanning ``partitions`` once per feed."""
    changes = []
    for keys in dict.fromkeys(batch.keys for batch in batches.values()):
        group = {
            feed_id: batch for feed_id, batch in batches.items() if batch.keys == keys
        }
        table_sql = map_lookup_sql(
            "feed_id",
            {feed_id: batch.name for feed_id, batch in group.items()},
            "string",
        )
        batch_sql = map_lookup_sql(
            "feed_id",
            {feed_id: batch.batch_id for feed_id, batch in group.items()},
            "string",
        )
        changes.append(
            _build_publication_change(
                partitions.where(f"{table_sql} IS NOT NULL"), keys, table_sql, batch_sql
            )
        )
    return changes


def _write_files(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str], file_format: str
) -> int:
    observation = Observation()
    observed_df = rows.observe(observation, F.expr("count(1) AS row_count"))
    observed_df.write.save(
        folder.path, file_format, partitionBy=list(partition_by), **_WRITE_OPTIONS
    )
    return observation.get["row_count"]


def _with_receipt(batch: Batch) -> Batch:
    metadata = {
        name: getattr(batch, name)
        for name in ("partition_by", "keys", "file_format", "rows_to_date")
    }
    batch.folder.write_text(
        _RECEIPT, json.dumps({**metadata, "schema": batch.schema.jsonValue()})
    )
    return batch


def _build_publication_change(
    partitions: DataFrame, keys: Sequence[str], table_sql: str, batch_sql: str
) -> DataFrame:
    """Build publication log rows that map each partition to its new batch, or to null for a drop."""
    key_sql = f"array({', '.join(f'string(`{name}`)' for name in keys)})"
    return partitions.selectExpr(
        f"{table_sql} AS table_name", f"{key_sql} AS key", f"{batch_sql} AS holder"
    )
