"""Register the lake's tables and views in the Spark catalog so they can be queried with SQL.

Definitions are stored in the lake, and any application can register them without a server. Catalog tables are external:
they point to the directories of the published partitions, so Spark prunes partitions before listing or opening files.
Each publication syncs the partition metadata for all sessions that share the publishing job's catalog.

Where runs can share a directory, a second catalog table exposes the lake's publications, and a view joins the two to
return the published runs. The catalog therefore grows with the number of sites and dates, not the number of runs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import batched, groupby
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql import literal
from tallydock.lake.small_files import escape_partition_value
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.folders import Folder

if TYPE_CHECKING:
    from tallydock.lake.store import Batch, Lake

PARTITIONS_PER_STATEMENT = 500

# Relation kinds of the two backing tables of a published-runs view.
FILES, PUBLICATIONS = "files", "publications"

# Their respective partition columns: the run in the directory name, if any, and the publication batch id.
RUN_FOLDER, ENTRY = "_run_folder", "entry"

_STRING_FIELDS = dict.fromkeys(
    ("database", "name", "feed_id", "kind", "table", "definition"), pa.string()
)
_RELATION_SCHEMA = pa.schema(
    _STRING_FIELDS | dict.fromkeys(("clear", "masked"), pa.list_(pa.string()))
)


@dataclass(frozen=True)
class Relation:
    """A SQL table or view that belongs to a feed, or is shared across feeds if ``feed_id`` is ``None``.

    Attributes:
        table: The lake table whose partitions it exposes; ``None`` for a view.
        definition: The DDL after the name in its CREATE statement. A data table's last partition key is ``batch_id``.
        clear: For a view that applies column protection, the columns returned unmasked.
        masked: For such a view, the columns returned as null.
    """

    database: str
    name: str
    feed_id: str | None
    kind: str
    table: str | None
    definition: str
    clear: list[str] | None = None
    masked: list[str] | None = None

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.name}`"


class SqlCatalog:
    """Manages a lake's SQL tables and views, which all belong to a single database."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._spark = lake.spark
        self._journal = lake.journal("sql_names")
        # This location holds no data, so statements on the database or a table's location cannot affect lake files.
        self._home = lake.root / "sql"

    def relations(self) -> list[Relation]:
        """Return the stored definitions in dependency order."""
        return (
            _collect_relations(self._journal.latest().rows)
            if self._journal.exists()
            else []
        )

    def define(self, relations: Sequence[Relation]) -> DataFrame:
        """Store ``relations``, replacing the existing definitions of their feeds, and return all definitions."""
        updated_feed_ids = {relation.feed_id for relation in relations}
        merged = [
            *(old for old in self.relations() if old.feed_id not in updated_feed_ids),
            *relations,
        ]
        if len({relation.database for relation in merged}) > 1:
            raise ValueError(
                f"the lake's names are in the database {merged[0].database}"
            )
        if duplicates := [
            name
            for name, count in Counter(r.name.lower() for r in merged).items()
            if count > 1
        ]:
            raise ValueError(f"SQL names collide: {', '.join(duplicates)}")
        relations_df = self._spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, merged)), _RELATION_SCHEMA)
        )
        stored_df = self._journal.append(relations_df.coalesce(1)).rows
        if self.is_registered():
            self.register()
        return stored_df

    def register(self, tables: Iterable[str] | None = None) -> str:
        """Sync the catalog with the whole lake, or with the given ``tables``, and return the database name.

        The sync is incremental, so a separate application can also use it to pick up later loads.
        """
        relations = self.relations()
        if not relations:
            raise LookupError(f"no SQL names are defined in {self._lake.root.path}")
        created = self._create_changed(relations)
        target_tables = {
            relation.table for relation in (relations if tables is None else created)
        } | set(tables or ())
        to_sync = [
            relation
            for relation in relations
            if relation.table and relation.table in target_tables
        ]
        run_concurrently(
            self._spark,
            [partial(self._list_partitions, relation) for relation in to_sync],
        )
        return relations[0].database

    def follow(self, publication: Batch) -> None:
        """Sync the tables affected by ``publication``, if the lake is registered in the catalog."""
        if self.is_registered():
            self.register(
                [
                    name
                    for (name,) in publication.rows.select("table_name")
                    .distinct()
                    .collect()
                ]
            )

    def is_registered(self) -> bool:
        """Return whether this session's catalog contains the lake's database."""
        first_row = self._journal.exists() and self._journal.latest().rows.first()
        return bool(first_row) and (self._comment(first_row.database) or "").startswith(
            self._stamp("")
        )

    def _comment(self, database: str) -> str | None:
        catalog = self._spark.catalog
        return (
            catalog.getDatabase(database).description or ""
            if catalog.databaseExists(database)
            else None
        )

    def _stamp(self, version: str) -> str:
        return f"The lake {self._lake.root.qualified().path}, as defined in {version}"

    def _create_changed(self, relations: list[Relation]) -> list[Relation]:
        """Recreate the relations of feeds that have changed since the version recorded in the database comment."""
        database = relations[0].database
        expected_comment = self._stamp(self._journal.latest().batch_id)
        comment = self._comment(database)
        if comment == expected_comment:
            return []
        if comment is None:
            comment = self._stamp("")
            location = f"LOCATION {literal(self._home.qualified().path)}"
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT {literal(comment)} {location}"
            )
        elif not comment.startswith(self._stamp("")):
            raise ValueError(f"the database {database} does not belong to this lake")

        registered = self._journal.stored().where(
            F.col("batch_id") == comment.removeprefix(self._stamp(""))
        )
        old = _group_by_feed(_collect_relations(registered))
        new = _group_by_feed(relations)
        changed = [feed_id for feed_id in {*old, *new} if old[feed_id] != new[feed_id]]
        for feed_ids in ([None] if None in changed else [], filter(None, changed)):
            run_concurrently(
                self._spark,
                [
                    partial(self._replace, old[feed_id], new[feed_id])
                    for feed_id in feed_ids
                ],
            )
        self._spark.sql(
            f"COMMENT ON DATABASE `{database}` IS {literal(expected_comment)}"
        )
        return [relation for feed_id in changed for relation in new[feed_id]]

    def _replace(
        self, old_relations: list[Relation], new_relations: list[Relation]
    ) -> None:
        for relation in reversed(old_relations):
            self._spark.sql(
                f"DROP {'TABLE' if relation.table else 'VIEW'} IF EXISTS {relation.qualified}"
            )
        for relation in new_relations:
            if relation.table:
                location = (
                    f"LOCATION {literal((self._home / relation.name).qualified().path)}"
                )
                self._spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {relation.qualified} {relation.definition} {location}"
                )
            else:
                self._spark.sql(
                    f"CREATE OR REPLACE VIEW {relation.qualified} {relation.definition}"
                )

    def _list_partitions(self, relation: Relation) -> None:
        """Sync a table's partitions. A query planned during the sync may miss a partition, but sees no duplicates."""
        table = self._lake.table(relation.table)
        if not table.exists():
            return
        if relation.kind == PUBLICATIONS:
            return self._list_publications(relation)
        latest = table.latest()
        folder = table.folder.qualified()
        empty_root = self._home.qualified()
        key_exprs = [
            f"string(`{key}`)" if key in latest.partition_by else "'shared'"
            for key in latest.keys
        ]
        published = (
            table.partitions()
            .frame.selectExpr(f"array({', '.join(key_exprs)}, batch_id)")
            .distinct()
        )

        @cache
        def list_batch_paths(batch_id: str) -> set[str]:
            return set(
                folder.glob(
                    "/".join(
                        [
                            f"batch_id={batch_id}",
                            *(f"{key}=*" for key in latest.partition_by),
                        ]
                    )
                )
            )

        def resolve_location(values: list[str]) -> Folder:
            path_parts = (
                f"{key}={escape_partition_value(value)}"
                for key, value in zip(latest.partition_by, values)
            )
            location = folder / "/".join([f"batch_id={values[-1]}", *path_parts])
            return (
                location
                if location.path in list_batch_paths(values[-1])
                else empty_root / "no.rows"
            )

        keys = (
            [*latest.keys[:-1], RUN_FOLDER] if relation.kind == FILES else latest.keys
        )
        self._list_folders(relation, [*keys, "batch_id"], published, resolve_location)

    def _list_publications(self, relation: Relation) -> None:
        """Sync publications, adding before dropping: duplicates are harmless, but a gap exposes a superseded entry."""
        active_folders = self._lake.publications.folders_in_force()
        folders = {
            folder.name.removeprefix("batch_id="): folder for folder in active_folders
        }
        partition_rows = self._spark.sql(
            f"SHOW PARTITIONS {relation.qualified}"
        ).collect()
        registered = {row.partition.removeprefix(f"{ENTRY}=") for row in partition_rows}
        to_add = [
            _partition_spec_with_location([ENTRY], [entry], folders[entry].qualified())
            for entry in sorted(folders.keys() - registered)
        ]
        if to_add:
            self._spark.sql(
                f"ALTER TABLE {relation.qualified} ADD IF NOT EXISTS {' '.join(to_add)}"
            )
        if to_drop := [
            _partition_spec([ENTRY], [entry]) for entry in registered - folders.keys()
        ]:
            self._spark.sql(
                f"ALTER TABLE {relation.qualified} DROP IF EXISTS {', '.join(to_drop)}"
            )

    def _list_folders(
        self,
        relation: Relation,
        keys: list[str],
        expected: DataFrame,
        place: Callable[[list[str]], Folder],
    ) -> None:
        """Sync a table's partitions to the arrays of partition values in ``expected``, dropping before adding."""
        registered = self._spark.sql(
            f"SHOW PARTITIONS {relation.qualified}"
        ).selectExpr(
            "transform(split(partition, '/'), part -> url_decode(replace(split_part(part, '=', 2), '+', '%2B')))",
            "-1",
        )
        combined = (
            expected.select("*", F.lit(1)).union(registered).toDF("values", "lack")
        )
        deltas = combined.groupBy("values").agg(F.sum("lack").alias("lack"))
        differences = deltas.where("lack != 0").orderBy("lack").toLocalIterator()
        for delta, rows in groupby(differences, lambda row: row.lack):
            for chunk in batched(
                (row["values"] for row in rows), PARTITIONS_PER_STATEMENT
            ):
                if delta < 0:
                    clause = f"DROP IF EXISTS {', '.join(_partition_spec(keys, values) for values in chunk)}"
                else:
                    clause = f"ADD IF NOT EXISTS {' '.join(_partition_spec_with_location(keys, values, place(values)) for values in chunk)}"
                self._spark.sql(f"ALTER TABLE {relation.qualified} {clause}")


def _partition_spec(keys: Sequence[str], values: Sequence[str]) -> str:
    return f"PARTITION ({', '.join(f'{key} = {literal(value)}' for key, value in zip(keys, values))})"


def _partition_spec_with_location(
    keys: Sequence[str], values: Sequence[str], folder: Folder
) -> str:
    return f"{_partition_spec(keys, values)} LOCATION {literal(folder.path)}"


def _collect_relations(rows: DataFrame) -> list[Relation]:
    return [
        Relation(**row)
        for row in rows.select(*_RELATION_SCHEMA.names).toArrow().to_pylist()
    ]


def _group_by_feed(relations: Iterable[Relation]) -> dict[str | None, list[Relation]]:
    grouped = defaultdict(list)
    for relation in relations:
        grouped[relation.feed_id].append(relation)
    return grouped
