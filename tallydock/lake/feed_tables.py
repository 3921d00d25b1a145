"""Schemas, readers and writers for a feed's target tables.

Each feed has its own typed table. The staging, reject and dump tables are shared by all feeds: they are
partitioned by feed and store a record's cells as a single array, so one write can cover any number of
feeds. :func:`read_text_table` reads them with a feed's column names.

All tables are stored in folders by site and date. Runs from the same job share files but are published individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallydock.catalog import Feed, Field, ParseRule, feed_matches
from tallydock.columns import FEED_SITE_DATE, LOAD_KEY, SITE_DATE, SITE_DATE_RUN
from tallydock.functions.numbers import NumberRule
from tallydock.functions.sql import named, with_column_computed_once
from tallydock.lake.store import Batch, Lake
from tallydock.operators.standardize import to_typed, total_field_value, with_errors
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import materialize

STAGING = "load.staging"
REJECTS = "load.rejects"
DUMP = "load.dump"

_LINEAGE_FIELDS = [
    StructField("file_id", LongType()),
    StructField("line_no", LongType()),
    StructField("proc_instance_id", StringType()),
    StructField("site_id", StringType()),
    StructField("biz_dt", DateType()),
]
_LOAD_TIME_FIELD = StructField("proc_ts", TimestampNTZType())

# Default SQL expressions for columns that a reader may omit.
_OPTIONAL_COLUMN_DEFAULTS = {
    "member": "string(NULL)",
    "line_count": "1",
    "delimited": "string(NULL)",
    "unreadable": "CAST(array() AS array<string>)",
}


@dataclass(frozen=True)
class FeedSchemas:
    """The read schemas of a feed's four tables."""

    staging: StructType
    typed: StructType
    reject: StructType
    dump: StructType


def feed_schemas(feed: Feed) -> FeedSchemas:
    """Derive a feed's schemas, with lineage columns and the field descriptions as comments."""
    feed.check()
    string_fields = [_to_struct_field(field, None) for field in feed.fields]
    typed_fields = [_to_struct_field(field, feed.rule(field)) for field in feed.fields]
    extra_lineage = [
        StructField(name, StringType()) for name in _extra_lineage_columns(feed)
    ]
    return FeedSchemas(
        staging=StructType([*string_fields, *extra_lineage, *_LINEAGE_FIELDS]),
        typed=StructType(
            [*typed_fields, *extra_lineage, *_LINEAGE_FIELDS, _LOAD_TIME_FIELD]
        ),
        reject=StructType(
            [
                *string_fields,
                *extra_lineage,
                *_LINEAGE_FIELDS,
                StructField("errors", ArrayType(StringType())),
            ]
        ),
        dump=StructType([StructField("dump_record", StringType()), *_LINEAGE_FIELDS]),
    )


def read_typed(lake: Lake, feed: Feed) -> DataFrame:
    """Read a feed's typed table, or return an empty DataFrame if nothing has been loaded."""
    table = lake.table(feed.table)
    return (
        table.read()
        if table.exists()
        else lake.spark.createDataFrame([], feed_schemas(feed).typed)
    )


def read_text_table(lake: Lake, feed: Feed, table: str) -> DataFrame:
    """Read a feed's rows from ``STAGING``, ``REJECTS`` or ``DUMP``, with the columns from :func:`feed_schemas`."""
    schemas = feed_schemas(feed)
    column_names = {
        STAGING: schemas.staging,
        REJECTS: schemas.reject,
        DUMP: schemas.dump,
    }[table].names
    cell_exprs = (
        []
        if table == DUMP
        else [f"cells[{i}] AS `{field.column}`" for i, field in enumerate(feed.fields)]
    )
    return (
        lake.table(table)
        .read()
        .where(feed_matches([feed]))
        .selectExpr(*cell_exprs, *column_names[len(cell_exprs) :])
    )


def select_record_columns(records: DataFrame) -> DataFrame:
    """Select the columns required for staging, using defaults for missing optional columns."""
    input_columns = set(records.columns)
    optional_exprs = [
        name if name in input_columns else f"{default} AS {name}"
        for name, default in _OPTIONAL_COLUMN_DEFAULTS.items()
    ]
    return records.selectExpr(*LOAD_KEY, "file_id", "line_no", "cells", *optional_exprs)


def validate_records(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the validated rows that :func:`write_staging` would write, for jobs that filter without staging."""
    return with_column_computed_once(
        _build_staging_rows(records, feeds), "valid", F.col("valid")
    )


def write_staging(lake: Lake, records: DataFrame, feeds: Sequence[Feed]) -> Batch:
    """Stage records as text by feed, site, date and run. The input must already be clustered by partition.

    Each record is stored with its ``errors``, ``valid`` flag and ``total``, so reconciliation reads just
    two narrow columns and only records that will be published are converted to their target types.
    """
    rows = _build_staging_rows(records, feeds)
    return lake.table(STAGING).write_runs(rows, LOAD_KEY, clustered=True)


def write_dump(lake: Lake, dumped: DataFrame) -> Batch:
    """Write non-record lines to the dump table by feed, site, date and run."""
    rows = dumped.select(*LOAD_KEY, "file_id", "line_no", "dump_record")
    return lake.table(DUMP).write_runs(rows, LOAD_KEY)


def with_slot(rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``slot`` partition key for a run's rejects. Runs that overwrite each other share a slot."""
    slot = F.when(feed_matches(feeds, lambda feed: feed.replaces), "current").otherwise(
        F.col("proc_instance_id")
    )
    return rows.withColumn("slot", slot)


def write_rejects(
    lake: Lake, staged: DataFrame, feeds: Sequence[Feed], clustered: bool = False
) -> Batch:
    """Write invalid ``staged`` records to the reject table by feed, site, date and slot."""
    invalid_df = staged.where("NOT valid").select(
        *LOAD_KEY, "file_id", "member", "line_no", "errors", "cells"
    )
    return lake.table(REJECTS).write_runs(
        with_slot(invalid_df, feeds), [*FEED_SITE_DATE, "slot"], clustered=clustered
    )


def typed_rows(staged: DataFrame, feed: Feed, load_time: Column) -> DataFrame:
    """Convert a feed's valid ``staged`` records to the schema of its typed table."""
    schema = feed_schemas(feed).typed
    valid_df = staged.where(feed_matches([feed]) & F.col("valid")).withColumn(
        _LOAD_TIME_FIELD.name, load_time
    )
    return to_typed(
        valid_df, feed, after=schema.names[len(feed.fields) :], all_valid=True
    ).to(schema)


def write_typed(
    lake: Lake,
    feed: Feed,
    rows: DataFrame,
    clustered: bool = False,
    run_folders: bool = False,
) -> Batch:
    table = lake.table(feed.table)
    partition_columns = typed_partition_columns(feed)
    if feed.replaces:
        return table.write(rows, partition_columns, clustered=clustered)
    return table.write_runs(
        rows,
        partition_columns,
        run_folders=run_folders,
        clustered=clustered,
        small_files=run_folders,
    )


def typed_partition_columns(feed: Feed) -> tuple[str, ...]:
    """Return the typed table's partition columns: site and date, plus run if the feed retains every run."""
    return SITE_DATE if feed.replaces else SITE_DATE_RUN


def matches_table_schema(lake: Lake, feed: Feed) -> bool:
    """Return whether the typed table matches the feed's schema and partitioning, or True if it does not exist."""
    table = lake.table(feed.table)
    if not table.exists():
        return True
    latest = table.latest()
    expected_schema = feed_schemas(feed).typed
    return (latest.schema.simpleString(), latest.keys) == (
        expected_schema.simpleString(),
        typed_partition_columns(feed),
    )


def count_typed_rows(lake: Lake, feeds: Sequence[Feed]) -> DataFrame:
    """Return the typed tables' ``row_count`` per non-empty feed, site and date, without reading data columns."""

    def count_feed_rows(feed: Feed) -> DataFrame:
        return count_by_date(
            lake.table(feed.table)
            .read()
            .select(F.lit(feed.feed_id).alias("feed_id"), *SITE_DATE)
        )

    empty_df = lake.spark.range(0).select(
        *named(feed_id="''", site_id="''", biz_dt="current_date()", row_count="id")
    )
    counts = run_concurrently(
        lake.spark,
        [
            partial(count_feed_rows, feed)
            for feed in feeds
            if lake.table(feed.table).exists()
        ],
    )
    return reduce(DataFrame.union, counts, empty_df)


def count_by_date(rows: DataFrame) -> DataFrame:
    """Eagerly compute one table's ``row_count`` per feed, site and date, using one task per core.

    Every task reports metrics for its entire stage to the driver. With one task per few files in a stage that unions
    many tables, that traffic would grow with the number of files times the number of tables.
    """
    keys_df = rows.select(*FEED_SITE_DATE).coalesce(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        keys_df.groupBy(*FEED_SITE_DATE).agg(F.count(F.lit(1)).alias("row_count"))
    ).frame


def _build_staging_rows(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return with_errors(select_record_columns(records), feeds).select(
        F.expr("* EXCEPT (unreadable, errors)"),
        *named(
            errors="concat(unreadable, errors)",
            valid="size(unreadable) + size(errors) = 0",
        ),
        total_field_value(feeds).alias("total"),
    )


def _extra_lineage_columns(feed: Feed) -> list[str]:
    return ["member"] if feed.layout == "REGX" else []


def _to_struct_field(field: Field, rule: ParseRule | None) -> StructField:
    if isinstance(rule, NumberRule):
        data_type = DecimalType(rule.precision, rule.scale)
    else:
        data_type = TimestampNTZType() if rule else StringType()
    return StructField(
        field.column,
        data_type,
        metadata={"comment": field.description} if field.description else {},
    )
