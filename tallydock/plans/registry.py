"""Jobs that register, audit and update feed definitions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock import catalog
from tallydock.functions.dates import TOKEN_PATTERN
from tallydock.functions.numbers import MAX_PRECISION
from tallydock.functions.text import to_column_name, is_blank
from tallydock.lake.catalogue import stage_catalogue_version
from tallydock.lake.feed_tables import feed_schemas
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.operators.controls import LABELS
from tallydock.runtime.scratch import materialize
from tallydock.sources.tables import Tables, read_table

MAX_FILE_FIELDS = 10

# The field columns that a change record overwrites.
CHANGED_COLUMNS = ("feed_id", "fld_nm", "data_type", "fld_len", "fld_scale")


def derive_table_schemas(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Register the feeds and return each typed table's column names, types, offsets and standardization rules.

    Each feed's staging, typed, reject and dump schemas are appended as JSON to the ``table_schemas`` journal.
    A feed whose column names collide gets a ``refusal`` entry instead and is excluded from the result.
    """
    feeds = read_table(spark, tables, "feeds").where(catalog.is_registered())
    fields = read_table(spark, tables, "feed_fields").where(
        F.col("rcrd_typ").isin(*catalog.DATA_ROLES)
    )
    entries = [
        _registration(feed) for feed in catalog.read_feeds(feeds, fields) if feed.fields
    ]
    schema = pa.schema(
        dict.fromkeys(
            ("feed_id", "staging", "typed", "reject", "dump", "refusal"), pa.string()
        )
    )
    (lake or Lake(spark)).journal("table_schemas").append(
        spark.createDataFrame(pa.Table.from_pylist(entries, schema))
    )
    accepted_feeds = feeds.where(
        ~F.col("feed_id").isin(
            [entry["feed_id"] for entry in entries if "refusal" in entry]
        )
    )

    scale = F.coalesce("fld_scale", F.lit(0))
    is_date = F.coalesce(F.col("fld_format") != "", F.lit(False))
    is_number = ~is_date & F.col("data_type").isin(*catalog.NUMBER_TYPES)
    decimal_type = F.format_string(
        "decimal(%d,%d)", F.least("fld_len", F.lit(MAX_PRECISION)), scale
    )
    rules = {
        "clean": F.lit(True),
        "default": ~is_blank("default_val"),
        "date": is_date,
        "numeric": is_number,
        "implied_decimal": is_number & (scale > 0) & F.col("implied_dec"),
    }
    cumulative_width = F.sum("fld_len").over(
        Window.partitionBy("feed_id").orderBy("fld_num", "field_id")
    )
    end_pos = F.when(
        F.col("layout").isin(*catalog.FIXED_LAYOUTS), cumulative_width.cast("int")
    )
    return fields.join(accepted_feeds, "feed_id").select(
        "field_id",
        "feed_id",
        "tbl_nm",
        "fld_num",
        to_column_name("fld_nm").alias("column_name"),
        F.when(is_date, "timestamp")
        .when(is_number, decimal_type)
        .otherwise("string")
        .alias("column_type"),
        (end_pos - F.col("fld_len")).alias("start_pos"),
        end_pos.alias("end_pos"),
        _true_condition_names(rules).alias("rules"),
    )


def audit_field_catalog(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per field or feed and registration rule it violates, including for drafts."""
    fields = read_table(spark, tables, "feed_fields")
    field_violations = fields.select(
        "feed_id",
        "field_id",
        _true_condition_names(_field_violations()).alias("violations"),
    )
    feed_violations = fields.groupBy("feed_id").agg(
        _true_condition_names(_feed_violations()).alias("violations")
    )
    violations = field_violations.unionByName(feed_violations, allowMissingColumns=True)
    return violations.select(
        "feed_id", "field_id", F.explode("violations").alias("violation")
    )


def collect_ordered_lists(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the sorted lookup lists used by loads: each field's aliases and each bundle's child feeds."""
    aliases = read_table(spark, tables, "feed_fields").selectExpr(
        "'aliases' AS list_kind",
        "feed_id",
        "fld_nm",
        "array_distinct(array_compact(aliases)) AS members",
        "'|' AS joint",
    )
    children = (
        read_table(spark, tables, "feeds")
        .where("parent_feed_id IS NOT NULL")
        .groupBy("parent_feed_id")
        .agg(F.collect_list("feed_id").alias("members"))
        .selectExpr("'children'", "parent_feed_id", "NULL", "members", "','")
    )
    lists = aliases.union(children).where("size(members) > 0")
    return lists.selectExpr(
        "list_kind",
        "feed_id",
        "fld_nm",
        "array_join(sort_array(members), joint) AS items",
        "size(members) AS item_count",
    )


def apply_catalog_changes(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Merge a batch of upserts (``put``) and deletes into the lake's field catalogue, and return the new snapshot.

    The merge is idempotent: it uses only each field's latest change and whether any of its changes was a
    delete, which clears the columns that a ``put`` does not set.
    """
    lake = lake or Lake(spark)
    fields = read_table(spark, in_force(tables, lake), "feed_fields")
    net_changes = (
        read_table(spark, tables, "field_changes")
        .groupBy("field_id")
        .agg(
            F.max(F.struct("changed_at", "change_id", "op", *CHANGED_COLUMNS)).alias(
                "last"
            ),
            F.bool_or(F.col("op") == "delete").alias("deleted"),
        )
    )

    def build_merge_expr(name: str) -> str:
        if name in CHANGED_COLUMNS:
            return f"if(last IS NULL, {name}, last.{name}) AS {name}"
        return name if name == "field_id" else f"if(deleted, NULL, {name}) AS {name}"

    active_fields = fields.join(net_changes, "field_id", "full").where(
        "NOT last.op <=> 'delete'"
    )
    snapshot = materialize(
        active_fields.selectExpr(
            *map(build_merge_expr, fields.columns), "last.change_id AS last_change_id"
        )
    ).frame
    lake.publish(stage_catalogue_version(lake, "feed_fields", snapshot))
    output_columns = (
        "field_id",
        "feed_id",
        "rcrd_typ",
        "fld_num",
        "fld_nm",
        "fld_desc",
        "data_type",
        "fld_len",
        "fld_scale",
    )
    return snapshot.select(*output_columns, "last_change_id")


def audit_before_images(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Append the before image of every field update and delete to the ``field_audit`` journal.

    Changes that are already audited are skipped. Returns the full audit trail.
    """
    row_image = F.struct(*CHANGED_COLUMNS)
    originals = read_table(spark, tables, "feed_fields").select(
        "field_id", row_image.alias("original")
    )
    deduplicated_changes = (
        read_table(spark, tables, "field_changes").drop("changed_by").distinct()
    )
    changes = deduplicated_changes.join(originals, "field_id", "left")
    change_window = Window.partitionBy("field_id").orderBy("changed_at", "change_id")
    previous_after_image = F.lag(F.when(F.col("op") == "put", row_image)).over(
        change_window
    )
    before_image = F.when(
        F.row_number().over(change_window) == 1, F.col("original")
    ).otherwise(previous_after_image)
    audit_rows = (
        changes.withColumn("old", before_image)
        .where("old IS NOT NULL")
        .selectExpr(
            "change_id",
            "field_id",
            "if(op = 'put', 'update', 'delete') AS action",
            "changed_at AS audited_at",
            *[f"old.{name} AS old_{name}" for name in CHANGED_COLUMNS],
        )
    )
    journal = (lake or Lake(spark)).journal("field_audit")
    if journal.exists():
        audit_rows = audit_rows.join(journal.stored(), "change_id", "left_anti")
    journal.append(audit_rows)
    return journal.stored().drop("batch_id")


def _registration(feed: catalog.Feed) -> dict[str, str]:
    try:
        return {"feed_id": feed.feed_id} | {
            kind: schema.json() for kind, schema in vars(feed_schemas(feed)).items()
        }
    except catalog.DefinitionError as error:
        return {"feed_id": feed.feed_id, "refusal": str(error)}


def _field_violations() -> dict[str, Column]:
    name = F.col("fld_nm")
    is_data = F.col("rcrd_typ").isin(*catalog.DATA_ROLES)
    # Partition both windows by the normalized name so that they share one shuffle.
    partition_keys = ("feed_id", is_data, F.lower(to_column_name(name)))
    column_window = Window.partitionBy(*partition_keys).orderBy("field_id")
    name_window = Window.partitionBy(*partition_keys, "rcrd_typ", name).orderBy(
        "field_id"
    )
    has_unknown_tokens = F.regexp_replace("fld_format", TOKEN_PATTERN, "").rlike(
        r"\p{L}"
    )
    return {
        "empty_name": is_blank(name),
        "unknown_type": ~F.col("data_type").isin(*catalog.FIELD_TYPES),
        "bad_length": F.col("fld_len") < 1,
        "bad_format": F.col("data_type").isin("D", "T") & is_blank("fld_format")
        | has_unknown_tokens,
        "name_collision": is_data
        & (F.min(name).over(column_window) != F.max(name).over(column_window)),
        "duplicate_name": F.row_number().over(name_window) > 1,
    }


def _feed_violations() -> dict[str, Column]:
    def has_fields(record_type: str, *labels: str) -> Column:
        is_record_type = F.col("rcrd_typ") == record_type
        all_present = F.bool_or(is_record_type)
        for label in labels:
            all_present &= F.bool_or(
                is_record_type & (F.col("fld_nm") == LABELS[label])
            )
        return all_present

    header_trailer_complete = (
        has_fields("HR", "marker", "date")
        & has_fields("FR", "marker")
        & (has_fields("HR", "count") | has_fields("FR", "count"))
    )
    control_complete = has_fields("C", "base_file", "date", "count")
    return {
        "no_total_field": F.bool_or(F.col("fld_nm") == LABELS["total"])
        & (F.count_if("is_total") == 0),
        "header_without_trailer": has_fields("HR") & ~has_fields("FR"),
        "trailer_without_header": has_fields("FR") & ~has_fields("HR"),
        "too_many_file_refs": F.count_if(F.col("data_type") == "F") > MAX_FILE_FIELDS,
        "missing_control_field": has_fields("HR")
        & has_fields("FR")
        & ~header_trailer_complete
        | has_fields("C") & ~control_complete,
    }


def _true_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
