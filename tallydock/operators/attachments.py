"""Resolve, count and route the documents referenced by records' file fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed, Field
from tallydock.functions.sql import map_lookup_sql
from tallydock.functions.text import trim
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import BoundedFrame

# File types supported by the search index.
ROUTED_TYPES = ("PDF", "DOCX", "XLSX", "DOC", "XLS", "MSG", "EML", "XML", "JSON")

DOCUMENT_KEY = ("site_id", "biz_dt", "reference")


def file_fields(feed: Feed) -> list[Field]:
    return [field for field in feed.fields if field.data_type == "F"]


def extract_references(
    typed: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Unpivot file fields to one row per typed record and field, with the file name as ``reference``, even if empty."""
    reference_structs = [
        F.struct(
            F.lit(field.name),
            F.lit(feed.fields.index(field) + 1),
            F.col(field.column).alias("reference"),
        )
        for field in file_fields(feed)
    ]
    references = F.array(*reference_structs).cast(
        "array<struct<fld_nm string, fld_num int, reference string>>"
    )
    return typed.select(
        "file_id",
        "line_no",
        "site_id",
        "biz_dt",
        *passthrough_columns,
        F.inline(references),
    )


def deduplicate_documents(candidates: DataFrame) -> DataFrame:
    """Return metadata for one document per site, date and name, without shuffling document content.

    Standalone documents take precedence over archived ones. Ties are broken by latest arrival, then highest ``file_id``.
    """
    ranking_struct = F.struct(
        (F.col("found_in") == "documents").alias("loose"),
        "arrived_at",
        F.col("file_id").alias("source_id"),
        "found_in",
    )
    grouped = candidates.select(
        *DOCUMENT_KEY, ranking_struct.alias("candidate")
    ).groupBy(*DOCUMENT_KEY)
    deduplicated = grouped.agg(F.max("candidate").alias("best"))
    return deduplicated.select(*DOCUMENT_KEY, "best.source_id", "best.found_in")


def link_documents(references: DataFrame, documents: BoundedFrame) -> DataFrame:
    """Left join references to document metadata, setting ``found_in`` to ``missing`` for unmatched references."""
    linked = join_lookup(references, documents, DOCUMENT_KEY, "left")
    return linked.withColumn("found_in", F.coalesce("found_in", F.lit("missing")))


def with_locations(typed: DataFrame, links: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``<field>_location`` column per file field and a ``documents_found`` count to each record."""
    location_columns = [
        F.max(F.when(F.col("fld_nm") == field.name, F.col("location"))).alias(
            f"{field.column}_location"
        )
        for field in file_fields(feed)
    ]
    record_locations = links.groupBy("file_id", "line_no").agg(
        F.count("location").alias("documents_found"), *location_columns
    )
    return typed.join(record_locations, ["file_id", "line_no"], "left").fillna(
        0, ["documents_found"]
    )


def check_attachments(links: DataFrame, files: DataFrame, feed: Feed) -> DataFrame:
    """Check that enough referenced documents were found for each file in ``files`` and each file field.

    The field's optionality sets the rule. M requires a reference in every record and at least one document found.
    O always passes. An integer is the maximum number of records without a document; a fraction is the maximum proportion.
    """
    has_reference = F.col("reference") != ""
    counts = links.groupBy("file_id", "fld_nm").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_reference).alias("named"),
        F.count_if(has_reference & (F.col("found_in") != "missing")).alias("found"),
    )
    rules = F.array(
        *[
            F.struct(F.lit(field.name), F.lit(field.optionality))
            for field in file_fields(feed)
        ]
    )
    file_rules = files.select(
        "file_id",
        F.inline(rules.cast("array<struct<fld_nm string, optionality string>>")),
    )

    rule = trim("optionality")
    record_count = F.col("records")
    found_count = F.col("found")
    tolerance = rule.try_cast("decimal(16,8)")
    passed = (
        F.when(rule == "M", (F.col("named") == record_count) & (found_count >= 1))
        .when(tolerance % 1 == 0, record_count - found_count <= tolerance)
        .when(
            tolerance.isNotNull(),
            record_count - found_count <= tolerance * record_count,
        )
        .otherwise(True)
    )
    rules_with_counts = file_rules.join(counts, ["file_id", "fld_nm"], "left").fillna(
        0, ["records", "named", "found"]
    )
    return rules_with_counts.withColumn("passed", passed)


def route(references: DataFrame, feed: Feed, *group_columns: str) -> DataFrame:
    """Assign each site, date and ``base_name`` the ``collection`` and ``regex`` of the first matching route.

    ``references`` must include each record's ``doc_type``. Matching ignores case and spaces. References
    with different values in ``group_columns`` are routed separately.
    """
    targets_by_key: dict[str, dict] = {}
    for rule in feed.routes:
        if None not in (key_parts := (rule.site_id, rule.file_type, rule.doc_type)):
            key = " ".join(part.replace(" ", "").upper() for part in key_parts)
            targets_by_key.setdefault(
                key, {"collection": rule.collection, "regex": rule.regex}
            )
    route_key = "upper(concat_ws(' ', replace(site_id, ' '), replace(file_type, ' '), replace(doc_type, ' ')))"
    matched = (
        references.withColumn("base_name", F.substring_index("reference", "/", -1))
        .withColumn(
            "file_type", F.upper(F.regexp_extract("base_name", r"\.([^.]*)\z", 1))
        )
        .withColumn(
            "route",
            F.expr(
                map_lookup_sql(
                    route_key, targets_by_key, "struct<collection string, regex string>"
                )
            ),
        )
        .where(F.col("file_type").isin(*ROUTED_TYPES) & F.col("route").isNotNull())
    )
    first_match = F.min_by(
        F.struct("route.*", "reference"), F.struct("file_id", "line_no", "fld_num")
    )
    group_keys = (*group_columns, "site_id", "biz_dt", "base_name", "file_type")
    return (
        matched.groupBy(*group_keys)
        .agg(first_match.alias("first"))
        .select(*group_keys, "first.*")
    )
