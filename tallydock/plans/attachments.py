"""Jobs for a feed whose records reference documents, by default ``claim_document``.

They process the valid records of every well-formed file, because a document should be retained even if the
file that references it is still waiting for a corrected trailer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed
from tallydock.columns import LOAD_KEY, SITE_DATE
from tallydock.hooks import document_hooks
from tallydock.lake import feed_tables
from tallydock.lake.runs import current_time
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.operators import attachments
from tallydock.operators.attachments import DOCUMENT_KEY
from tallydock.runtime.scratch import materialize
from tallydock.sources.documents import (
    STORE_KEY_COLUMNS,
    extract_document_text,
    with_landed_content,
    list_landed_documents,
    with_stored_content,
)
from tallydock.sources.flat_files import repair_landing, with_cells
from tallydock.sources.landing import SELECT_ALL, Landing, Selection, open_feed
from tallydock.sources.tables import Tables, read_table

DOCUMENT_FEED = "claim_document"


@dataclass(frozen=True)
class _Records:
    """A feed's well-formed ``files`` and their valid, ``typed`` records."""

    landing: Landing
    feed: Feed
    files: DataFrame
    typed: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, tables: Tables, selection: Selection
    ) -> _Records:
        landing = open_feed(spark, tables, DOCUMENT_FEED, selection).file_by_file()
        (feed,), repair = landing.feeds, repair_landing(landing)
        validated_df = feed_tables.validate_records(
            with_cells(repair.records(*LOAD_KEY), landing), [feed]
        )
        files_df = repair.with_shape(repair.outline.frame).where("well_formed")
        return cls(
            landing,
            feed,
            files_df,
            feed_tables.typed_rows(validated_df, feed, current_time()),
        )


def ingest_attachments(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
) -> DataFrame:
    """Copy referenced documents, whether standalone files or zip archive members, into the lake.

    Each referenced document is stored once in ``<table>_documents``, and ``<table>_linked`` holds the records
    with a location column per file field. A rerun overwrites its site and date partitions in both tables.
    Returns one row per reference. Locations have the form ``<partition directory>#<document name>``.
    """
    lake = lake or Lake(spark)
    records = _Records.read(spark, in_force(tables, lake), selection)
    feed = records.feed
    candidates_df = list_landed_documents(records.landing.files)
    typed_df = materialize(records.typed).frame
    references_df = attachments.extract_references(typed_df, feed).where(
        "reference != ''"
    )
    keys_df = references_df.select(*DOCUMENT_KEY).distinct()
    matched = materialize(
        attachments.deduplicate_documents(candidates_df).join(keys_df, [*DOCUMENT_KEY])
    )
    metadata_cols = {
        "content_bytes": F.length("content").cast("bigint"),
        "content_md5": F.md5("content"),
    }
    content_df = with_landed_content(records.landing.files, matched).withColumns(
        metadata_cols
    )
    documents_write = lake.table(f"{feed.table}_documents").write(content_df, SITE_DATE)
    documents = matched.narrow(lambda _: documents_write.rows.drop("content"))

    partition_path = F.concat(
        F.lit(f"{documents_write.folder.path}/site_id="),
        "site_id",
        F.lit("/biz_dt="),
        "biz_dt",
    )
    location = F.concat_ws("#", partition_path, "reference").alias("location")
    links_df = attachments.link_documents(
        references_df, documents.select("*", location)
    )
    linked_write = lake.table(f"{feed.table}_linked").write(
        attachments.with_locations(typed_df, links_df, feed), SITE_DATE
    )
    partitions = records.landing.loads.select(*SITE_DATE)
    lake.publish(
        documents_write.replacing(partitions), linked_write.replacing(partitions)
    )
    return links_df.select(
        "file_id",
        "line_no",
        "fld_nm",
        "reference",
        "found_in",
        "content_bytes",
        "content_md5",
        "location",
    )


def reconcile_attachments(
    spark: SparkSession, tables: Tables, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Check for each file and file field that enough of the referenced documents have arrived."""
    records = _Records.read(spark, tables, selection)
    keys_df = (
        list_landed_documents(records.landing.files).select(*DOCUMENT_KEY).distinct()
    )
    documents = materialize(keys_df.withColumn("found_in", F.lit("landing")))
    links_df = attachments.link_documents(
        attachments.extract_references(records.typed, records.feed), documents
    )
    return attachments.check_attachments(links_df, records.files, records.feed)


def route_documents(
    spark: SparkSession, tables: Tables, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Assign each referenced document, landed or not, to a search collection by site, file type and document type."""
    records = _Records.read(spark, tables, selection)
    return routed_references(records.typed, records.feed).drop("reference")


def index_attachment_text(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
) -> DataFrame:
    """Index the text of the routed documents, using their latest versions in ``stored_documents``.

    Returns the index entries for the selected sites and dates; see :func:`index_text`.
    """
    lake = lake or Lake(spark)
    records = _Records.read(spark, in_force(tables, lake), selection)
    routed_df = routed_references(records.typed, records.feed)
    stored_df = read_table(spark, tables, "stored_documents")
    index_text(
        with_stored_content(selection.apply(stored_df), routed_df), records.feed, lake
    )
    index_df = selection.apply(lake.table(f"{records.feed.table}_index").read())
    return index_df.select(
        *STORE_KEY_COLUMNS,
        "kind",
        "term",
        "collection",
        "document_id",
        "state",
        "occurrences",
    )


def routed_references(typed_df: DataFrame, feed: Feed, *extra_keys: str) -> DataFrame:
    """Return each document referenced in ``typed_df`` with its route, once per distinct value of ``extra_keys``."""
    return attachments.route(
        attachments.extract_references(typed_df, feed, "doc_type"), feed, *extra_keys
    )


def can_route(feed: Feed) -> bool:
    return bool(feed.routes and attachments.file_fields(feed)) and "doc_type" in [
        f.column.lower() for f in feed.fields
    ]


def with_content(routed_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the routed documents found among a feed's landed files, with their ``content``."""
    landed_df = attachments.deduplicate_documents(
        list_landed_documents(files_df)
    ).select(*DOCUMENT_KEY, "source_id")
    content_df = with_landed_content(
        files_df, materialize(routed_df.join(landed_df, [*DOCUMENT_KEY]))
    )
    return content_df.selectExpr(
        "*", "source_id AS document_id", "string(NULL) AS scan_text"
    )


@document_hooks.register
def index_text(documents: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Write an inverted index of routed documents to ``<table>_index``, by collection, and return their ``state``.

    The state is ``missing`` (no ``document_id``), ``unreadable``, ``unsupported`` (the file type cannot be fully read)
    or ``indexed``. The index has one row per document, ``kind`` and ``term``, with its ``occurrences``. The kind is
    ``word`` for lowercased tokens and ``match`` for matches of the route's regex. A document without terms gets a
    single row of kind ``none``. Reindexing a site and date overwrites its entries.
    """
    document_cols = ("collection", *STORE_KEY_COLUMNS, "file_type", "document_id")
    text_df = materialize(
        extract_document_text(
            documents.select(*document_cols, "regex", "content", "scan_text")
        )
    ).frame
    state_sql = "if(document_id IS NULL, 'missing', state) AS state"
    states_df = text_df.where("state IS NOT NULL").selectExpr(*document_cols, state_sql)

    words = F.regexp_extract_all("passage", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    terms = F.create_map(
        F.lit("word"),
        words,
        F.lit("match"),
        F.regexp_extract_all("passage", F.col("regex"), 0),
    )
    postings_df = materialize(
        text_df.select(*document_cols, F.explode(terms).alias("kind", "terms"))
        .select(*document_cols, "kind", F.explode("terms").alias("term"))
        .where("term != ''")
        .groupBy(
            *document_cols,
            "kind",
            F.expr("if(kind = 'word', lower(term), term) AS term"),
        )
        .agg(F.count(F.lit(1)).alias("occurrences"), F.lit("indexed").alias("state"))
    ).frame
    join_keys = ["document_id", "base_name"]
    no_terms_df = states_df.join(
        postings_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    entries_df = postings_df.unionByName(
        no_terms_df.selectExpr("*", "'none' AS kind", "'' AS term", "0L AS occurrences")
    )
    index_write = lake.table(f"{feed.table}_index").write(
        entries_df, ["collection"], keys=SITE_DATE
    )
    lake.publish(index_write.replacing(states_df.select(*SITE_DATE).distinct()))
    return states_df
