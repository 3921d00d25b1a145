"""Read documents from standalone landed files, landed zip archives or the document store.

Landed documents are selected by name first, so only the selected ones are read or extracted. An archive with a ``path``
is verified in parallel, and its selected members are fetched with byte-range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.containers import get_source_column, unpack_files
from tallydock.sources.document_formats import (
    PARSERS,
    PASSAGE_SCHEMA,
    document_passages,
)
from tallydock.sources.folder_scan import read_file_content
from tallydock.sources.openers import ENTRY_SCHEMA, zip_entries, zip_names
from tallydock.sources.zip_index import ZipIndex

STORE_KEY_COLUMNS = ("site_id", "biz_dt", "base_name")


def list_landed_documents(files: DataFrame) -> DataFrame:
    """List the documents in one feed's ``files``, with their name (``reference``) and folder (``found_in``)."""
    metadata_columns = (
        "site_id",
        "biz_dt",
        "file_id",
        "arrived_at",
        F.col("folder").alias("found_in"),
    )
    standalone = files.where("folder = 'documents'").select(
        *metadata_columns, F.col("file_name").alias("reference")
    )
    archives = files.where("folder = 'archive'").select(
        *metadata_columns, get_source_column(files)
    )
    if get_source_column(files) == "path":
        return standalone.union(ZipIndex(archives).names())
    return standalone.union(unpack_files(archives, zip_names, "reference string"))


def with_landed_content(files: DataFrame, documents: BoundedFrame) -> DataFrame:
    """Add ``content`` to documents, each identified by its ``reference`` and the ``source_id`` of its file."""
    contents = (
        _fetched(files, documents)
        if get_source_column(files) == "path"
        else _extract_documents(files, documents)
    )
    return contents.join(documents.broadcast_if_small(), ["source_id", "reference"])


def with_stored_content(store: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``document_id``, ``content`` and ``scan_text`` from each document's latest version, or nulls if none."""
    latest_id = F.max(F.struct("stored_at", "document_id"))["document_id"].alias(
        "document_id"
    )
    documents_with_ids = materialize(
        documents.join(
            store.groupBy(*STORE_KEY_COLUMNS).agg(latest_id),
            [*STORE_KEY_COLUMNS],
            "left",
        )
    )
    matched = documents_with_ids.where("document_id IS NOT NULL").broadcast_if_small()
    with_content = store.select("document_id", "content", "scan_text").join(
        matched, "document_id"
    )
    # File types without a parser are stored as images, so null out their content.
    with_parsable_content = with_content.withColumn(
        "content", F.when(F.col("file_type").isin(*PARSERS), F.col("content"))
    )
    return with_parsable_content.unionByName(
        documents_with_ids.frame.where("document_id IS NULL"), allowMissingColumns=True
    )


def extract_document_text(documents: DataFrame) -> DataFrame:
    """Parse documents by ``file_type``, replacing ``content`` and ``scan_text`` with ``PASSAGE_SCHEMA`` rows."""
    with_format = documents.withColumn("format", F.col("file_type"))
    return unpack_files(
        with_format, document_passages, PASSAGE_SCHEMA, "format", "scan_text"
    )


def _fetched(files: DataFrame, documents: BoundedFrame) -> DataFrame:
    document_keys = documents.select(
        F.col("source_id").alias("file_id"), F.col("reference").alias("member")
    )
    source_files = files.select("file_id", "folder", "file_name", "path").join(
        document_keys.broadcast_if_small(), "file_id", "semi"
    )
    standalone = source_files.where("folder = 'documents'").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    extracted = ZipIndex(
        source_files.where("folder = 'archive'").select("file_id", "path")
    ).entries(document_keys.frame)
    combined = standalone.select(
        "file_id", "file_name", read_file_content(F.col("path"))
    ).union(extracted)
    return combined.toDF("source_id", "reference", "content")


def _extract_documents(files: DataFrame, documents: BoundedFrame) -> DataFrame:
    names_by_source = documents.narrow(
        lambda df: df.groupBy("source_id").agg(
            F.collect_set("reference").alias("names")
        )
    )
    contents = files.selectExpr("file_id AS source_id", "folder", "content")
    source_files = contents.join(names_by_source.broadcast_if_small(), "source_id")
    standalone = source_files.where("folder = 'documents'").selectExpr(
        "source_id", "names[0] AS reference", "coalesce(content, X'') AS content"
    )
    extracted = unpack_files(
        source_files.where("folder = 'archive'").drop("folder"),
        zip_entries,
        ENTRY_SCHEMA,
        "names",
    )
    return standalone.union(extracted)
