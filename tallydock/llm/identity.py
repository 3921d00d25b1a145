"""Keys that identify documents even when ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<rank bigint, tie bigint>"


def document_key(*extra_cols: str) -> Column:
    """Build a key that sorts by ``doc_id``, nulls last. Rows with equal id, text and ``extra_cols`` share a key."""
    doc_id = F.col("doc_id").cast("bigint")
    rank = F.coalesce(doc_id, F.lit(2**63 - 1))
    tiebreaker = F.xxhash64(doc_id, "text", *extra_cols)
    # Match the stored type exactly, so joins on this key avoid a cast and the extra shuffle it would cause.
    return F.struct(rank, tiebreaker).cast(DOCUMENT_KEY_TYPE)


def pack_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key as ``doc``, with all input columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key(*extra_cols).alias("doc"), F.struct("*").alias("row")
    )


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row``, replacing its text and updating ``n_chars`` if that column exists."""
    docs = packed.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
