"""Token counting, cached across jobs per distinct text and tokenizer.

The cache is a Parquet table of content digests and token counts, partitioned by tokenizer version. Each job writes
to its own subfolder. Concurrent jobs may write duplicate entries, which is harmless.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.lookups import join_lookup
from tallydock.llm.tasks import make_text_udf, to_valid_utf8
from tallydock.llm.tokenizer_files import TokenizerFile, library_encoder
from tallydock.runtime.folders import Folder
from tallydock.runtime.scratch import materialize

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, excluding BOS and EOS tokens.

    Normalisation never changes a count: null text is treated as empty, and invalid UTF-8 is repaired. Only cache
    misses are encoded, one row per group of duplicates, and their counts are appended to the cache. Rows with null
    or duplicate ids are preserved. Very long texts are encoded in full. Other columns are ignored, and empty input
    gives empty output. If cache entries are deleted mid-run, the job fails rather than dropping documents.

    Args:
        tokenizer_path: Path to a ``tokenizers`` or ``sentencepiece`` file.
        cache_path: The cache folder. It does not need to exist yet.
    """
    tokenizer_file = TokenizerFile.read(docs.sparkSession, tokenizer_path)
    version = hashlib.sha256(
        f"{tokenizer_file.digest} {tokenizer_file.built(library_encoder).library}".encode()
    ).hexdigest()
    cache_dir = Folder(docs.sparkSession, cache_path) / f"tokenizer={version}"

    texts = docs.select("doc_id", to_valid_utf8("text").alias("text")).withColumn(
        "digest", _digest("text")
    )
    doc_digests = materialize(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    ).frame
    # Duplicate texts have different ids, so including the id hash in the join key avoids skew on large groups.
    representatives = doc_digests.groupBy("digest").agg(
        F.min(F.xxhash64("doc_id")).alias("row")
    )
    cache_misses = materialize(
        representatives.join(_entries(cache_dir), "digest", "left_anti")
    )
    if cache_misses.rows:
        uncached_texts = texts.withColumn("row", F.xxhash64("doc_id")).join(
            cache_misses.frame, ["digest", "row"], "left_semi"
        )
        new_counts = uncached_texts.select(
            "digest", _token_count(docs, tokenizer_file).alias("n_tokens")
        )
        new_counts.distinct().write.parquet((cache_dir / uuid.uuid4().hex).path)

    matched_entries = _entries(cache_dir).join(representatives, "digest", "left_semi")
    counts = materialize(
        matched_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    count_col = F.coalesce(
        "n_tokens", F.raise_error(F.lit(f"a count has vanished from {cache_dir.path}"))
    )
    return join_lookup(doc_digests, counts, ["digest"], "left").select(
        "doc_id", "n_bytes", count_col.alias("n_tokens")
    )


def _digest(column: str) -> Column:
    return F.substring(F.unhex(F.sha2(column, 256)), 1, 16)


def _entries(cache_dir: Folder) -> DataFrame:
    if cache_dir.exists():
        return cache_dir.spark.read.schema(_CACHE_SCHEMA).parquet(
            cache_dir.path, recursiveFileLookup=True
        )
    return cache_dir.spark.range(0).selectExpr(
        "binary(null) AS digest", "id AS n_tokens"
    )


def _token_count(docs: DataFrame, tokenizer_file: TokenizerFile) -> Column:
    def count_slice(texts: pa.Array) -> pa.Array:
        return (
            tokenizer_file.built(library_encoder)
            .encode(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    return make_text_udf(docs.sparkSession, count_slice, "bigint")("text")
