"""Jobs that run each operator on a full table with production settings, given a session and the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm import bpe
from tallydock.llm.collocations import find_collocations, strongest
from tallydock.llm.jaccard_join import near_duplicate_groups
from tallydock.llm.minhash_dedup import minhash_groups
from tallydock.llm.mixing import mix_sources
from tallydock.llm.permutation_index import build_index
from tallydock.llm.quality import QualityModel, fit_quality
from tallydock.llm.repeats import Repeat, bytes_without, mark_repeats, text_without
from tallydock.llm.token_counts import count_tokens
from tallydock.llm.token_dataset import write_tokens
from tallydock.llm.tokenizer_files import tokenizer_path
from tallydock.llm.url_filter import Rule, classify_urls
from tallydock.runtime.scratch import create_scratch_folder
from tallydock.sources.tables import Tables, read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
CONTEXT_TOKENS = 4096

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
REPEAT_BYTES = 400
# Lower bound on the size of fifty words of prose.
PASSAGE_BYTES = 200
NEIGHBOURS = 20
QUERY_STRIDE = 20
TOP_COLLOCATIONS = 2000

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, tables: Tables, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, tables, "documents")
    encoded_df = bpe.encode(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizers), packed=True, decoded=True
    )
    digests = (
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def token_files(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back to return each document's offset and checksum.

    If ``output`` is omitted, the files go to a scratch folder that lasts for the lifetime of the application.
    """
    docs = read_table(spark, tables, "documents")
    output = output or (create_scratch_folder(spark) / "tokens").path
    dataset = write_tokens(
        docs, output, tokenizer_path(WORD_TOKENIZER, tokenizers), END_ID
    )
    return dataset.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession,
    tables: Tables,
    cache: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the model's context window.

    If ``cache`` is omitted, the job starts with an empty cache.
    """
    docs = read_table(spark, tables, "documents")
    counts_df = count_tokens(
        docs,
        tokenizer_path(PIECE_TOKENIZER, tokenizers),
        cache or create_scratch_folder(spark).path,
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified_df = classify_urls(
        read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def source_mixture(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mix the sources according to their weights and count the words used from each document."""
    return mix_sources(read_table(spark, tables, "documents"), SOURCE_WEIGHTS).usage()


def near_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 80% on five-word shingles."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each document's quality and flag documents in the holdout set."""
    docs = read_table(spark, tables, "documents")
    score = quality_model(docs, tables).score("text")
    scored_df = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(docs: DataFrame, tables: Tables) -> QualityModel:
    """Fit the quality classifier, holding out 20% of the labels for evaluation."""
    return fit_quality(
        docs, read_table(docs.sparkSession, tables, "labels").where(~_is_holdout())
    )


def repeated_passages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how much of each document is covered by long duplicate substrings, and deduplicate its passages.

    The first five columns summarize removing every occurrence of a repeated ``REPEAT_BYTES``-byte substring. ``text``
    is the training text: it keeps the first occurrence of each ``PASSAGE_BYTES``-byte passage, and ``n_cut`` counts
    the bytes removed from later occurrences.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    marked_df = mark_repeats(
        docs, removed=Repeat(REPEAT_BYTES, keep_first=False), cut=Repeat(PASSAGE_BYTES)
    )
    span_bytes_sql = (
        "aggregate({0}, 0L, (total, span) -> total + span.end - span.start) AS n_{0}"
    )
    return marked_df.select(
        "row.doc_id",
        F.octet_length("bytes").cast("bigint").alias("n_bytes"),
        F.expr(span_bytes_sql.format("removed")),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2(bytes_without("removed"), 256).alias("kept_sha256"),
        F.expr(span_bytes_sql.format("cut")),
        text_without("cut").alias("text"),
    )


def nearest_neighbours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the nearest neighbours of every twentieth vector by inner product, excluding the vector itself."""
    embeddings = read_table(spark, tables, "embeddings")
    return build_index(embeddings).search(
        embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def minhash_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster documents with MinHash at 85% similarity on three-word shingles, and keep one per cluster."""
    return minhash_groups(read_table(spark, tables, "documents"), words=3, percent=85)


def top_collocations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the strongest two- and three-word collocations for each language."""
    return strongest(
        find_collocations(read_table(spark, tables, "documents")), TOP_COLLOCATIONS
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
