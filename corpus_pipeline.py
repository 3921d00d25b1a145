"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes a session, the previous stage's output and the input table directory. Its result is materialized as
Parquet, so losing an executor never causes more than one stage to be recomputed.

Every stage processes texts without truncation and returns no rows for empty input. Extra columns pass through,
regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm import bpe
from tallydock.llm.jaccard_join import drop_near_duplicates
from tallydock.llm.mixing import mix_sources
from tallydock.llm.queries import (
    BYTE_TOKENIZER,
    PASSAGE_BYTES,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    quality_model,
)
from tallydock.llm.repeats import drop_repeats
from tallydock.llm.tasks import to_valid_utf8
from tallydock.llm.tokenizer_files import tokenizer_path
from tallydock.runtime.scratch import materialize
from tallydock.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores below the threshold.

    Null text is scored as an empty string, duplicate rows get the same result, and the threshold is inclusive.
    """
    return docs.where(quality_model(docs, sf_dir).score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null ids sort last, and ties are broken by a hash of the text. Identical rows are reduced to one. Text that is
    null or has no words is never considered a duplicate of another.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence and removing later ones from their documents.

    Occurrences are ordered by id, nulls last. Documents left with only whitespace are dropped. Null and empty texts
    are unchanged, and identical rows are not deduplicated against each other.
    """
    return drop_repeats(docs, PASSAGE_BYTES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count separately. A
    document sampled twice, or in parts, produces several rows with the same id; ``Mixture.documents`` can add their
    sequence numbers and positions.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Existing columns with these names are overwritten. Null text has no tokens, and duplicate rows are each encoded.
    """
    encoded = bpe.encode(
        docs.select(F.struct("*").alias("row"), "text"),
        tokenizer_path(BYTE_TOKENIZER),
        decoded=True,
    )
    row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.col("n_tokens"))
    )
    row = row.withField("round_trip", F.col("decoded") == to_valid_utf8("text"))
    return encoded.select(row.alias("row")).select("row.*").drop("text")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).frame
    return docs
