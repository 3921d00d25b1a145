"""A quality classifier: a small neural network trained on pooled random-indexing word vectors of labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import list_array
from tallydock.llm.network import Network, fit_network
from tallydock.llm.tasks import make_text_udf
from tallydock.llm.word_vectors import POOLED_SIZE, WordVectors, fit_word_vectors, pool
from tallydock.runtime.scratch import materialize

# Words seen in only one training text do not generalize: the rare words of other texts will be out of vocabulary.
_MIN_DOC_FREQUENCY = 2


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a network, both of bounded size. Executors release the vectors once no plan references them."""

    spark: SparkSession
    vectors: Broadcast[WordVectors]
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Null is scored as empty text, and scores are never null. Very long texts use about 17 times their size in memory.
        """
        vectors, network = self.vectors, self.network

        def score_slice(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(pool(texts, vectors.value)))

        return make_text_udf(self.spark, score_slice, "double")(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    max_words: int = 1 << 19,
) -> QualityModel:
    """Fit the word vectors and the network on the ``text`` of documents labelled 0 or 1 in ``labels``.

    Other label values, null labels and labels with null or unknown ids are ignored. If an id has several labels, the
    minimum is used. With only one class or no rows, all texts get the same score. Other columns are ignored.

    Args:
        max_rows: Maximum number of labelled documents to train on, sampled by a hash of their ids.
        max_words: Maximum number of words that get a context vector. All other words use only their index vector.
    """
    spark = docs.sparkSession
    valid_labels_df = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("double").alias("label"))
    )
    matched_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).withColumn("lot", F.xxhash64("doc_id"))
    sampled_df = docs.select("doc_id", "text").join(
        F.broadcast(matched_df.orderBy("lot").limit(max_rows)), "doc_id"
    )
    materialized = materialize(
        sampled_df.select("lot", F.xxhash64("text").alias("tie"), "label", "text")
    )
    # The join can only exceed max_rows if there are duplicate document ids.
    train_df = (
        materialized.frame
        if materialized.rows <= max_rows
        else materialized.frame.orderBy("tie", "lot").limit(max_rows)
    )
    vectors = spark.sparkContext.broadcast(
        fit_word_vectors(train_df, _MIN_DOC_FREQUENCY, max_words)
    )

    def pool_slice(texts: pa.Array) -> pa.Array:
        return list_array(
            pool(texts, vectors.value).ravel(), np.arange(len(texts) + 1) * POOLED_SIZE
        )

    features_df = train_df.withColumn(
        "features", make_text_udf(spark, pool_slice, "array<double>")("text")
    ).drop("text")
    train_table = features_df.toArrow().sort_by(
        [("lot", "ascending"), ("tie", "ascending")]
    )
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(train_table), POOLED_SIZE)
    )
    return QualityModel(
        spark, vectors, fit_network(features, train_table["label"].to_numpy())
    )
