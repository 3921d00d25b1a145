"""Collocations: phrases whose parts co-occur far more often than they occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.lookups import join_lookup
from tallydock.llm.phrase_counts import frequent_phrases
from tallydock.runtime.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Limits how many phrases of one language a single task ranks.
RANKED_AT_ONCE = 100_000

_SCORE_SQL = (
    "(CAST(a AS decimal(19,0)) * a * 1000000) div (CAST(l AS decimal(19,0)) * r)"
)


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    absorbed_percent: int = 50,
    **count_options: int,
) -> DataFrame:
    """Score, per ``lang``, every ``phrase`` of two to ``max_words`` words that occurs at least ``min_count`` times.

    ``a`` is the phrase count and ``n`` the total word count of its language. Splitting the phrase in two gives left
    and right parts with counts ``l`` and ``r``. ``score`` is a * a / (l * r) in millionths, computed exactly and
    rounded down. The lowest-scoring split is used, with ties going to the earliest. A phrase is dropped if a longer
    phrase containing it accounts for at least ``absorbed_percent`` percent of its occurrences.

    A null language becomes ``und``. See :func:`frequent_phrases` for word splitting, edge cases and ``count_options``.
    """
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    counts = frequent_phrases(
        docs, language, min_count, max_words, **count_options
    ).withColumnRenamed("group", "lang")
    phrases = counts.withColumn("words", F.split("phrase", " "))
    candidates = phrases.where("size(words) > 1").withColumnRenamed("count", "a")

    # Counts never increase as a phrase grows, so checking one-word extensions is enough to find all subsumed phrases.
    subphrase = F.explode(
        F.array(*(_join_words(first, F.size("words") - 1) for first in (1, 2)))
    ).alias("phrase")
    extensions = (
        candidates.where("size(words) > 2")
        .select("lang", subphrase, "a")
        .groupBy("lang", "phrase")
    )
    joined = candidates.join(
        extensions.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    unsubsumed = joined.where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))
    )

    k = F.col("k")
    splits = unsubsumed.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    parts = F.posexplode(
        F.array(_join_words(1, k), _join_words(k + 1, max_words))
    ).alias("side", "part")
    split_parts = materialize(splits.select("lang", "phrase", "a", "k", parts)).frame
    part_counts = materialize(
        phrases.where(F.size("words") < max_words).selectExpr(
            "lang", "phrase AS part", "count"
        )
    )
    counts_by_split = join_lookup(split_parts, part_counts, ["lang", "part"]).groupBy(
        "lang", "phrase", "a", "k"
    )
    pairs = counts_by_split.agg(
        F.min_by("count", "side").alias("l"), F.max_by("count", "side").alias("r")
    )
    min_scores = pairs.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({_SCORE_SQL} AS score, k, l, r)) AS cut")
    )

    totals = materialize(counts.where("phrase = ''").selectExpr("lang", "count AS n"))
    with_totals = join_lookup(materialize(min_scores).frame, totals, ["lang"])
    return with_totals.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def strongest(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` rows per language with their ``rank``, ordered by score, then count, then phrase bytes.

    Large inputs are first reduced to the top rows per hash bucket, so no single task sorts a whole large language.
    """
    materialized = materialize(collocations)
    df = materialized.frame
    max_rows = materialized.rows

    def take_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        return input_df.withColumn("rank", rank.cast("bigint")).where(
            F.col("rank") <= top_k
        )

    while (num_buckets := max_rows // max(RANKED_AT_ONCE, 4 * top_k)) > 1:
        df = take_top_k(df, "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets)))
        max_rows = num_buckets * top_k
    return take_top_k(df, "lang").select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def _join_words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")
