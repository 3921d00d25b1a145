"""Split rows into those a unique key constraint would accept and those it would reject."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import materialize


@dataclass(frozen=True)
class DeduplicationResult:
    """The output of deduplication. Each input row is accounted for in exactly one DataFrame.

    Attributes:
        taken: The row retained for each key.
        keyless: Rows with a null in any key column.
        repeated: The distinct rows rejected as duplicates, each with its count in ``copies``.
    """

    taken: DataFrame
    keyless: DataFrame
    repeated: DataFrame


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], prefer: str
) -> DeduplicationResult:
    """Deduplicate on ``keys``, keeping one row with the highest ``prefer`` value per key.

    Rows are selected by aggregation, so a hot key with millions of rows is reduced before the shuffle. If a scan
    of the key columns finds few duplicate keys, rows with unique keys are not shuffled at all.
    """
    has_key = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    keyed_df = df.where(has_key)
    duplicate_keys = materialize(
        keyed_df.groupBy(*keys).count().where("count > 1").select(*keys)
    )
    if duplicate_keys.is_small:
        unique_df, candidates_df = (
            join_lookup(keyed_df, duplicate_keys, keys, how)
            for how in ("left_anti", "left_semi")
        )
    else:
        unique_df = keyed_df.where("false")
        candidates_df = keyed_df

    value_cols = [prefer, *(name for name in df.columns if name not in (*keys, prefer))]
    deduped_df = (
        candidates_df.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(*keys, "row.*")
    )
    signed_counts_df = candidates_df.withColumn("copies", F.lit(1)).unionByName(
        deduped_df.withColumn("copies", F.lit(-1))
    )
    return DeduplicationResult(
        taken=unique_df.unionByName(deduped_df).select(*df.columns),
        keyless=df.where(~has_key),
        repeated=signed_counts_df.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0"),
    )
