"""Joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import BoundedFrame, materialize

SALT_BUCKETS = 4096


def join_lookup(
    rows: DataFrame,
    lookup: BoundedFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` without sending all rows of a skewed key to one task.

    A lookup that is known to be small is broadcast. Otherwise the join is salted: rows are bucketed by
    ``spread`` (by default a hash of the whole row), and each lookup row is replicated only for the
    salt values that occur with its key. ``how`` is inner, left, left_semi or left_anti.

    For inner and left_semi joins, the lookup's known key ranges are pushed down to the scan of
    ``rows``, so that a small load does not read the full history.
    """
    keys = list(keys)
    if how in ("inner", "left_semi"):
        for key in lookup.ranges.keys() & keys:
            rows = rows.where(F.col(key).between(*lookup.ranges[key]))
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.frame), keys, how)
    if spread is None:
        hashable_columns = [
            rows[name] for name, sql_type in rows.dtypes if "map<" not in sql_type
        ]
        spread = F.pmod(F.xxhash64(*hashable_columns), F.lit(SALT_BUCKETS))
    salted_df = rows.withColumn("_salt", spread)
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(lookup.frame, keys)
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def stamp(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Enrich ``rows`` with the ``lookup`` columns and a ``matched`` flag, preserving the row count.

    Raises ``ValueError`` if the lookup has duplicate keys, since the join would then duplicate rows.
    """
    value_columns = [name for name in lookup.columns if name != key]
    by_key = lookup.where(F.col(key).isNotNull()).groupBy(key)
    deduplicated = materialize(
        by_key.agg(
            *[F.any_value(name).alias(name) for name in value_columns],
            F.count(F.lit(1)).alias("_entries"),
        ),
        repeated=f"min(if(_entries > 1, string(`{key}`), NULL))",
    )
    if deduplicated.figures["repeated"] is not None:
        raise ValueError(
            f"the lookup has {key} {deduplicated.figures['repeated']} more than once"
        )
    enriched_df = join_lookup(rows, deduplicated, [key], "left")
    return enriched_df.select(
        *rows.columns, *value_columns, F.col("_entries").isNotNull().alias("matched")
    )
