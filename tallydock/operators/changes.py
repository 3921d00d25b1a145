"""Change data capture (CDC) by comparing two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def before_images(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key_column: str
) -> DataFrame:
    """Return the ``old_snapshot`` rows missing or changed in ``new_snapshot``, with an ``action`` of delete or update.

    Value comparisons are null-safe. ``changed_columns`` lists the changed column names in sorted order, and is empty for deletes.
    Inserts are omitted because they have no before image.
    """
    new_rows = new_snapshot.select(F.struct(*old_snapshot.columns).alias("_new"))
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col("_new")[name]), name)
        for name in sorted(old_snapshot.columns)
    ]
    is_deleted = F.col("_new").isNull()
    diff = old_snapshot.join(
        new_rows, F.col(key_column) == F.col("_new")[key_column], "left"
    ).select(
        *old_snapshot.columns,
        F.when(is_deleted, "delete").otherwise("update").alias("action"),
        F.when(is_deleted, F.array())
        .otherwise(F.array_compact(F.array(*changed_columns)))
        .alias("changed_columns"),
    )
    return diff.where("action = 'delete' OR size(changed_columns) > 0")
