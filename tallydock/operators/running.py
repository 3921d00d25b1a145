"""Running aggregates over ordered groups of any size.

A single window per group would send a huge file, or a whole table, to one task. Instead, each group is
split into consecutive blocks: one window runs within each block, and a second window over one summary
row per block supplies the aggregates of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydock.functions.sql import map_lookup_sql
from tallydock.runtime.scratch import materialize

BLOCK = "_block"
BLOCK_LINES = 1 << 17


def line_block(position: str = "line_no") -> Column:
    """Return the block ID of a line. Line numbers are unique within a file, which bounds the block size."""
    return F.expr(f"{position} div {BLOCK_LINES}")


def with_range_blocks(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows that have no line number into evenly sized, consecutive blocks by ``order_by``.

    The result is materialized so that a task retry cannot change the block boundaries.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
    ).frame


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows with the same ``keys``, excluding the current row.

    ``rows`` must have a ``BLOCK`` column that is non-decreasing along ``order_by``. Key matching is null-safe.
    With no preceding rows, the sum is 0 and the maximum is null.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    # Struct comparison is field by field and null-safe, so one struct serves as both join key and window key.
    keyed_df = rows.withColumn("_place", F.struct(*keys, BLOCK))

    group_cols = [F.col("_place")[key] for key in keys]
    preceding_blocks = _preceding_frame(
        Window.partitionBy(*group_cols).orderBy(F.col("_place")[BLOCK])
    )
    carryover_df = (
        keyed_df.groupBy("_place")
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()])
        .select(
            "_place",
            *[
                agg_fn(name).over(preceding_blocks).alias(f"_{name}")
                for name, (agg_fn, _) in measures.items()
            ],
        )
    )

    preceding_rows = _preceding_frame(Window.partitionBy("_place").orderBy(*order_by))
    columns = {
        name: F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        + F.coalesce(f"_{name}", F.lit(0))
        for name, value in sums.items()
    }
    columns |= {
        name: F.greatest(F.max(value).over(preceding_rows), f"_{name}")
        for name, value in maxima.items()
    }
    return (
        keyed_df.join(carryover_df, "_place")
        .withColumns(columns)
        .drop("_place", *[f"_{name}" for name in measures])
    )


def with_position(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a global 1-based row number by ``order_by``, using a parallel sort and partition counts."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        BLOCK: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols)).frame
    offsets, rows_before = {}, 0
    for block, count, min_id in sorted(
        indexed_df.groupBy(BLOCK).agg(F.count(F.lit(1)), F.min("_serial")).collect()
    ):
        offsets[block], rows_before = rows_before + 1 - min_id, rows_before + count
    position = F.expr(
        f"_serial + {map_lookup_sql(f'string({BLOCK})', offsets, 'bigint')}"
    )
    return indexed_df.withColumn("position", position).drop(*id_cols)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
