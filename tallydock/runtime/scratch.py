"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and has a known size, which
determines whether it can be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.sql import named
from tallydock.runtime.folders import Folder

BROADCAST_ROWS = 1_000_000
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

# A row may hold a whole document or chunk of lines, so check the Parquet page size from the first row.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Small row groups allow a single task's output to be read in parallel.
_SCRATCH_OPTIONS = {**PARQUET_OPTIONS, "parquet.block.size": str(8 * 1024 * 1024)}

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class BoundedFrame:
    """A DataFrame with known bounds on its size and column values.

    Attributes:
        rows: Upper bound on the row count.
        stored_bytes: Upper bound on the size on disk; 0 if the rows are narrow and were only counted.
        ranges: Minimum and maximum possible values of selected columns.
        figures: Additional metrics observed during the write.
    """

    frame: DataFrame
    rows: int
    stored_bytes: int = 0
    ranges: Mapping[str, tuple[Any, Any]] = field(default_factory=dict)
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the broadcast thresholds, which the session config can override."""
        conf = self.frame.sparkSession.conf
        max_rows = int(
            conf.get("spark.tallydock.broadcast.maxRows", str(BROADCAST_ROWS))
        )
        max_bytes = int(
            conf.get(
                "spark.tallydock.broadcast.maxBytes", str(BROADCAST_THRESHOLD_BYTES)
            )
        )
        return self.rows <= max_rows and self.stored_bytes <= max_bytes

    def broadcast_if_small(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough. Use for joins without key skew."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> BoundedFrame:
        """Apply ``transform`` and keep the existing bounds. The transformation must not add rows."""
        return replace(self, frame=transform(self.frame))

    def select(self, *columns: Column | str) -> BoundedFrame:
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column | str) -> BoundedFrame:
        return replace(self, frame=self.frame.where(condition))


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder accessible to all executors. It is deleted when the application or scratch scope exits."""
    if scope := _scope.get():
        return (scope / uuid.uuid4().hex).create()
    return _generate_scratch_path(spark).create_temporary()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. They must not be read afterwards."""
    with _generate_scratch_path(spark).created_for_a_while() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, *range_columns: str, **metric_exprs: str
) -> BoundedFrame:
    """Write ``df`` to scratch storage and read it back.

    The row count, the min and max of each of ``range_columns``, and the SQL aggregates in ``metric_exprs``
    are collected during the write.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark) / "rows"
    range_exprs = {
        f"{agg}_{name}": f"{agg}({name})"
        for name in range_columns
        for agg in ("min", "max")
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *named(rows="count(1)", **range_exprs, **metric_exprs)
    )
    observed_df.write.options(**_SCRATCH_OPTIONS).parquet(folder.path)
    metrics = observation.get
    ranges = {
        name: (metrics[f"min_{name}"], metrics[f"max_{name}"]) for name in range_columns
    }
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    return BoundedFrame(
        materialized_df, metrics["rows"], folder.size(), ranges, metrics
    )


def _generate_scratch_path(spark: SparkSession) -> Folder:
    return Folder(spark, _get_checkpoint_root(spark)) / f"tallydock-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydock-"))
    return sc.getCheckpointDir()
