"""Joins against lookup tables that grow with the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallydock.operators import joins
from tallydock.runtime.scratch import BoundedFrame

# Kept low because one operator runs many lookup joins, and all their hash tables stay in memory until it finishes.
BROADCAST_ROWS = 50_000


class _Lookup(BoundedFrame):
    @property
    def is_small(self) -> bool:
        return self.rows <= BROADCAST_ROWS and super().is_small


def join_lookup(
    rows: DataFrame, lookup: BoundedFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join for a small lookup (measured at ``BROADCAST_ROWS`` rows or fewer), else a salted join."""
    return joins.join_lookup(rows, _Lookup(**vars(lookup)), keys, how)
