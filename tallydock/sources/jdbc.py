"""JDBC access to a warehouse outside the data lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` are passed to Spark's JDBC source; ``sessions`` caps concurrent writers."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    sessions: int = 16

    def replace(self, table: str, df: DataFrame) -> None:
        """Truncate a table, preserving its definition and grants, and write ``df`` to it in parallel."""
        options = {"truncate": "true", "batchsize": "10000", **self.properties}
        df.repartition(self.sessions).write.jdbc(self.url, table, "overwrite", options)

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str]
    ) -> DataFrame:
        """Read a table with one partition per SQL predicate. Every row must match exactly one of ``predicates``."""
        return spark.read.jdbc(
            self.url,
            table,
            predicates=list(predicates),
            properties=dict(self.properties),
        )
