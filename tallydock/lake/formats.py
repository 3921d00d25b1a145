"""Write copies of a curated table in the file formats and compression codecs required by other engines."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.columns import SITE_DATE
from tallydock.lake import sequence_files, sequence_writer
from tallydock.runtime import task_files
from tallydock.runtime.folders import Folder
from tallydock.runtime.scratch import materialize
from tallydock.sources.containers import register_pickle_by_value, unpack_files

CODECS = {
    "parquet": ("none", "snappy", "gzip", "lz4", "zstd"),
    "orc": ("none", "snappy", "zlib", "lz4", "lzo", "zstd"),
    "text": ("none", "gzip", "bzip2", "deflate", "lz4", "snappy"),
    "sequence": ("none", "bzip2", "zlib", "snappy"),
}

SEQUENCE_FILE_ROWS = 2_000_000

_TASK_BYTES = 32 * 1024 * 1024
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_SCHEMA_FILE = "_schema.json"
_STATISTICS_FOLDER = "_statistics"


@dataclass(frozen=True)
class Storage:
    """A file format and compression codec. Text is written as JSON Lines to preserve every value."""

    file_format: str
    codec: str

    def __post_init__(self) -> None:
        if self.codec not in CODECS.get(self.file_format, ()):
            raise ValueError(
                f"{self.file_format} files cannot be compressed with {self.codec}"
            )

    @property
    def name(self) -> str:
        return f"{self.file_format}_{self.codec}"

    def write(self, rows: DataFrame, path: str, table: str) -> DataFrame:
        """Write ``rows`` to a new ``path``, partitioned by site and date, compute statistics, and read the copy back.

        The copy is registered in the session catalog as ``table``, with column comments taken from the column
        metadata. Spark SQL has no SequenceFile reader, so for that format the schema and statistics are stored
        in the output folder instead.
        """
        spark = rows.sparkSession
        if self.file_format == "sequence":
            _write_sequence_files(rows, Folder(spark, path), self.codec)
            return read_sequence_files(spark, path)
        spark_format, options = (
            ("json", _TIMESTAMP_OPTIONS)
            if self.file_format == "text"
            else (self.file_format, {})
        )
        rows.hint("rebalance", *SITE_DATE).write.saveAsTable(
            table,
            spark_format,
            partitionBy=list(SITE_DATE),
            path=path,
            compression=self.codec,
            **options,
        )
        spark.sql(
            "ANALYZE TABLE IDENTIFIER(:table) COMPUTE STATISTICS", {"table": table}
        )
        return spark.table(table)


def with_comments(rows: DataFrame, descriptions: Mapping[str, str | None]) -> DataFrame:
    """Attach descriptions as column comments, to be persisted in tables and files."""
    return rows.select(
        *[
            (
                F.col(name).alias(name, metadata={"comment": descriptions[name]})
                if descriptions.get(name)
                else name
            )
            for name in rows.columns
        ]
    )


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written as SequenceFiles by :meth:`Storage.write`."""
    folder = Folder(spark, path)
    schema = StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
    if not folder.glob("site_id=*"):
        return spark.createDataFrame([], schema)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, folder.size() // _TASK_BYTES
    )
    json_df = sequence_files.read_values(spark, f"{path}/site_id=*/biz_dt=*").coalesce(
        num_partitions
    )
    return json_df.select(
        F.from_json("value", schema, _TIMESTAMP_OPTIONS).alias("row")
    ).select("row.*")


def _write_sequence_files(rows: DataFrame, folder: Folder, codec: str) -> None:
    """Write and commit SequenceFiles on the executors. The schema file is written last and marks the copy complete."""
    folder = folder.create()
    register_pickle_by_value(sequence_writer.__name__, task_files.__name__)
    path_segments = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in SITE_DATE
    ]
    partition_path = F.concat_ws(
        "/",
        F.lit(folder.path),
        *(F.replace(segment, F.lit("+"), F.lit("%20")) for segment in path_segments),
    )
    value = F.to_json(F.struct(*rows.columns), _TIMESTAMP_OPTIONS).cast("binary")
    json_df = rows.hint("rebalance", *SITE_DATE).select(
        partition_path.alias("folder"), value.alias("value")
    )
    write_partition = partial(
        sequence_writer.write_files, codec=codec, file_rows=SEQUENCE_FILE_ROWS
    )
    written_files = materialize(
        json_df.sortWithinPartitions("folder").mapInArrow(
            write_partition, sequence_writer.WRITE_RESULT_SCHEMA
        )
    ).frame
    pending_files = written_files.withColumn(
        "partition", F.substring_index("folder", "/", -len(SITE_DATE))
    )
    committed_files = unpack_files(
        pending_files,
        sequence_writer.commit_file,
        "file_name string",
        "pending",
        source="folder",
    )
    committed_files.write.parquet((folder / _STATISTICS_FOLDER).path)
    folder.write_text(_SCHEMA_FILE, rows.schema.json())
