"""Reader for fixed-width files in site-specific legacy charsets, with field widths measured in bytes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.catalog import feed_setting
from tallydock.columns import LOAD_KEY
from tallydock.functions.sql import map_lookup_sql, with_column_computed_once
from tallydock.functions.text import trim
from tallydock.operators.cells import split_cells
from tallydock.operators.outline import outline_files
from tallydock.operators.repair import repair_files
from tallydock.runtime.scratch import materialize
from tallydock.sources.archives import UnpackedFiles
from tallydock.sources.landing import Landing
from tallydock.sources.openers import byte_chunks
from tallydock.sources.reader import (
    PreparedLoads,
    Reader,
    repartition_by_feed_site_date,
)

# Source charset for each site. Sites not listed here use UTF-8.
SITE_CHARSETS = {
    "CN": "GB2312",
    "HK": "Big5",
    "JP": "Shift_JIS",
    "KR": "ISO-2022-KR",
    "TH": "TIS-620",
}


@dataclass(frozen=True)
class CharsetReader(Reader):
    """Repairs and splits records at the byte level, then decodes each cell independently.

    A cell that fails to decode, such as one ending in a truncated multibyte character, becomes null and
    invalidates its record. Each record is also staged as ``delimited`` Unicode text.

    Input is either landed lines with one character per byte, which can be read in parallel, or binary ``content``.
    """

    charsets: Mapping[str, str] = field(default_factory=lambda: SITE_CHARSETS)

    def prepare(self, landing: Landing) -> PreparedLoads:
        feeds, files = landing.feeds, landing.deliveries
        unpacked = UnpackedFiles(files.frame.select("file_id", "content"), byte_chunks)
        lines = landing.lines.unionByName(
            unpacked.lines().select(*landing.lines.columns)
        )
        flagged_files = files.narrow(
            lambda df: df.withColumn("has_content", F.col("content").isNotNull())
        )
        repair = repair_files(lines, outline_files(flagged_files, lines, feeds), feeds)

        is_unreadable = F.expr("NOT has_content AND body_first IS NULL")
        outcome = (
            F.when(is_unreadable, "unreadable")
            .when(~F.col("well_formed"), "shape")
            .alias("outcome")
        )
        loads = materialize(
            repair.with_shape(repair.outline.frame).select(
                *landing.load_columns(), "load_id", outcome
            )
        )
        records = repartition_by_feed_site_date(
            repair.records(*LOAD_KEY, loads=loads.frame.where("outcome IS NULL"))
        )

        charset = F.coalesce(
            F.expr(map_lookup_sql("site_id", dict(self.charsets), "string")),
            F.lit("UTF-8"),
        )
        split_records = with_column_computed_once(
            records, "raw_cells", split_cells("record", feeds)
        )
        decoded_records = split_records.withColumn(
            "decoded", decode_cells(F.col("raw_cells"), charset)
        )
        delimiter = feed_setting(feeds, lambda feed: feed.delimiter, "string")
        field_names = feed_setting(
            feeds, lambda feed: [field.name for field in feed.fields], "array<string>"
        )
        trimmed_records = with_column_computed_once(
            decoded_records, "cells", F.transform("decoded", trim)
        ).withColumns({"delimiter": delimiter, "names": field_names})
        derived_columns = {
            "delimited": F.expr("concat(array_join(cells, delimiter, ''), delimiter)"),
            "unreadable": F.expr("filter(names, (_, i) -> cells[i] IS NULL)"),
        }
        return PreparedLoads(loads.frame, trimmed_records.withColumns(derived_columns))


def decode_cells(cells: Column, charset: Column) -> Column:
    """Decode cells that hold one character per byte. Cells that are invalid in ``charset`` become null.

    Built-in functions handle UTF-8 and ASCII without shift codes. Only the remaining cells go through a Python UDF,
    because Spark's ``decode`` supports their charsets only under a legacy setting and cannot report invalid bytes.
    """

    def try_decode(cell: str, encoding: str) -> str | None:
        try:
            return cell.encode("latin-1").decode(encoding)
        except UnicodeError:
            return None

    @F.arrow_udf("array<string>")
    def decode_legacy(records: pa.Array, record_charsets: pa.Array) -> pa.Array:
        flat_cells = records.flatten()
        non_null_mask = flat_cells.is_valid()
        cell_charsets = record_charsets.take(
            records.value_parent_indices().filter(non_null_mask)
        )
        decoded = pa.array(
            map(
                try_decode,
                flat_cells.drop_null().to_pylist(),
                cell_charsets.to_pylist(),
            ),
            pa.string(),
        )
        return pa.ListArray.from_arrays(
            records.offsets, pc.replace_with_mask(flat_cells, non_null_mask, decoded)
        )

    def needs_legacy_decoding(cell: Column) -> Column:
        return (charset != "UTF-8") & cell.rlike(r"[\x0E\x0F\x1B\x80-\xFF]")

    def select_decoded_value(cell: Column, legacy_value: Column) -> Column:
        utf8_value = F.try_validate_utf8(F.encode(cell, "ISO-8859-1").cast("string"))
        return F.when(needs_legacy_decoding(cell), legacy_value).otherwise(utf8_value)

    legacy_cells = F.transform(
        cells, lambda cell: F.when(needs_legacy_decoding(cell), cell)
    )
    return F.zip_with(cells, decode_legacy(legacy_cells, charset), select_decoded_value)
