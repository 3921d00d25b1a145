"""Map the named date formats in interface specifications to the patterns used in the catalog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql import map_lookup_sql

# Date and time format names used in specifications, mapped to their patterns.
NAMED_FORMATS = {
    "YYYYMMDD": "yyyyMMdd",
    "YYYYMMDDHHMMSS": "yyyyMMddHHmmss",
    "YYYY-MM-DD": "yyyy-MM-dd",
    "YYYYMMDDHHMI": "yyyyMMddHHmm",
    "YYYY-MM-DD HH:MI:SS": "yyyy-MM-dd HH:mm:ss",
    "CCYY-MM-DD": "yyyy-MM-dd",
    "24HHMISS": "HHmmss",
    "DDMMYY": "ddMMyy",
    "HHMMSS": "HHmmss",
    "MON YYYY": "MMM yyyy",
    "MMM YYYY": "MMM yyyy",
    "YYYY": "yyyy",
    "YYYY-MM-DD-HH.MM.SS.NNNNNN": "yyyy-MM-dd-HH.mm.ss.SSSSSS",
    "DDMMYYYY": "ddMMyyyy",
    "YYYYDDD": "yyyyDDD",
    "DDDYYYY": "DDDyyyy",
    "DD/MM/YY": "dd/MM/yy",
    "YYYY-MM-DD-HH.MM.SS.mmmmmm": "yyyy-MM-dd-HH.mm.ss.SSSSSS",
    "MM/DD/YY": "MM/dd/yy",
    "00YYYYMMDD": "00yyyyMMdd",
    "00YYYYDDD": "00yyyyDDD",
    "00HHMMSS": "00HHmmss",
    "00DDMMYYYY": "00ddMMyyyy",
    "00DDMMYY": "00ddMMyy",
    "00DDDYYYY": "00DDDyyyy",
    "DD-MON-YYYY": "dd-MMM-yyyy",
    "YYYYMMDD-HHMMSS": "yyyyMMdd-HHmmss",
    "YYYY/MM/DD": "yyyy/MM/dd",
    "YYMMDD": "yyMMdd",
    "HHMMSSss": "HHmmssSS",
    "YYYY-MM-DD-HH.MM.SS": "yyyy-MM-dd-HH.mm.ss",
    "MM/DD/YYYY HH:MM:SS": "MM/dd/yyyy HH:mm:ss",
    "DD/MM/YYYY": "dd/MM/yyyy",
    "DD-MMM-YY": "dd-MMM-yy",
    "DD/MM/YYYY HH:MI:SS AM/PM": "dd/MM/yyyy hh:mm:ss a",
    "HH:MM:SS AM(PM)": "hh:mm:ss a",
    "DD/MM/YYYY HH:MI:SS": "dd/MM/yyyy HH:mm:ss",
    "DD/MM/YYYY HH:MI": "dd/MM/yyyy HH:mm",
}

# Formats that do not specify a full date: month or year only, time only, or a two-digit year.
INCOMPLETE_FORMATS = (
    "MON YYYY",
    "MMM YYYY",
    "YYYY",
    "00YYYY",
    "24HHMISS",
    "HHMMSS",
    "00HHMMSS",
    "MMSS",
    "DDMMYY",
    "YYMMDD",
    "00DDMMYY",
    "DD/MM/YY",
    "MM/DD/YY",
    "DD-MMM-YY",
    "HHMMSSss",
    "MMDDYY",
)


def with_date_patterns(
    fields_df: DataFrame, kept_as_sent: Collection[str] = INCOMPLETE_FORMATS
) -> DataFrame:
    """Replace each format name in ``fld_format`` with its pattern.

    Formats in ``kept_as_sent`` are set to null, so those fields keep their source type instead of having
    missing date components guessed. Unknown names are left unchanged for the catalog audit to report.
    """
    pattern = F.coalesce(
        F.expr(map_lookup_sql("fld_format", NAMED_FORMATS, "string")), "fld_format"
    )
    return fields_df.withColumn(
        "fld_format", F.when(~F.col("fld_format").isin(list(kept_as_sent)), pattern)
    )
