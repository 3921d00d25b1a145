"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydock.runtime.folders import Folder

# A job's input source: a directory of ``<name>.parquet`` tables, or a mapping of table names to DataFrames.
Tables = str | Mapping[str, DataFrame]

SCHEMAS = {
    "landed_files": """file_id bigint, feed_id string, site_id string, biz_dt date, folder string,
        file_name string, size_bytes bigint, arrived_at timestamp_ntz, content binary""",
    "landed_lines": "file_id bigint, line_no bigint, line string",
    "web_log_lines": """folder string, site_id string, file_name string, line_no bigint, line string,
        arrived_at timestamp_ntz""",
    "ledger_postings": """posting_id bigint, account_no string, holder_name string, national_id string,
        auth_code string, amount decimal(18,3), fee_txt string, currency string, value_ts timestamp_ntz,
        reversal_flg string, narrative string, proc_instance_id string, proc_ts timestamp_ntz,
        site_id string, biz_dt date""",
    "run_log": """proc_instance_id string, feed_id string, src_sys_cd string, site_id string, biz_dt date,
        hour_run string, file_nm string, started_at timestamp_ntz, ended_at timestamp_ntz, status string,
        error_txt string""",
    "stage_log": """proc_instance_id string, stage_id int, started_at timestamp_ntz, ended_at timestamp_ntz,
        status string, rows_input bigint, rows_inserted bigint, rows_rejected bigint""",
    "feeds": """feed_id string, src_sys_cd string, feed_state string, proc_type int, freq_cd string,
        sites array<string>, file_nm string, file_pattern string, file_type string, layout string,
        col_delim string, txt_delim string, ctrl_info string, implied_dec boolean, segmented boolean,
        sheet_nm string, parent_feed_id string, load_type string, err_threshold decimal(12,4),
        waived_checks array<string>, tbl_nm string, source_tbls array<string>, biz_dt_const date,
        biz_dt_expr string,
        routes array<struct<site_id string, file_type string, doc_type string, collection string, regex string>>,
        prepare_hook string, document_hook string, counted_child string, compact_runs boolean""",
    "feed_fields": """field_id bigint, feed_id string, rcrd_typ string, fld_num int, fld_nm string,
        fld_desc string, data_type string, fld_len int, fld_scale int, fld_format string, default_val string,
        optionality string, is_total boolean, is_profiled boolean, regex string, aliases array<string>""",
    "field_changes": """change_id bigint, op string, field_id bigint, changed_at timestamp_ntz,
        changed_by string, feed_id string, fld_nm string, data_type string, fld_len int, fld_scale int""",
    "field_policies": "batch_num int, src_sys_cd string, tbl_nm string, fld_nm string, policy string",
    "business_calendar": """src_sys_cd string, site_id string, freq_cd string, prev_biz_dt date,
        curr_biz_dt date, next_biz_dt date, proc_flg string, holidays array<date>""",
    "retention_policies": """purge_id bigint, feed_id string, src_sys_cd string, site_id string, tier string,
        retn_typ string, retn_val int, tbl_type string, roll_val int, tbl_nm string, purge_flg string""",
    "landing_policies": "purge_id bigint, feed_id string, site_id string, retn_val int, purge_flg string",
    "feed_hooks": """hook_id bigint, feed_id string, site_id string, prepare_flg string, prepare_hook string,
        document_hook string""",
    "char_replacements": """rule_id bigint, feed_id string, site_id string, step_no int, pattern string,
        replacement string""",
    "stored_documents": """document_id bigint, site_id string, biz_dt date, base_name string,
        stored_at timestamp_ntz, content binary, scan_text string""",
}


class OverlaidTables(dict[str, DataFrame]):
    """A mapping of DataFrame overrides that falls back to ``base`` for all other tables."""

    def __init__(
        self, spark: SparkSession, base: Tables, overrides: Mapping[str, DataFrame]
    ):
        super().__init__(overrides)
        self.spark, self.base = spark, base

    def __missing__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def __contains__(self, name: str) -> bool:
        return super().__contains__(name) or has_table(self.spark, self.base, name)


def has_table(spark: SparkSession, tables: Tables, name: str) -> bool:
    return (
        name in tables
        if isinstance(tables, Mapping)
        else (Folder(spark, tables) / f"{name}.parquet").exists()
    )


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read an input table. Declared columns missing from the files are null; undeclared schemas are inferred."""
    if isinstance(tables, Mapping):
        return tables[name]
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables}/{name}.parquet")


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto an input table's declared schema, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.selectExpr(
        *(
            column if column in existing_columns else f"NULL AS {column}"
            for column in schema.names
        )
    ).to(schema)


def stream_table(
    spark: SparkSession, tables: Tables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. A table supplied as a DataFrame must already be streaming."""
    if isinstance(tables, OverlaidTables) and name not in tables.keys():
        return stream_table(spark, tables.base, name, files_per_batch)
    if isinstance(tables, Mapping):
        return tables[name]
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{tables}/{{{name}.parquet}}")
