"""Test report and audit jobs on small synthetic tables against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import DAY, assert_same_rows, frame, run_job

PREVIOUS_DAY = DAY - timedelta(1)
JANUARY = datetime(2024, 1, 31, 7, 3, 9)
FEBRUARY = datetime(2024, 2, 1)

TABLES = {
    "feeds": (
        "feed_id src_sys_cd feed_state proc_type freq_cd sites layout file_nm tbl_nm",
        (
            "a",
            "S",
            "active",
            21,
            "D",
            ["SG", "MY", "SG", None, "TH", "ID"],
            "DEL",
            "z.dat",
            "Acct",
        ),
        ("b", None, "inactive", 21, "D", ["SG"], "FXD", None, "acct"),
        ("w", "S", "inactive", 33, "D", None, None, None, "wh"),
        ("draft", "S", "draft", 21, "D", ["SG"], "DEL", None, "acct"),
        ("web_access", "S", "inactive", 21, "HR", None, "REGX", None, "web"),
    ),
    "feed_fields": (
        "field_id feed_id rcrd_typ fld_num fld_nm data_type fld_len fld_format regex",
        (1, "a", "PK", 1, "Holder Name", "A", 9),
        (2, "a", "FI", 2, "pin", "N", 4),
        (3, "a", "FI", 3, "note", "O", 9),
        (4, "b", "FI", 1, "pin", "N", 4),
        (5, "draft", "FI", 1, "Net Amt", "n", 0),
        (6, "draft", "FK", 2, "_net__amt", "D", 8),
        (7, "draft", "HR", 1, "Hashsum", "N", 8, "Q/yyyy"),
        (8, "draft", "HR", 2, "Hashsum", "N", 8),
        (9, "draft", "C", 1, " ", "A", 1),
        (10, "web_access", "FI", 1, "http_status", "A", 3, None, r"^(\d+) "),
        (11, "web_access", "FI", 2, "bytes_sent", "A", 9, None, r" (\d+)$"),
    ),
    "field_policies": (
        "src_sys_cd tbl_nm fld_nm policy",
        ("S", "ACCT", "holder name", "sensitive"),
        ("S", "acct", "pin", "sensitive"),
        ("S", "acct", "PIN", "suppressed"),
        ("S", "acct", "note ", "denied"),
    ),
    "run_log": (
        "proc_instance_id feed_id site_id biz_dt status started_at error_txt",
        ("1", "a", "SG", DAY, "F", JANUARY, "count"),
        ("2", "a", "SG", DAY, "S", None),
        ("3", "a", "SG", DAY, "I", FEBRUARY),
        ("4", "a", "MY", DAY, "F", FEBRUARY),
        ("5", "a", "MY", PREVIOUS_DAY, "S", datetime(2024, 3, 1)),
        ("0", "b", None, DAY, "F", None),
        ("6", "w", "SG", DAY, "F", None),
        ("7", "ledger_postings", "SG", DAY, "S"),
        ("8", "ledger_postings", "SG", DAY, "F"),
        ("9", "ledger_postings", "SG", PREVIOUS_DAY, "S"),
    ),
    "stage_log": (
        "proc_instance_id stage_id status rows_input rows_inserted ended_at",
        ("1", 214, "S", 9, 8, FEBRUARY),
        ("2", 214, "F", 5, 4, JANUARY),
        ("3", 211, "S", 7, 7),
        ("3", 212, "I"),
        ("4", 211, "S"),
        ("4", 213, "F", 3, 2),
        ("6", 333, "F", 1, 0),
    ),
    "business_calendar": (
        "src_sys_cd site_id freq_cd curr_biz_dt proc_flg holidays",
        *(("S", site, "D", DAY, "Y") for site in ("SG", "MY", "TH")),
        ("S", "ID", "D", DAY, "Y", [DAY]),
    ),
    "ledger_postings": (
        "proc_instance_id site_id biz_dt amount fee_txt",
        ("7", "SG", DAY, Decimal("0.001"), " .005 "),
        ("7", "SG", DAY, Decimal("0.001"), "0.005"),
        ("8", "SG", DAY, None, "1e3"),
        ("9", "MY", PREVIOUS_DAY, None, " "),
    ),
    "landed_files": (
        "feed_id site_id biz_dt size_bytes",
        *(
            ("a", site, date(2024, 1, 3 * day), 10)
            for day in range(1, 9)
            for site in ("SG", "MY", "TH")
        ),
        ("a", "SG", date(2024, 1, 3), None),
    ),
    "landing_policies": (
        "purge_id feed_id site_id retn_val purge_flg",
        (1, "a", "MY", 1, "Y"),
        (2, "a", "MY", 6, "Y"),
        (3, "a", "MY", 0, "N"),
        (4, "a", "TH", -1, "Y"),
    ),
    "web_log_lines": (
        "folder site_id file_name line_no line arrived_at",
        ("2024-02-28-01", "SG", "x", 1, "200 10", FEBRUARY),
        ("2024-02-28-02", "SG", "x", 1, "503 5", FEBRUARY),
        ("2024-02-28-02", "SG", "late", 1, "# note", datetime(2024, 3, 1)),
        ("2024-02-28-24", "SG", "x", 1, "200 10", FEBRUARY),
    ),
}

# Job name -> (filter condition, columns to select, *expected rows).
EXPECTED = {
    "previous_run": (
        "proc_instance_id <= '3'",
        "proc_instance_id attempt prev_run_id prev_status prev_success_id prev_finalized_id",
        ("0", 1, None, None, None, None),
        ("2", 1, None, None, None, None),
        ("1", 2, "2", "S", "2", None),
        ("3", 3, "1", "F", "2", "1"),
    ),
    "plan_run_restart": (
        "true",
        "last_run_id action stages_to_run",
        ("3", "blocked", []),
        ("4", "resume", [212, 213, 214]),
        ("5", "rerun", [211, 212, 213, 214]),
        ("0", "resume", [211, 212, 213, 214]),
    ),
    "report_daily_status": (
        "true",
        "biz_dt total_runs succeeded in_progress failed",
        (DAY, 5, 1, 1, 3),
        (PREVIOUS_DAY, 1, 1, 0, 0),
    ),
    "report_failures": (
        "true",
        "position proc_instance_id file_nm start_time failure_reason",
        (1, "1", "z.dat", "31-jan-2024 07:03:09", "count"),
        (2, "4", "z.dat", "01-feb-2024 00:00:00", None),
        (3, "0", None, None, None),
    ),
    "report_load_completion": (
        "proc_instance_id BETWEEN '1' AND '3'",
        "proc_instance_id load_time rows_input rows_inserted",
        ("1", "-", 0, 0),
        ("2", "31-jan-2024 07:03:09", 5, 4),
        ("3", None, None, None),
    ),
    "report_file_reception": (
        "true",
        "proc_instance_id rows_input",
        ("3", None),
        ("4", 3),
    ),
    "report_current_stage": (
        "true",
        "proc_instance_id status stage_name",
        ("3", "I", "stage"),
        ("4", "F", "standardize"),
        ("6", "F", "transfer"),
    ),
    "report_missing_loads": (
        "true",
        "site_id state attempts last_good_dt",
        ("MY", "failed", 1, PREVIOUS_DAY),
        ("TH", "not_started", 0, None),
    ),
    "audit_field_catalog": (
        "true",
        "field_id violation",
        (5, "unknown_type"),
        (5, "bad_length"),
        (6, "bad_format"),
        (6, "name_collision"),
        (7, "bad_format"),
        (8, "duplicate_name"),
        (9, "empty_name"),
        (None, "no_total_field"),
        (None, "header_without_trailer"),
        (None, "missing_control_field"),
    ),
    "classify_fields": (
        "site_id = 'SG'",
        "field_id treatment",
        (1, "masked"),
        (3, "clear"),
        (4, "clear"),
    ),
    "audit_lake_against_log": (
        "true",
        "site_id proc_instance_id row_count finding visible",
        ("SG", "7", 2, "ok", False),
        ("SG", "8", 1, "leftover", True),
        ("SG", "9", 0, "no_rows", False),
        ("MY", "9", 1, "unlogged", True),
    ),
    "partition_control_totals": (
        "true",
        "proc_instance_id row_count other_run_rows amount_total fee_total bad_fees",
        ("7", 2, 1, Decimal("0.002"), Decimal("0.02"), 0),
        ("8", 1, 2, 0, 0, 1),
        ("9", 1, 0, 0, 0, 0),
    ),
    "plan_landing_purge": (
        "NOT kept",
        "site_id biz_dt generation files size_bytes",
        ("SG", date(2024, 1, 3), 8, 2, 10),
        ("MY", date(2024, 1, 3), 8, 1, 10),
        ("MY", date(2024, 1, 6), 7, 1, 10),
    ),
    "reload_web_log_hours": (
        "true",
        "hour_run load_no replaced_rows line_count unparsed server_errors bytes_total",
        ("01", 1, 0, 1, 0, 0, 10),
        ("02", 2, 1, 2, 1, 1, 5),
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: frame(spark, name, [dict(zip(columns.split(), row)) for row in rows])
        for name, (columns, *rows) in TABLES.items()
    }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, tables, job):
    condition, columns, *expected_rows = EXPECTED[job]
    assert_same_rows(
        run_job(job, spark, tables).where(condition).select(columns.split()),
        expected_rows,
    )
