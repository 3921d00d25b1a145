"""Expected output rows for the flat file and attachment jobs."""

import hashlib
import re
from collections import defaultdict
from datetime import date, timedelta

from tallydock.sources.document_formats import document_passages
from tests.model import values
from tests.model.containers import read_zip_members
from tests.model.landing import (
    Load,
    cut,
    expected_size,
    is_number,
    read_rows,
    record,
    get_record_size,
    parse_cell,
)


def _get_load_status_rows(area, feed_filter):
    return [
        (load.file.file_id, *load.file.place, *load.verdict())
        for load in area.flat
        if feed_filter(load.feed)
    ]


def _get_typed_rows(loads):
    return [
        (r.file.file_id, r.line_no, r.file.site_id, r.file.biz_dt, *r.values)
        for load in loads
        for r in load.valid
    ]


def _get_records(area):
    return [(load.feed, entry) for load in area.flat for entry in load.records]


def _cells(area, field_filter):
    for feed, entry in _get_records(area):
        for field, cell in zip(feed.fields["data"], entry.cells):
            if field_filter(field):
                yield feed, entry, field, values.cleaned(
                    cell, field.default_val
                ), parse_cell(feed, field, cell)


def ingest_fixed_width_feeds(area):
    return _get_load_status_rows(
        area, lambda feed: feed.layout == "FXD" and feed.ctrl_info != "C"
    )


def ingest_delimited_feeds(area):
    return _get_load_status_rows(
        area,
        lambda feed: feed.layout == "DEL"
        and feed.ctrl_info == "HT"
        and not feed.segmented,
    )


def ingest_control_file_feeds(area):
    return _get_load_status_rows(area, lambda feed: feed.ctrl_info == "C")


def ingest_segmented_feeds(area):
    deliveries = defaultdict(list)
    for file in sorted(
        (load.file for load in area.flat if load.feed.segmented),
        key=lambda f: (f.file_name, f.file_id),
    ):
        deliveries[(*file.place, re.sub(r"_\d\d$", "", file.file_name))].append(file)
    return [
        (*key, len(files), *Load(area, files).verdict())
        for key, files in deliveries.items()
    ]


def ingest_skip_malformed(area):
    for load in area.flat:
        if (feed := load.feed).ctrl_info != "HT" or feed.segmented:
            continue
        if failed_check := next(
            (
                check
                for check in load.failures()
                if check in ("control", "site", "date")
            ),
            None,
        ):
            yield load.file.file_id, feed.feed_id, failed_check, None, None, None
            continue
        lines = [values.normalize_spaces(line) for _, _, line in load.body]
        records = [
            record(feed, cut(feed, line))
            for line in lines
            if get_record_size(feed, line) == expected_size(feed)
        ]
        rejected_count = sum(bool(entry.errors) for entry in records)
        status = "all_rejected" if lines and not records else "ok"
        yield load.file.file_id, feed.feed_id, status, len(lines) - len(records), len(
            records
        ) - rejected_count, rejected_count


def ingest_with_waivers(area):
    for load in area.flat:
        if load.feed.ctrl_info == "HT" and load.feed.waived_checks:
            failures = [*load.failures(), "ok"]
            status = next(
                check for check in failures if check not in load.feed.waived_checks
            )
            published_count = len(load.valid) if status == "ok" else 0
            yield load.file.file_id, load.feed.feed_id, status, failures[
                : failures.index(status)
            ], published_count


def load_replace_partitions(area):
    latest_by_partition = {
        load.file.place: load for load in area.flat_of("dep_balance") if load.reconciled
    }
    return _get_typed_rows(
        load for load in latest_by_partition.values() if load.status == "ok"
    )


def load_history_runs(area):
    return _get_typed_rows(
        load for load in area.flat_of("gl_archive") if load.status == "ok"
    )


def restart_stopped_ingest(area):
    return _get_typed_rows(
        load for load in area.flat_of("wire_payment") if load.status == "ok"
    )


def dump_malformed_history_files(area):
    malformed_loads = [
        load
        for load in area.flat
        if load.feed.freq_cd == "H" and load.status == "shape"
    ]
    return [
        (file.file_id, line_no, *file.place, line)
        for load in malformed_loads
        for file, line_no, line in load.body
    ]


def stream_feed_loads(area):
    deliveries = defaultdict(list)
    for load in area.flat:
        if load.feed.ctrl_info == "HT" and load.feed.load_type in ("FLL", "APD"):
            deliveries[load.file.place].append(load)
    for partition_key, loads in deliveries.items():
        outcomes = [
            (x.file.file_id, x.status, len(x.valid) * (x.status == "ok"))
            for x in loads
            if x.reconciled
        ]
        yield *partition_key, len(loads), *(
            outcomes[-1] if outcomes else (None, None, 0)
        )


def landing_to_masked_export(area):
    latest_by_partition = {
        x.file.place: x
        for x in area.flat_of("card_txn")
        if x.status == "ok" and x.file.site_id != "ID"
    }
    for (
        *metadata,
        txn_no,
        _card,
        merchant,
        amount,
        _fee,
        txn_ts,
        posted_dt,
        channel,
    ) in _get_typed_rows(latest_by_partition.values()):
        yield *metadata, txn_no, None, merchant, amount, txn_ts, posted_dt, channel


def extract_control_records(area):
    for load in area.flat:
        if load.feed.ctrl_info != "HT":
            continue
        file, (header_trailer,), declared = load.file, load.frames, load.declared
        if declared is None:
            state = (
                "missing"
                if not header_trailer
                else "bad_header" if header_trailer[0] is None else "bad_trailer"
            )
            yield file.file_id, file.feed_id, state, *[None] * 7
            continue
        biz_dt = declared["date"]
        site = declared["site"] or file.site_id
        matches = (
            site.lower() == file.site_id.lower(),
            biz_dt == file.biz_dt,
            str(biz_dt)[:7] == str(file.biz_dt)[:7],
        )
        yield file.file_id, file.feed_id, "ok", biz_dt, site, declared[
            "rows"
        ], declared.get("total"), *matches


def check_record_shape(area):
    for load in area.flat:
        counts = len(load.records), sum(entry.line_count > 1 for entry in load.records)
        result = (
            (False, None, None, *load.first_bad)
            if load.first_bad
            else (True, *counts, None, None)
        )
        yield load.file.file_id, load.feed.feed_id, len(load.body), expected_size(
            load.feed
        ), *result


def _get_staged_rows(area, layout):
    return [
        (r.file.file_id, r.line_no, f.feed_id, r.line_count, r.cells)
        for f, r in _get_records(area)
        if f.layout == layout
    ]


def stage_fixed_records(area):
    return _get_staged_rows(area, "FXD")


def stage_delimited_records(area):
    return _get_staged_rows(area, "DEL")


def standardize_dates(area):
    for _, entry, field, text, value in _cells(area, lambda field: field.fld_format):
        state = (
            "invalid"
            if value is values.INVALID
            else "parsed" if value else "placeholder" if text else "blank"
        )
        parsed = value if state == "parsed" else None
        yield entry.file.file_id, entry.line_no, field.fld_nm, field.fld_format, text, state, parsed


def standardize_numbers(area):
    for _, entry, field, text, value in _cells(area, is_number):
        state = "invalid" if value is values.INVALID else "parsed" if text else "blank"
        yield entry.file.file_id, entry.line_no, field.fld_nm, text, state, (
            f"{value:f}" if state == "parsed" else None
        )


def standardize_customer_master(area):
    return _get_typed_rows(area.flat_of("cust_master"))


def reject_invalid_records(area):
    return [
        (r.file.file_id, r.line_no, *r.file.place, r.errors, r.cells)
        for _, r in _get_records(area)
        if r.errors
    ]


def profile_fields_approx(area):
    values_by_field = defaultdict(list)
    for feed, _, field, text, _ in _cells(
        area, lambda f: f.is_profiled and not f.fld_format and not is_number(f)
    ):
        values_by_field[feed.feed_id, field.fld_nm].append(text)
    return [
        (*key, len(v), v.count(""), max(map(len, v)), len(set(v) - {""}))
        for key, v in values_by_field.items()
    ]


def publish_wide_table_slices(area):
    def format_value(value):
        if value is None or isinstance(value, str):
            return value or ""
        return f"{value:%Y-%m-%d}" if hasattr(value, "year") else f"{value:f}"

    for file_id, line_no, site_id, biz_dt, *typed_values in _get_typed_rows(
        area.flat_of("risk_vector")
    ):
        for slice_name, slice_values in (
            ("risk_vector_S1", typed_values[1:1900]),
            ("risk_vector_S2", typed_values[1900:]),
        ):
            yield file_id, line_no, slice_name, site_id, biz_dt, typed_values[
                0
            ], typed_values[2], [format_value(value) for value in slice_values]


def documents(area):
    """Map (partition key, name) to (folder, content), preferring standalone documents over archive members."""
    archived = {}
    for file in area.of("claim_document", "archive"):
        archived |= {
            (file.place, name): ("archive", data)
            for name, data in (read_zip_members(file.content) or {}).items()
        }
    return archived | {
        (f.place, f.file_name): ("documents", f.content or b"")
        for f in area.of("claim_document", "documents")
    }


def _get_attachment_fields(load):
    return [
        (idx, field)
        for idx, field in enumerate(load.feed.fields["data"])
        if field.data_type == "F"
    ]


def _iter_document_references(area):
    for load in sorted(
        area.flat_of("claim_document"), key=lambda load: load.file.file_id
    ):
        for entry in load.valid:
            yield from (
                (entry, field, entry.values[idx])
                for idx, field in _get_attachment_fields(load)
                if entry.values[idx]
            )


def ingest_attachments(area):
    landed_documents = documents(area)
    for entry, field, name in _iter_document_references(area):
        folder, content = landed_documents.get(
            (entry.file.place, name), ("missing", None)
        )
        size_and_md5 = (
            (None, None)
            if content is None
            else (len(content), hashlib.md5(content).hexdigest())
        )
        yield entry.file.file_id, entry.line_no, field.fld_nm, name, folder, *size_and_md5


def reconcile_attachments(area):
    landed_documents = documents(area)
    for load in area.flat_of("claim_document"):
        for idx, field in [] if load.first_bad else _get_attachment_fields(load):
            names, record_count = [
                entry.values[idx] for entry in load.valid if entry.values[idx]
            ], len(load.valid)
            matched_count = sum(
                (load.file.place, name) in landed_documents for name in names
            )
            rule = field.optionality
            if rule in ("M", "O"):
                passed = rule == "O" or len(names) == record_count and matched_count > 0
            else:
                passed = record_count - matched_count <= (
                    int(rule) if rule.isdigit() else float(rule) * record_count
                )
            yield load.file.file_id, field.fld_nm, rule, record_count, len(
                names
            ), matched_count, passed


def resolve_document_routes(area):
    """Map each (site, business date, base name) to the first matching (name, file type, route)."""

    def normalize_key(*parts):
        return [part and part.replace(" ", "").lower() for part in parts]

    resolved_routes = {}
    for entry, _, name in _iter_document_references(area):
        file = entry.file
        base_name = name.rpartition("/")[2]
        file_type = base_name.rpartition(".")[2].upper() if "." in base_name else ""
        if file_type in "PDF DOCX XLSX DOC XLS MSG EML XML JSON".split():
            for route in file.feed.routes:
                if normalize_key(
                    route["site_id"], route["file_type"], route["doc_type"]
                ) == normalize_key(file.site_id, file_type, entry.values[2]):
                    resolved_routes.setdefault(
                        (file.site_id, file.biz_dt, base_name), (name, file_type, route)
                    )
    return resolved_routes


def route_documents(area):
    return [
        (*key, file_type, route["collection"], route["regex"])
        for key, (_, file_type, route) in resolve_document_routes(area).items()
    ]


def get_latest_stored_versions(area):
    versions = sorted(
        read_rows(area.data_dir, "stored_documents"),
        key=lambda row: (row.stored_at, row.document_id),
    )
    return {(row.site_id, row.biz_dt, row.base_name): row for row in versions}


def extract_stored_text(version, file_type):
    """Return a stored document's state and passages. Reuses the library's parsers, which are tested separately."""
    if version is None:
        return "missing", []
    if file_type in ("PDF", "DOC", "XLS", "MSG"):
        return (
            ("unsupported", [])
            if version.scan_text is None
            else ("indexed", [version.scan_text])
        )
    (state, _), *passages = document_passages(version.content, file_type, None)
    return state, [passage for _, passage in passages]


def make_line_replacer(area):
    """Build a function that applies a file's replacement rules to a line and returns (line, match count)."""
    rules = defaultdict(list)
    for rule in sorted(
        read_rows(area.data_dir, "char_replacements"),
        key=lambda rule: (rule.step_no, rule.rule_id),
    ):
        rules[rule.feed_id, rule.site_id].append(rule)

    def apply_replacements(file, line):
        match_count = 0
        for rule in rules[file.feed_id, file.site_id]:
            line, rule_match_count = re.subn(
                rule.pattern, (rule.replacement or "").replace("\\", r"\\"), line
            )
            match_count += rule_match_count
        return line, match_count

    return apply_replacements


def apply_char_replacements(area):
    apply_replacements = make_line_replacer(area)
    files = [file for file in area.files if file.folder == "data"]
    rows = [
        (f.file_id, line_no, f.feed_id, f.site_id, *apply_replacements(f, line))
        for f in files
        for line_no, line in f.lines
    ]
    return [row for row in rows if row[-1]]


def get_published_loads(loads):
    """Return the loads whose rows remain in the lake after applying ``loads`` in order."""
    latest_by_key = {}
    for load in loads:
        if load.reconciled:
            latest_by_key[
                (
                    load.file.place
                    if load.feed.load_type in ("FLL", "APD")
                    else load.file.file_id
                )
            ] = load
    return [
        load for load in latest_by_key.values() if load.status == "ok" and load.valid
    ]


def run_daily_cycle(area):
    calendar_rows = [
        row
        for row in read_rows(area.data_dir, "business_calendar")
        if row.freq_cd == "D"
    ]
    initial_calendar = {
        (row.src_sys_cd, row.site_id): (row.curr_biz_dt, row.proc_flg == "Y")
        for row in calendar_rows
    }
    next_calendar = {}
    for feed in sorted(
        area.feeds.values(), key=lambda feed: feed.feed_state == "active"
    ):
        for site in (
            feed.sites or ()
            if feed.freq_cd == "D" and feed.feed_state != "draft" and feed.src_sys_cd
            else ()
        ):
            next_calendar[feed.src_sys_cd, site] = (
                date(2024, 4, 1),
                feed.feed_state == "active",
            )
    for row in calendar_rows:
        next_date = row.curr_biz_dt and row.curr_biz_dt + timedelta(1)
        next_calendar[row.src_sys_cd, row.site_id] = next_date, next_date not in (
            row.holidays or ()
        )

    loads_by_feed_site = defaultdict(list)
    for load in area.flat:
        if (load.feed.feed_state, load.feed.freq_cd) == (
            "active",
            "D",
        ) and load.feed.ctrl_info in ("HT", "C"):
            if not load.feed.segmented:
                loads_by_feed_site[load.file.place[:2]].append(load)
    for (feed_id, site), loads in loads_by_feed_site.items():
        attempted = []
        for cycle, calendar in enumerate((initial_calendar, next_calendar), 1):
            due_date, is_processing_day = calendar.get(
                (area.feeds[feed_id].src_sys_cd, site), (None, False)
            )
            attempted += [
                load
                for load in loads
                if load not in attempted
                and is_processing_day
                and due_date
                and load.file.biz_dt <= due_date
            ]
            loaded_dates = [
                load.file.biz_dt for load in attempted if load.status == "ok"
            ]
            counts = (
                len(loaded_dates),
                len(attempted) - len(loaded_dates),
                len(loads) - len(attempted),
            )
            published_count = sum(
                len(load.valid) for load in get_published_loads(attempted)
            )
            yield cycle, feed_id, site, due_date, *counts, max(
                loaded_dates, default=None
            ), published_count
