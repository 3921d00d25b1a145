"""Expected output rows for the site charset, report, workbook, log and bundle jobs."""

import hashlib
import itertools
import re
from collections import Counter

from tests.model import flat_jobs, values
from tests.model.containers import (
    split_numbered_lines,
    read_sheet,
    read_tar_members,
    read_zip_members,
)
from tests.model.landing import (
    cut,
    expected_size,
    is_number,
    join_lines,
    exceeds_error_threshold,
    record,
)

_CHARSETS = {
    "CN": "gb2312",
    "HK": "big5",
    "JP": "shift_jis",
    "TH": "tis_620",
    "KR": "iso2022_kr",
}
_ENTRY_START = re.compile(
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}.\d{3} \[.*] (DEBUG|INFO|WARN|ERROR)",
    re.IGNORECASE,
)


def _decode_cell(cell, site_id):
    try:
        return values.trim(
            cell.encode("latin-1").decode(_CHARSETS.get(site_id, "utf-8"))
        )
    except UnicodeDecodeError:
        return None


def ingest_site_charset_feeds(area):
    for file in area.of("branch_slip"):
        feed, lines = file.feed, split_numbered_lines(
            (file.content or b"").decode("latin-1")
        )
        if lines and lines[-1][1].startswith("\x1a"):
            lines.pop()
        merged = join_lines(feed, [(file, *line) for line in lines])
        for _, line_no, _, text in (
            merged
            if all(len(entry[3]) == expected_size(feed) for entry in merged)
            else ()
        ):
            cells = [_decode_cell(cell, file.site_id) for cell in cut(feed, text)]
            is_valid = None not in cells and not record(feed, cells).errors
            yield file.file_id, line_no, file.site_id, cells[1], cells[3], "".join(
                f"{c or ''}\a" for c in cells
            ), is_valid


def ingest_header_csv(area):
    for file in area.of("payment_stats"):
        fields, columns = file.feed.fields["data"], None
        for line_idx, (line_no, line) in enumerate(file.lines):
            cells = values.split(
                (
                    line
                    if line_idx
                    else line.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
                ),
                ",",
                '"',
            )
            if columns is None:
                headers = [values.trim(cell.replace('"', "")).lower() for cell in cells]
                matches = [
                    [
                        idx
                        for idx, header in enumerate(headers)
                        if header in field.aliases
                    ]
                    for field in fields
                ]
                columns = [indices[0] for indices in matches] if all(matches) else None
            elif len(cells) > max(columns):
                selected_cells = [
                    cells[idx].replace(",", "") if is_number(f) else cells[idx]
                    for f, idx in zip(fields, columns)
                ]
                entry = record(file.feed, selected_cells)
                yield file.file_id, line_no, *entry.values, not entry.errors


def _find_column(row, field, year):
    def normalize_header(text):
        return re.sub(r"[\s$#@]", "", str(text)).lower()

    for alias in sorted(field.aliases):
        if matches := [
            idx
            for idx, text in row.items()
            if normalize_header(text)
            == normalize_header(alias.replace("{$year}", str(year)))
        ]:
            return max(matches)
    return None


def _parse_sheet_row(row, fields, columns):
    typed_values, is_valid = [], True
    for field, idx in zip(fields, columns):
        value = row.get(idx, "")
        if is_number(field):
            text = (
                ""
                if str(value).lower() in ("na", "nm", "n.a.")
                else str(value).replace(",", "")
            )
            value = values.number(text, field.fld_len, field.fld_scale or 0)
            is_valid &= value is not values.INVALID
        elif field.fld_format and isinstance(value, str):
            value = values.timestamp(value, field.fld_format)
        typed_values.append(None if value is values.INVALID else value)
    return *typed_values, is_valid


def _read_rows_below_header(file, fields, years):
    """Yield ``(row_no, year, values..., is_valid)`` for the rows below a workbook's header."""
    columns_by_year = {}
    for row_no, row in sorted(read_sheet(file.content, file.feed.sheet_nm).items()):
        if not columns_by_year:
            candidates = (
                (year, [_find_column(row, field, year) for field in fields])
                for year in years
            )
            columns_by_year = dict(
                itertools.takewhile(lambda entry: None not in entry[1], candidates)
            )
            if any(
                len(set(columns)) < len(columns) for columns in columns_by_year.values()
            ):
                return
        elif any(
            row.get(idx) for columns in columns_by_year.values() for idx in columns
        ):
            yield from (
                (row_no, year, *_parse_sheet_row(row, fields, columns))
                for year, columns in columns_by_year.items()
            )


def ingest_workbooks(area):
    for file in area.of("peer_ratings"):
        yield from (
            (file.file_id, row_no, *rest)
            for row_no, _, *rest in _read_rows_below_header(
                file, file.feed.fields["data"], [0]
            )
        )


def ingest_year_workbooks(area):
    for file in area.of("peer_financials"):
        fields = [
            field for field in file.feed.fields["data"] if field.fld_nm != "fiscal_year"
        ]
        yield from (
            (file.file_id, *row)
            for row in _read_rows_below_header(file, fields, range(2019, 9999))
        )


def ingest_headerless_workbooks(area):
    for file in area.of("rate_card"):
        columns = range(len(fields := file.feed.fields["data"]))
        for row_no, row in read_sheet(file.content).items():
            if any(row.get(idx) for idx in columns):
                yield file.file_id, row_no, *_parse_sheet_row(row, fields, columns)


def ingest_zipped_app_logs(area):
    data_partitions = {file.place for file in area.of("advice_app_log")}
    for file in area.of("advice_app_log", "data", "archive"):
        members = (
            read_zip_members(file.content)
            if file.folder == "data" or file.place not in data_partitions
            else None
        )
        for member, data in (members or {}).items():
            entries = []
            for line_no, line in split_numbered_lines(data.decode()):
                if _ENTRY_START.search(line):
                    entries.append([line_no, line])
                elif entries:
                    entries[-1][1] += f" {line}"
            for line_no, text in entries:
                matches = [
                    re.search(field.regex, text, re.IGNORECASE)
                    for field in file.feed.fields["data"]
                ]
                yield file.file_id, member, line_no, file.site_id, file.biz_dt, *[
                    m[0] if m else "" for m in matches
                ]


def count_archive_records(area):
    for file in area.of("advice_app_log", "data", "archive"):
        if (members := read_zip_members(file.content)) is None:
            yield file.file_id, file.folder, False, None, None, None, None
            continue
        entry_start_flags = [
            [
                bool(_ENTRY_START.search(line))
                for _, line in split_numbered_lines(data.decode())
            ]
            for data in members.values()
        ]
        dropped_count = sum([*flags, True].index(True) for flags in entry_start_flags)
        yield file.file_id, file.folder, True, len(entry_start_flags), sum(
            map(len, entry_start_flags)
        ), sum(map(sum, entry_start_flags)), dropped_count


def _get_child_feeds(area):
    return [
        area.feeds[feed_id] for feed_id in ("site_hits", "site_browsers", "site_goals")
    ]


def unpack_bundle_members(area):
    for file, child in itertools.product(
        area.of("site_bundle"), _get_child_feeds(area)
    ):
        for line_no, line in split_numbered_lines(
            (read_tar_members(file.content) or {}).get(child.file_nm, b"").decode()
        ):
            yield file.file_id, child.feed_id, line_no, file.site_id, file.biz_dt, line.split(
                child.col_delim
            )


def _validate_bundle(area, manifest, declared):
    matching_files = [
        f
        for f in area.of("site_bundle")
        if f.place == manifest.place and f.file_name == declared.get("Data-File")
    ]
    if not matching_files:
        return "absent", None
    content = max(matching_files, key=lambda file: file.file_id).content
    if content is None or (hashlib.md5(content).hexdigest(), str(len(content))) != (
        declared.get("MD5-Digest"),
        declared.get("File-Size"),
    ):
        return "digest", None
    if (members := read_tar_members(content)) is None:
        return "unreadable", None
    valid_counts = []
    for child in _get_child_feeds(area):
        lines = split_numbered_lines(members.get(child.file_nm, b"").decode())
        rows = [cut(child, values.normalize_spaces(line)) for _, line in lines]
        rejected_count = sum(bool(record(child, cells).errors) for cells in rows)
        has_malformed_rows = any(len(cells) != expected_size(child) for cells in rows)
        if (
            child.file_nm not in members
            or has_malformed_rows
            or exceeds_error_threshold(child, rejected_count, len(rows))
        ):
            return "child", None
        valid_counts.append(len(rows) - rejected_count)
    return (
        ("ok", valid_counts)
        if str(valid_counts[0]) == declared.get("Record-Count")
        else ("count", None)
    )


def ingest_manifest_bundles(area):
    for file in area.of("site_bundle", "control"):
        declared = {
            line.partition(":")[0]: values.trim(line.partition(":")[2])
            for _, line in file.lines
        }
        status, valid_counts = _validate_bundle(area, file, declared)
        yield file.file_id, file.site_id, file.biz_dt, declared.get(
            "Data-File"
        ), status, *(valid_counts or (0, 0, 0))


def ingest_landing_area(area):
    loaded_counts, job_names = Counter(), {}
    for load in area.flat:
        feed = load.feed
        feed_type = (
            "segmented"
            if feed.segmented
            else "fixed_width" if feed.layout == "FXD" else "delimited"
        )
        job_names[feed.feed_id] = (
            f"ingest_{'control_file' if feed.ctrl_info == 'C' else feed_type}_feeds"
        )
        loaded_counts[feed.feed_id] += len(load.valid) * (
            load.status == "ok" and not feed.segmented
        )
    for (
        feed_id,
        *_,
        status,
        _,
        valid_count,
        _,
        _,
        _,
    ) in flat_jobs.ingest_segmented_feeds(area):
        loaded_counts[feed_id] += valid_count if status == "ok" else 0
    for feed_id, job, count_loaded_rows in (
        ("branch_slip", ingest_site_charset_feeds, lambda row: row[-1]),
        ("payment_stats", ingest_header_csv, lambda row: row[-1]),
        ("peer_ratings", ingest_workbooks, lambda row: row[-1]),
        ("rate_card", ingest_headerless_workbooks, lambda row: row[-1]),
        ("peer_financials", ingest_year_workbooks, lambda row: row[-1]),
        ("advice_app_log", ingest_zipped_app_logs, lambda row: 1),
        ("site_bundle", ingest_manifest_bundles, lambda row: sum(row[-3:])),
    ):
        job_names[feed_id], loaded_counts[feed_id] = job.__name__, sum(
            map(count_loaded_rows, job(area))
        )
    file_counts = Counter(file.feed_id for file in area.files if file.folder == "data")
    return [
        (feed_id, job_names.get(feed_id), count, loaded_counts[feed_id])
        for feed_id, count in file_counts.items()
    ]
