"""In-memory reference model of the landing area, with a sequential flat file parser."""

from collections import defaultdict
from decimal import ROUND_DOWN, Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import values
from tests.model.values import EXACT_DECIMAL_CONTEXT, INVALID


def read_rows(data_dir, table_name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


class LandingArea:
    """Holds feeds (with ``fields`` grouped by role) and landed files (with their ``feed`` and sorted ``lines``)."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.feeds = {feed.feed_id: feed for feed in read_rows(data_dir, "feeds")}
        for feed in self.feeds.values():
            feed.fields = defaultdict(list)
        for field in sorted(
            read_rows(data_dir, "feed_fields"), key=lambda field: field.fld_num
        ):
            role = field.rcrd_typ if field.rcrd_typ in ("HR", "FR", "C") else "data"
            self.feeds[field.feed_id].fields[role].append(field)
        lines_by_file = defaultdict(list)
        for row in read_rows(data_dir, "landed_lines"):
            lines_by_file[row.file_id].append((row.line_no, row.line))
        self.files = sorted(
            read_rows(data_dir, "landed_files"),
            key=lambda file: (file.arrived_at, file.file_id),
        )
        for file in self.files:
            file.feed, file.lines = self.feeds[file.feed_id], sorted(
                lines_by_file[file.file_id]
            )
            file.place = (file.feed_id, file.site_id, file.biz_dt)

    def of(self, feed_id, *folders):
        return [
            file
            for file in self.files
            if file.feed_id == feed_id and file.folder in (folders or ["data"])
        ]

    @cached_property
    def flat(self):
        """One load per flat file, in arrival order."""
        return [
            Load(self, [f])
            for f in self.files
            if f.folder == "data" and f.feed.layout in ("FXD", "DEL")
        ]

    def flat_of(self, feed_id):
        return [load for load in self.flat if load.feed.feed_id == feed_id]


def cut(feed, text, role="data"):
    if not feed.layout.startswith("FXD"):
        return values.split(text, feed.col_delim, feed.txt_delim)
    cells = []
    for field in feed.fields[role]:
        cells.append(text[: field.fld_len])
        text = text[field.fld_len :]
    return cells


def get_record_size(feed, text):
    return len(text) if feed.layout.startswith("FXD") else len(cut(feed, text))


def expected_size(feed):
    fields = feed.fields["data"]
    return (
        sum(field.fld_len for field in fields)
        if feed.layout.startswith("FXD")
        else len(fields)
    )


def is_number(field):
    return field.data_type in "NSP" and not field.fld_format


def parse_cell(feed, field, cell):
    text = values.cleaned(cell, field.default_val)
    if field.fld_format:
        return values.timestamp(text, field.fld_format)
    return (
        values.number(text, field.fld_len, field.fld_scale or 0, feed.implied_dec)
        if is_number(field)
        else text
    )


def record(feed, cells, **metadata):
    fields = feed.fields["data"]
    typed_values = [parse_cell(feed, field, cell) for field, cell in zip(fields, cells)]
    errors = [
        field.fld_nm for field, value in zip(fields, typed_values) if value is INVALID
    ]
    return SimpleNamespace(
        cells=cells,
        values=[None if v is INVALID else v for v in typed_values],
        errors=errors,
        **metadata,
    )


def join_lines(feed, body):
    """Greedily merge ``(file, line_no, text)`` lines into ``[file, line_no, line_count, text]`` records."""
    merged = []
    for file, line_no, text in body:
        if merged and get_record_size(feed, merged[-1][3]) < expected_size(feed):
            merged[-1][2:] = merged[-1][2] + 1, f"{merged[-1][3]} {text}"
        else:
            merged.append([file, line_no, 1, text])
    return merged


def parse_control_record(feed, role, line):
    """Return the values declared in a control record, or None if it cannot be parsed."""
    cells = [
        values.trim(cell) for cell in cut(feed, values.normalize_spaces(line), role)
    ]
    declared = {}
    for field, text in zip(feed.fields[role], cells + [""] * len(feed.fields[role])):
        if field.fld_nm == "Record Type":
            both_numeric = text.isdigit() and field.default_val.isdigit()
            if not (
                int(text) == int(field.default_val)
                if both_numeric
                else text.lower() == field.default_val.lower()
            ):
                return None
        elif field.fld_nm == "Business date":
            parsed_ts = values.timestamp(text, field.fld_format or "yyyy-MM-dd")
            declared["date"] = (
                INVALID if parsed_ts in (None, INVALID) else parsed_ts.date()
            )
        elif field.fld_nm == "Country Code":
            declared["site"] = text
        elif field.fld_nm == "Record count":
            declared["rows"] = (
                int(text or 0) if set(text) <= set("0123456789") else INVALID
            )
        elif field.fld_nm == "Hashsum":
            declared["total"] = values.number(
                text or "0", field.fld_len, field.fld_scale, feed.implied_dec
            )
            declared["decimals"] = (
                field.fld_scale if feed.implied_dec else len(text.partition(".")[2])
            )
    return None if INVALID in declared.values() else declared


def exceeds_error_threshold(feed, error_count, row_count):
    threshold = feed.err_threshold or 0
    return error_count > (threshold * row_count if threshold < 1 else threshold)


class Load:
    """A load of one flat file or one delivery's ordered segments. ``preprocess`` transforms each body line."""

    def __init__(
        self, area, files, preprocess=lambda file, line: values.normalize_spaces(line)
    ):
        self.file = files[-1]
        self.feed = files[-1].feed
        self.body = []
        self.frames = []
        for file in files:
            lines = (
                file.lines[:-1]
                if file.lines and file.lines[-1][1].startswith("\x1a")
                else file.lines
            )
            if self.feed.ctrl_info == "HT":
                control_lines = (
                    (("HR", lines[0]), ("FR", lines[-1])) if len(lines) > 1 else ()
                )
                self.frames.append(
                    [
                        parse_control_record(self.feed, role, line)
                        for role, (_, line) in control_lines
                    ]
                )
                lines = lines[1:-1]
            self.body += [(file, line_no, line) for line_no, line in lines]
        self.declared = (
            self._from_control_file(area)
            if self.feed.ctrl_info == "C"
            else self._from_frames()
        )

        merged = join_lines(
            self.feed,
            [(f, line_no, preprocess(f, line)) for f, line_no, line in self.body],
        )
        sizes = [
            (line_no, get_record_size(self.feed, text))
            for _, line_no, _, text in merged
        ]
        self.first_bad = next(
            (entry for entry in sizes if entry[1] != expected_size(self.feed)), None
        )
        self.records = [
            record(
                self.feed,
                cut(self.feed, text),
                file=file,
                line_no=line_no,
                line_count=line_count,
            )
            for file, line_no, line_count, text in ([] if self.first_bad else merged)
        ]
        self.valid = [entry for entry in self.records if not entry.errors]

    def _from_frames(self):
        if not all(
            header_trailer and None not in header_trailer
            for header_trailer in self.frames
        ):
            return None
        declared = dict(self.frames[-1][0]) if self.frames else {}
        for name, aggregate in (("rows", sum), ("total", sum), ("decimals", max)):
            if trailer_values := [
                trailer[name] for _, trailer in self.frames if name in trailer
            ]:
                declared[name] = aggregate(trailer_values)
        return declared

    def _from_control_file(self, area):
        base_file_idx = [field.fld_nm for field in self.feed.fields["C"]].index(
            "Base File"
        )
        for control_file in sorted(
            area.of(self.feed.feed_id, "control"), key=lambda file: file.file_id
        ):
            for _, line in (
                control_file.lines if control_file.place == self.file.place else ()
            ):
                base_file_name = values.trim(
                    cut(self.feed, values.normalize_spaces(line), "C")[base_file_idx]
                )
                if base_file_name.lower() == values.trim(self.file.file_name).lower():
                    return parse_control_record(self.feed, "C", line)
        return None

    @property
    def total(self):
        for idx, field in enumerate(self.feed.fields["data"]):
            if field.is_total:
                return sum((entry.values[idx] or 0 for entry in self.valid), Decimal(0))
        return None

    def failures(self):
        """Yield the name of each failed check, in evaluation order."""
        declared = self.declared
        rejected_count = len(self.records) - len(self.valid)
        if declared is None:
            yield "control"
            return
        if (
            declared.get("site") or self.file.site_id
        ).lower() != self.file.site_id.lower():
            yield "site"
        if self.first_bad:
            yield "shape"
        if declared.get("date", self.file.biz_dt) != self.file.biz_dt:
            yield "date"
        expected_count = declared.get("rows", len(self.records))
        if exceeds_error_threshold(self.feed, rejected_count, expected_count):
            yield "threshold"
        if expected_count - len(self.records) not in (0, 2):
            yield "count"
        if "total" in declared and not rejected_count:
            if self.feed.ctrl_info == "C":
                rounded_total = self.total.quantize(Decimal("0.01"), ROUND_DOWN)
            else:
                rounded_total = EXACT_DECIMAL_CONTEXT.quantize(
                    self.total, Decimal(1).scaleb(-declared["decimals"])
                )
            if rounded_total != declared["total"]:
                yield "total"

    @property
    def status(self):
        return next(self.failures(), "ok")

    @property
    def reconciled(self):
        return self.status in ("ok", "threshold", "count", "total")

    def verdict(self):
        if not self.reconciled:
            return (self.status, *[None] * 5)
        expected_count = self.declared.get("rows", len(self.records))
        rejected_count = len(self.records) - len(self.valid)
        return (
            self.status,
            expected_count,
            len(self.valid),
            rejected_count,
            self.declared.get("total"),
            self.total,
        )
