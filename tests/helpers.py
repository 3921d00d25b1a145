"""Builders for small inputs, and ways to compare results. All names and figures are made up for the tests."""

import io
import threading
import tomllib
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.cli import find_jobs
from tallydock.sources.landing import Landing
from tallydock.sources.tables import SCHEMAS

DAY = date(2024, 3, 10)
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    def to_multiset(rows):
        return Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        )

    actual_counts = to_multiset(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def run_job(name, *args, **kwargs):
    """Run a job and return its result, checking column names and types if it has a declared output schema."""
    result = find_jobs()[name](*args, **kwargs)
    if name in RESULT_COLUMNS:
        assert (
            result.schema.simpleString()
            == StructType.fromDDL(RESULT_COLUMNS[name]).simpleString()
        )
    return result


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval backs off exponentially so that every job eventually completes.
    """
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        interval = 0.3
        while not stop_event.wait(interval):
            tracker.removeOutputsOnExecutor("driver")
            interval *= 1.1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


@dataclass
class LandedFile:
    """A file in the landing zone. Arrival order follows ``file_id``; ``body`` is a list of lines or raw bytes."""

    file_id: int
    feed_id: str
    body: list | bytes | None
    site_id: str = "SG"
    folder: str = "data"
    name: str | None = None
    gap: int = 1

    def row(self):
        content = self.body if isinstance(self.body, bytes) else None
        arrived_at = datetime(2024, 3, 10, 2) + timedelta(seconds=self.file_id)
        name = self.name or f"{self.feed_id}{self.file_id}.dat"
        return (
            self.file_id,
            self.feed_id,
            self.site_id,
            DAY,
            self.folder,
            name,
            0,
            arrived_at,
            content,
        )

    def lines(self):
        lines = self.body if isinstance(self.body, list) else []
        return [
            (self.file_id, 1 + index * self.gap, line)
            for index, line in enumerate(lines)
        ]


def make_landing(spark, feeds, files, children=()):
    lines_df = frame(
        spark,
        "landed_lines",
        [line for file in reversed(files) for line in reversed(file.lines())],
    )
    return Landing.of(
        feeds,
        frame(spark, "landed_files", [file.row() for file in files]),
        lines_df,
        children,
    )


def make_payment_lines(business_date, amounts):
    return [
        f"H|{business_date}",
        *(f"Ann|{amount}" for amount in amounts),
        f"T|{len(amounts)}",
    ]


def make_payment_tables(spark, files, **overrides):
    """Build the input tables for the delimited ``pay`` feed. ``files`` maps file ID to (site, date, amounts)."""
    feed = {
        "feed_id": "pay",
        "src_sys_cd": "S",
        "feed_state": "active",
        "freq_cd": "D",
        "layout": "DEL",
    }
    feed |= {
        "ctrl_info": "HT",
        "load_type": "HST",
        "tbl_nm": "pay",
        "file_pattern": r"pay.*\.dat",
        **overrides,
    }
    field_specs = [
        ("FI", "Payer Name", "A", "Who's paying", False),
        ("FI", "amount", "N", None, True),
        *(("HR", name, "A", None, False) for name in ("Record Type", "Business date")),
        *(("FR", name, "A", None, False) for name in ("Record Type", "Record count")),
    ]
    columns = (
        "field_id",
        "fld_num",
        "feed_id",
        "fld_len",
        "rcrd_typ",
        "fld_nm",
        "data_type",
        "fld_desc",
        "is_total",
    )
    dated_files = [
        (LandedFile(file_id, "pay", make_payment_lines(day, amounts), site), day)
        for file_id, (site, day, amounts) in files.items()
    ]
    rows_by_table = {
        "feeds": [feed],
        "feed_fields": [
            dict(zip(columns, (i, i, "pay", 10, *spec)))
            for i, spec in enumerate(field_specs)
        ],
        "landed_files": [
            (*file.row()[:3], day, *file.row()[4:]) for file, day in dated_files
        ],
        "landed_lines": [line for file, _ in dated_files for line in file.lines()],
        "field_policies": [(1, "S", "PAY", "payer name", "sensitive")],
    }
    return {name: frame(spark, name, rows) for name, rows in rows_by_table.items()}
