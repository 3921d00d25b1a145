"""Tests for reading folders on disk and running a CLI job against a drop folder."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallydock import cli
from tallydock.catalog import Feed, Field
from tallydock.lake.store import Lake
from tallydock.sources.charset_files import CharsetReader
from tallydock.sources.drop_folder import scan_drop_folder
from tallydock.sources.landing import Landing
from tallydock.sources.text_files import read_lines
from tests.helpers import DAY, make_arrow_table, assert_same_rows, collect_rows
from tests.model.containers import split_numbered_lines


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (86_400, 86_400))


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_lines_is_independent_of_input_splits(spark, tmp_path, tiny_splits):
    bom = b"\xef\xbb\xbf"
    contents = {
        "long": "".join(
            f"{'é' * (n % 70)}\r{n}\r\n" for n in range(0, 300, 13)
        ).encode()
        + b"end\r",
        "marked": bom + b"a\r\n\n" + bom + b"b\r",
        "marked_and_ended": bom + b"a\r\r\n",
        "blank": b"\n",
    }
    write_files(tmp_path, contents)
    lines = [
        (path.rsplit("/", 1)[1], position, line)
        for path, position, line in collect_rows(read_lines(spark, str(tmp_path)))
    ]
    expected = [
        (name, *line)
        for name, data in contents.items()
        for line in split_numbered_lines(data.decode("utf-8-sig"))
    ]
    assert_same_rows(lines, expected)


def test_scan_drop_folder_builds_landing_tables(spark, tmp_path):
    contents = {
        f"rates/SG/{DAY}/data/a b+c.dat": b"1|a\r\n2|b",
        f"rates/MY/{DAY}/data/empty %.dat": b"",
        f"rates/SG/{DAY}/documents/scans/x.pdf": b"\xff\n",
        f"sheets/SG/{DAY}/control/m.txt": b"m\n",
        "rates/SG/stray.txt": b"x\n",
    }
    write_files(tmp_path, contents)
    tables = scan_drop_folder(
        spark,
        str(tmp_path),
        [Feed("rates", "t", "DEL", ()), Feed("sheets", "t", "XLSX", ())],
    )
    files_df = tables["landed_files"]
    lines_df = tables["landed_lines"]
    assert_same_rows(
        files_df.select(
            "feed_id", "site_id", "folder", "file_name", "size_bytes", "content"
        ),
        [
            ("rates", "SG", "data", "a b+c.dat", 8, None),
            ("rates", "MY", "data", "empty %.dat", 0, b""),
            ("rates", "SG", "documents", "scans/x.pdf", 2, b"\xff\n"),
            ("sheets", "SG", "control", "m.txt", 2, None),
        ],
    )
    assert set(collect_rows(files_df, "biz_dt", "arrived_at")) == {
        (DAY, datetime(1970, 1, 2))
    }
    joined_df = lines_df.join(files_df, "file_id", "left").select(
        "file_name", "line_no", "line"
    )
    assert_same_rows(
        joined_df, [("a b+c.dat", 1, "1|a"), ("a b+c.dat", 2, "2|b"), ("m.txt", 1, "m")]
    )


def test_reads_legacy_charset_file_across_multiple_splits(spark, tmp_path, tiny_splits):
    feed = Feed(
        "slips", "t", "FXD2DEL", (Field("payer", length=4), Field("n", length=3))
    )
    write_files(
        tmp_path,
        {
            f"slips/CN/{DAY}/data/s.dat": "".join(
                f"云林{n:03}\r\n" for n in range(60)
            ).encode("gb2312")
        },
    )
    files_df, lines_df = scan_drop_folder(spark, str(tmp_path), [feed]).values()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_rows(files_df, "content") == [(None,)]
    records_df = CharsetReader().prepare(Landing.of([feed], files_df, lines_df)).records
    assert_same_rows(
        records_df.select("line_no", "cells"),
        [(n + 1, ["云林", f"{n:03}"]) for n in range(60)],
    )


def test_cli_loads_single_site_from_drop_folder(spark, tmp_path):
    feed = {
        "feed_id": "rates",
        "feed_state": "active",
        "layout": "DEL",
        "load_type": "FLL",
        "tbl_nm": "rates",
    }
    field = {
        "field_id": 1,
        "feed_id": "rates",
        "rcrd_typ": "FI",
        "fld_num": 1,
        "fld_nm": "n",
        "data_type": "N",
        "fld_len": 3,
    }
    pq.write_table(make_arrow_table("feeds", [feed]), tmp_path / "feeds.parquet")
    pq.write_table(
        make_arrow_table("feed_fields", [field]), tmp_path / "feed_fields.parquet"
    )
    write_files(
        tmp_path / "in",
        {f"rates/{site}/{DAY}/data/r.dat": b"1\n2\n" for site in ("SG", "MY")},
    )

    command = f"ingest_landing_area {tmp_path} --drop-folder {tmp_path}/in --lake {tmp_path}/lake --site MY --date {DAY}"
    result_df = cli.run(spark, cli.build_parser().parse_args(command.split()))
    assert collect_rows(result_df) == [("rates", "ingest_delimited_feeds", 1, 2)]
    assert_same_rows(
        Lake(spark, f"{tmp_path}/lake").table("rates").read().select("site_id", "n"),
        [("MY", 1), ("MY", 2)],
    )
