"""Tests for listing, reading and watching a drop folder. All files are synthetic; some are deliberately corrupt."""

import gzip
import hashlib
import io
import zipfile
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydock.catalog import Feed, Field
from tallydock.lake.runs import RunLog
from tallydock.loading.loader import load
from tallydock.loading.options import LoadOptions
from tallydock.plans.flat_loads import stop_after_staging
from tallydock.runtime import task_files
from tallydock.sources import archives, openers, zip_index
from tallydock.sources.bundles import BundleReader
from tallydock.sources.drop_folder import scan_drop_folder
from tallydock.sources.landing import Landing, Selection
from tallydock.streaming.runner import MicroBatch
from tallydock.streaming.watcher import watch_folder
from tests.helpers import (
    DAY,
    assert_same_rows,
    frame,
    make_payment_lines,
    make_payment_tables,
    collect_rows,
)
from tests.model.containers import split_numbered_lines
from tests.test_readers import make_bundle
from tests.test_text_files import write_files


def make_payment_file(*amounts):
    return "\n".join(make_payment_lines(DAY, amounts)).encode()


@given(st.text("aé\r\n", max_size=30), st.integers(1, 9))
def test_byte_ranges_split_file_on_line_boundaries(tmp_path_factory, text, split_size):
    path = tmp_path_factory.mktemp("ranges") / "file"
    file_size = path.write_bytes(f"\ufeff{text}".encode())
    chunks = [
        row
        for offset in range(0, file_size, split_size)
        for row in task_files.line_chunks(
            str(path), offset, offset + split_size, "utf-8"
        )
    ]
    assert "".join(chunk for *_, chunk in chunks) == text and all(
        chunk[-1] == "\n" for *_, chunk in chunks[:-1]
    )


def test_scan_handles_receipts_hidden_files_compression_and_selection(spark, tmp_path):
    text = "\ufeffa\r\n\r\n\ufeffb\r"
    contents = {
        f"pay/SG/{DAY}/data/20240310T023000123456_-7/deep/er.dat": text.encode(),
        f"pay/SG/{DAY}/data/20240310T023000_8/packed.dat.gz": gzip.compress(
            text.encode()
        ),
        f"pay/SG/{DAY}/data/_coming.dat": b"x",
        f"pay/SG/{DAY}/data/sub/.coming/a.dat": b"x",
        f"pay/SGX/{DAY}/data/elsewhere.dat": b"x",
    }
    write_files(tmp_path / "a b%20", contents)
    tables = scan_drop_folder(
        spark,
        f"{tmp_path}/a b%20",
        [Feed("pay", "t", "DEL", ())],
        Selection(site_id="SG"),
    )
    expected = [
        (-7, "deep/er.dat", datetime(2024, 3, 10, 2, 30, 0, 123456)),
        (8, "packed.dat.gz", datetime(2024, 3, 10, 2, 30)),
    ]
    assert_same_rows(
        tables["landed_files"].select("file_id", "file_name", "arrived_at"), expected
    )
    assert_same_rows(
        tables["landed_lines"],
        [
            (file_id, *line)
            for file_id in (-7, 8)
            for line in split_numbered_lines(text[1:])
        ],
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_zip_is_read_in_splits_and_returns_all_lines_or_none(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zip_index, "SHARE_BYTES", 10)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, text in [
            ("a", "one\ntwo"),
            ("b", "three\r\nfour\n"),
            ("dir/", ""),
            ("a", "five"),
            ("empty", ""),
        ]:
            archive.writestr(name, text)
    valid_zip = buffer.getvalue()
    zips = {
        "whole": valid_zip,
        "bad member": valid_zip.replace(b"four", b"fout"),
        "cut off": valid_zip[:-9],
        "empty": b"",
    }
    write_files(tmp_path / f"logs/SG/{DAY}/data", zips)
    _, *members = openers.zip_directory(f"{tmp_path}/logs/SG/{DAY}/data/whole", 10)
    assert [(split_id, location["number"]) for *_, split_id, location in members] == [
        (0, 1),
        (0, 3),
        (1, 2),
        (2, 4),
    ]
    with pytest.raises(task_files.StorageReadError):
        list(openers.share_chunks(f"{tmp_path}/gone", []))

    files_df = scan_drop_folder(spark, str(tmp_path), [])["landed_files"]
    by_path, by_content = (
        archives.UnpackedFiles(
            files_df.select("file_id", "file_name", source_col), openers.zip_chunks
        )
        for source_col in ("path", "content")
    )
    assert_same_rows(
        by_path.files().drop("file_id"), [(name, name == "whole") for name in zips]
    )
    assert_same_rows(by_path.lines(), lines := collect_rows(by_content.lines()))
    assert_same_rows(by_path.members(), collect_rows(by_content.members()))
    assert len(lines) == 5


def test_bundle_is_verified_and_unpacked_from_path(spark, tmp_path, lake):
    parent_feed = Feed("pack", "pack", "BUNDLE", (), counted_child="hits")
    child_feed = Feed(
        "hits", "hits", "DEL", (Field("page"),), file_name="hits.tsv", parent_id="pack"
    )
    content = make_bundle([("hits.tsv", b"a\nb\n")])
    for name, digest in (
        ("good", hashlib.md5(content).hexdigest()),
        ("other", "wrong"),
    ):
        manifest = f"Data-File: {name}\nMD5-Digest: {digest}\nFile-Size: {len(content)}\nRecord-Count: 2"
        write_files(
            tmp_path / f"in/pack/SG/{DAY}",
            {f"data/{name}": content, f"control/{name}": manifest.encode()},
        )
    files_df, lines_df = scan_drop_folder(
        spark, f"{tmp_path}/in", [parent_feed]
    ).values()
    runs_df = load(
        Landing.of([parent_feed], files_df.drop("content"), lines_df, [child_feed]),
        BundleReader(),
        lake,
    ).runs
    assert_same_rows(
        runs_df.where("feed_id = 'pack'").select("file_nm", "outcome"),
        [("good", "ok"), ("other", "digest")],
    )
    assert_same_rows(lake.table("hits").read().select("page"), [("a",), ("b",)])


def test_interrupted_watch_processes_files_exactly_once_in_arrival_order(
    spark, tmp_path, lake, monkeypatch
):
    tables = make_payment_tables(spark, {}, load_type="FLL")
    original_publish = MicroBatch.publish

    def run_watcher(**kwargs):
        result_df = watch_folder(spark, tables, lake, f"{tmp_path}/in", **kwargs)
        return collect_rows(
            result_df,
            "file_id",
            "watch_no",
            "line_count",
            "replaced",
            "status",
            "published_rows",
        )

    def write_input_files(files):
        write_files(
            tmp_path / f"in/pay/SG/{DAY}/data",
            {f"20240310T0{name}": content for name, content in files.items()},
        )

    (tmp_path / "in").mkdir()
    assert run_watcher() == []
    write_input_files(
        {
            "20000_2/pay.dat": make_payment_file("2\xa0", 2),
            "30000_3/pay.dat": b"",
            "40000_4/misnamed.dat": make_payment_file(4),
        }
    )
    with pytest.raises(Exception, match="stopped after staging"):
        run_watcher(options=LoadOptions(on_stage=stop_after_staging))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(
            MicroBatch, "publish", lambda batch: original_publish(batch) or 1 / 0
        )
        run_watcher()
    write_input_files({"10000_1/pay.dat": make_payment_file(1)})
    expected = [
        (1, 4, 3, 0, "ok", 0),
        (2, 4, 4, 1, "ok", 2),
        (3, 4, 0, 0, "control", 0),
    ]
    assert_same_rows(run_watcher(), expected)
    assert_same_rows(run_watcher(), expected)
    assert lake.table("load.staging").read().count() == RunLog(lake).runs().count() == 3


def test_empty_delivery_loads_when_control_file_arrives_in_later_watch(
    spark, tmp_path, lake
):
    tables = make_payment_tables(spark, {}, ctrl_info="C")
    columns = (
        "field_id",
        "fld_num",
        "feed_id",
        "fld_len",
        "data_type",
        "rcrd_typ",
        "fld_nm",
    )
    field_specs = enumerate(
        [("FI", "payer"), ("C", "Base File"), ("C", "Record count")]
    )
    fields = [
        dict(zip(columns, (idx, idx, "pay", 9, "A", *spec)))
        for idx, spec in field_specs
    ]
    tables["feed_fields"] = frame(spark, "feed_fields", fields)
    for name, content, status in (
        ("data/pay.dat", b"", "control"),
        ("control/all.ctl", b"pay.dat|0", "ok"),
    ):
        write_files(tmp_path / f"in/pay/SG/{DAY}", {name: content})
        assert collect_rows(
            watch_folder(spark, tables, lake, f"{tmp_path}/in"), "watch_no", "status"
        ) == [(1, status)]
