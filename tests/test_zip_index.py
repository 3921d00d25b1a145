"""Test reading ZIP archives by path and byte range, using valid and deliberately corrupted synthetic data."""

import hashlib
import io
import random
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallydock.operators.attachments import deduplicate_documents
from tallydock.plans.landing_audit import audit_zip_members
from tallydock.runtime import task_files
from tallydock.runtime.scratch import materialize
from tallydock.sources import openers, zip_index
from tallydock.sources.documents import with_landed_content, list_landed_documents
from tallydock.sources.drop_folder import scan_drop_folder
from tallydock.sources.zip_index import ZipIndex
from tests.helpers import DAY, assert_same_rows, frame, collect_rows, make_zip
from tests.test_text_files import write_files

pytestmark = pytest.mark.filterwarnings(
    "ignore:Duplicate name", "ignore:Overlapped entries"
)

COMPRESSION_METHODS = (
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
)
MEMBERS = [
    ("a", b"first"),
    ("dir/", b""),
    ("dir/\u00e9", b"second " * 9),
    ("a", b"third"),
    ("empty", b""),
]


def packed(members, compression=zipfile.ZIP_STORED, zip64=False):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as archive:
        for name, content in members:
            with archive.open(name, "w", force_zip64=zip64) as member:
                member.write(content)
    return buffer.getvalue()


def expected_audit_rows(content):
    """Return the expected audit rows for one archive by reading it in full with ``zipfile``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except openers.CORRUPT_ARCHIVE_ERRORS:
        return [(None, None, "unreadable", None, None, None)]

    def compute_md5(entry):
        try:
            return hashlib.md5(archive.read(entry)).hexdigest()
        except openers.CORRUPT_ARCHIVE_ERRORS:
            return None

    entry_checksums = [
        (entry, compute_md5(entry))
        for entry in archive.infolist()
        if not entry.filename.endswith("/")
    ]
    intact_status = "ok" if all(md5 for _, md5 in entry_checksums) else "withheld"
    rows = [
        (
            number,
            entry.filename,
            intact_status if md5 else "damaged",
            entry.file_size,
            entry.compress_size,
            md5,
        )
        for number, (entry, md5) in enumerate(entry_checksums, 1)
    ]
    return rows or [(None, None, "empty", None, None, None)]


def expected_sample_audit_rows(duck):
    zips = duck.sql(
        """SELECT file_id, feed_id, site_id, biz_dt, folder, content FROM landed_files
        LEFT JOIN feeds USING (feed_id) WHERE folder = 'archive' OR folder = 'data' AND layout = 'REGX'"""
    )
    return [
        (*metadata, *row)
        for *metadata, content in zips.fetchall()
        for row in expected_audit_rows(content)
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.sampled_from(COMPRESSION_METHODS),
    st.booleans(),
    st.binary(max_size=3),
    st.integers(0, 999),
    st.integers(0, 255),
)
def test_range_reads_detect_same_corruption_as_zipfile(
    compression, zip64, prefix, offset, xor_mask
):
    content = bytearray(prefix + packed(MEMBERS, compression, zip64))
    content[offset % len(content)] ^= xor_mask
    (is_readable, *_), *members = openers.zip_checks(bytes(content))
    expected = expected_audit_rows(content)
    assert is_readable == (expected[0][2] != "unreadable")
    assert [row[1:] for row in members] == [
        (*row[:2], *row[3:]) for row in expected if row[0]
    ]


def test_member_read_skips_central_directory_and_other_members(tmp_path, monkeypatch):
    members = [
        (str(number), random.Random(number).randbytes(10_000)) for number in range(100)
    ]
    (path := tmp_path / "large.zip").write_bytes(packed(members))
    read_sizes = []
    read = task_files._RangeReader.readinto
    monkeypatch.setattr(task_files, "_BUFFER_BYTES", 512)
    monkeypatch.setattr(
        task_files._RangeReader,
        "readinto",
        lambda *args: read_sizes.append(read(*args)) or read_sizes[-1],
    )
    locations = [
        location for *_, location in openers.zip_directory(str(path), 1) if location
    ]
    assert sum(read_sizes) < 10_000
    read_sizes.clear()
    assert list(openers.share_entries(str(path), locations[40:41])) == members[40:41]
    assert sum(read_sizes) < 11_000


def test_single_zip_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zip_index, "SHARE_BYTES", 5 * openers.MEMBER_WEIGHT)
    (tmp_path / "one.zip").write_bytes(
        make_zip({str(number): "" for number in range(100)})
    )
    index = ZipIndex(
        frame(spark, "file_id bigint, path string", [(1, f"{tmp_path}/one.zip")])
    )
    assert_same_rows(
        index.members().groupBy("share").count(),
        [(split_id, 5) for split_id in range(20)],
    )
    partition_ids = collect_rows(
        index.checks().where("member IS NOT NULL").select(F.spark_partition_id())
    )
    assert len(partition_ids) == 100 and len(set(partition_ids)) > 8


def test_audit_reports_corrupt_members_from_path_or_content(
    spark, tmp_path, as_if_huge
):
    valid_zip = packed(MEMBERS)
    zips = [
        valid_zip,
        valid_zip.replace(b"third", b"thirt"),
        valid_zip[:-9],
        b"",
        packed([]),
    ]
    write_files(
        tmp_path / f"f/SG/{DAY}/archive",
        {f"20240310T020000_{n}/z.zip": content for n, content in enumerate(zips)},
    )
    files_df = scan_drop_folder(spark, str(tmp_path), [])["landed_files"]
    expected = [
        (n, "f", "SG", DAY, "archive", *row)
        for n, content in enumerate(zips)
        for row in expected_audit_rows(content)
    ]
    assert {row[7] for row in expected} == {
        "ok",
        "damaged",
        "withheld",
        "unreadable",
        "empty",
    }
    for dropped_column in ("content", "path"):
        tables = {
            "landed_files": files_df.drop(dropped_column),
            "feeds": frame(spark, "feeds", []),
        }
        assert_same_rows(audit_zip_members(spark, tables), expected)


def test_sample_audit_matches_zipfile(spark, sample, duck):
    assert_same_rows(audit_zip_members(spark, sample), expected_sample_audit_rows(duck))


def test_reads_archived_documents_by_path_without_content_column(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zip_index, "SHARE_BYTES", 1)
    contents = {
        "archive/20240310T020000_1/old.zip": packed([*MEMBERS, ("loose", b"archived")]),
        "archive/20240310T030000_2/new.zip": packed(
            [("a", b"newer"), ("b", b"spoilt")]
        ).replace(b"poilt", b"poilT"),
        "documents/20240310T010000_3/loose": b"beats the archive",
        "documents/20240310T010000_4/nothing": b"",
    }
    write_files(tmp_path / f"f/SG/{DAY}", contents)
    files_df = scan_drop_folder(spark, str(tmp_path), [])["landed_files"].drop(
        "content"
    )
    deduplicated_df = materialize(
        deduplicate_documents(list_landed_documents(files_df)).where(
            "NOT startswith(reference, 'dir')"
        )
    )
    assert_same_rows(
        with_landed_content(files_df, deduplicated_df).select(
            "source_id", "reference", "content"
        ),
        [
            (1, "a", b"third"),
            (1, "empty", b""),
            (3, "loose", b"beats the archive"),
            (4, "nothing", b""),
        ],
    )
