"""Reference readers that load ZIP archives, gzipped tarballs and the sample XLSX workbooks fully into memory."""

import gzip
import html
import io
import re
import tarfile
import zipfile
import zlib
from datetime import datetime, timedelta

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    EOFError,
    OSError,
)


def split_numbered_lines(text):
    *complete_lines, tail = text.split("\n")
    return list(
        enumerate(
            [line.removesuffix("\r") for line in complete_lines] + [tail] * bool(tail),
            1,
        )
    )


def read_zip_members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            entry.filename: archive.read(entry)
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def read_tar_members(content):
    try:
        archive = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content or b"")))
        return {
            entry.name: archive.extractfile(entry).read()
            for entry in archive
            if entry.isfile()
        }
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def read_sheet(content, sheet_name=None):
    """Return cells as ``{row_no: {column_index: text or datetime}}``, or ``{}`` if the workbook or sheet is missing."""
    parts = {
        path: data.decode() for path, data in (read_zip_members(content) or {}).items()
    }
    sheets = re.findall(
        r'<sheet name="(.*?)".*?r:id="(.*?)"', parts.get("xl/workbook.xml", "")
    )
    rel_ids = [rel_id for title, rel_id in sheets if sheet_name in (None, title)]
    if not rel_ids:
        return {}
    sheet_path = re.search(
        f'Id="{rel_ids[0]}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", parts["xl/sharedStrings.xml"], re.DOTALL
    )
    rows = {}
    for column, row_no, attributes, cell_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    ):
        text = re.sub("<f>.*</f>|<.*?>", "", cell_xml)
        text = (
            shared_strings[int(text)]
            if 't="s"' in attributes
            else "" if 't="e"' in attributes else text
        )
        value = " ".join(html.unescape(text).split())
        if ' s="1"' in attributes:
            value = datetime(1899, 12, 30) + timedelta(int(float(text)))
        column_index = (
            sum(
                26**power * (ord(letter) - 64)
                for power, letter in enumerate(reversed(column))
            )
            - 1
        )
        rows.setdefault(int(row_no), {})[column_index] = value
    return rows
