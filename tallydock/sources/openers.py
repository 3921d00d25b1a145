"""Openers for :func:`tallydock.sources.containers.unpack_files`: raw bytes, zips and tar bundles.

Archives are read in full before anything is yielded, so a truncated or corrupt archive produces no partial
content. Zip shares (batches of members) are read independently, so each yields its status row last instead.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import lzma
import struct
import tarfile
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Generator, Iterable, Iterator
from itertools import chain, pairwise
from typing import IO, Any

from tallydock.runtime import task_files

CHUNK_BYTES = 1024 * 1024

# Each file yields one status row with a null ``member`` that reports whether it is readable. Each member yields at
# least one chunk of complete lines. Line numbering continues across members with the same name, and ``lines_before``
# equals ``member_base`` in each member's first chunk.
CHUNK_SCHEMA = """readable boolean, member string, member_base bigint, lines_before bigint, is_last boolean,
    chunk string"""
ENTRY_SCHEMA = "reference string, entry binary"

# Each zip yields one status row (null ``place``) reporting whether its directory is readable, plus one row per member.
DIRECTORY_SCHEMA = """path string, readable boolean, share int, place struct<number int, member string,
    stored_name string, start bigint, end bigint, flags int, method int, packed bigint, size bigint, crc bigint>"""
CHECK_SCHEMA = "readable boolean, member_no int, member string, size_bytes bigint, packed_bytes bigint, md5 string"

# Fixed overhead added to each member's size, so a share is bounded in both bytes and member count.
MEMBER_WEIGHT = 4096

# Zip local file header: signature, flags, file name length and extra field length.
_HEADER, _HEADER_BYTES = "<4s2xH18x2H", 30
_ZIP_SIGNATURE = b"PK\x03\x04"
_UTF8_NAME, _ENCRYPTED_OR_PATCH = 0x800, 0x61
_SIZE_LIMIT_BYTES = 1 << 62

CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

Chunk = tuple[bool, str | None, int | None, int | None, bool | None, str | None]
MemberLocation = dict[str, Any]


def byte_chunks(content: bytes | None) -> Iterator[Chunk]:
    """Yield chunks of text in an unknown encoding, decoded as Latin-1 so each byte maps to one character."""
    yield _make_status_chunk(content is not None)
    if content is not None:
        yield from _chunks("", io.BytesIO(content), "latin-1")


def zip_chunks(content: bytes | None) -> Iterator[Chunk]:
    """Yield the members of a zip as UTF-8 text chunks."""
    archive = open_zip(content)
    yield _make_status_chunk(archive is not None)
    yield from _iter_member_chunks(
        (entry.filename, archive.open(entry)) for entry in _list_file_entries(archive)
    )


def zip_directory(url: str | None, share_bytes: int) -> Iterator[tuple]:
    """Yield ``DIRECTORY_SCHEMA`` rows, reading only the zip's central directory.

    Members are grouped into shares of about ``share_bytes``. A larger member gets its own share, and members with
    the same name stay together.
    """
    locations = _places(url)
    locations_by_name = defaultdict(list)
    yield url, locations is not None, None, None
    for location in locations or ():
        locations_by_name[location["member"]].append(location)
    share_id = share_weight = 0
    for name_group in locations_by_name.values():
        group_weight = sum(location["size"] + MEMBER_WEIGHT for location in name_group)
        if share_weight and share_weight + group_weight > share_bytes:
            share_id, share_weight = share_id + 1, 0
        share_weight += group_weight
        yield from ((url, None, share_id, location) for location in name_group)


def share_chunks(url: str, places: list[MemberLocation]) -> Iterator[Chunk]:
    """Read the given zip members by byte range and yield UTF-8 text chunks, followed by one status row."""
    with task_files.open_binary_stream(url) as stream:
        try:
            yield from _iter_member_chunks(
                (location["member"], _open_member_stream(stream, location))
                for location in places
            )
        except CORRUPT_ARCHIVE_ERRORS:
            yield _make_status_chunk(False)
        else:
            yield _make_status_chunk(True)


def share_entries(
    url: str, places: list[MemberLocation]
) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of the given members, read by byte range. The zip must be readable."""
    with task_files.open_binary_stream(url) as stream:
        for location in places:
            yield location["member"], _open_member_stream(stream, location).read()


def share_checks(
    source: bytes | str | None, places: list[MemberLocation]
) -> Iterator[tuple]:
    """Yield a ``CHECK_SCHEMA`` row for each of the given zip members, using streaming decompression."""
    with task_files.open_binary_stream(source) as stream:
        for location in places:
            try:
                digest = hashlib.file_digest(
                    _open_member_stream(stream, location), "md5"
                ).hexdigest()
            except CORRUPT_ARCHIVE_ERRORS:
                digest = None
            yield digest is not None, location["number"], location["member"], location[
                "size"
            ], location["packed"], digest


def zip_checks(content: bytes | None) -> Iterator[tuple]:
    """Yield ``CHECK_SCHEMA`` rows for a zip's central directory and each of its members."""
    locations = _places(content)
    yield locations is not None, None, None, None, None, None
    yield from share_checks(content, locations or [])


def digest_of(url: str) -> Iterator[tuple[str, str, int]]:
    """Yield a file's URL, MD5 digest and size."""
    with task_files.open_binary_stream(url) as stream:
        yield url, hashlib.file_digest(stream, "md5").hexdigest(), stream.tell()


def zip_names(content: bytes | None) -> Iterator[tuple[str]]:
    """Yield the file names in a zip, or nothing if it is unreadable."""
    for entry in _list_file_entries(open_zip(content)):
        yield (entry.filename,)


def zip_entries(content: bytes, names: list[str]) -> Iterator[tuple[str, bytes]]:
    """Yield the named files from a zip, which must be readable. For duplicate names, the last entry is used."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in names:
            yield name, archive.read(name)


def tar_chunks(source: bytes | str | None) -> Iterator[Chunk]:
    """Yield a gzipped tar's members as UTF-8 text chunks. For duplicate names, the last is used, as on extraction."""
    try:
        with gzip.open(task_files.open_binary_stream(source)) as stream:
            last_offsets = {
                member.name: member.offset
                for member in tarfile.open(fileobj=stream, mode="r|")
                if member.isfile()
            }
            while stream.read(CHUNK_BYTES):
                pass
    except CORRUPT_ARCHIVE_ERRORS:
        yield _make_status_chunk(False)
        return
    yield _make_status_chunk(True)
    with gzip.open(task_files.open_binary_stream(source)) as stream, tarfile.open(
        fileobj=stream, mode="r|"
    ) as bundle:
        for member in bundle:
            if last_offsets.get(member.name) == member.offset:
                name = member.name.encode(bundle.encoding, "surrogateescape").decode(
                    errors="replace"
                )
                yield from _chunks(name, bundle.extractfile(member), "utf-8")


def open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    """Open the zip in ``content``, or return ``None`` if any part of it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in _list_file_entries(archive):
            with archive.open(entry) as member:
                while member.read(CHUNK_BYTES):
                    pass
        return archive
    except CORRUPT_ARCHIVE_ERRORS:
        return None


def _list_file_entries(archive: zipfile.ZipFile | None) -> list[zipfile.ZipInfo]:
    return (
        [entry for entry in archive.infolist() if not entry.filename.endswith("/")]
        if archive
        else []
    )


def _places(source: bytes | str | None) -> list[MemberLocation] | None:
    """Return a zip's member locations in central directory order, or ``None`` if the directory is unreadable."""
    try:
        with task_files.open_binary_stream(source) as stream, zipfile.ZipFile(
            stream
        ) as archive:
            entries = _list_file_entries(archive)
            start_offsets = sorted(
                {
                    archive.start_dir,
                    *(entry.header_offset for entry in archive.infolist()),
                }
            )
    except CORRUPT_ARCHIVE_ERRORS:
        return None
    sizes = (
        size for entry in entries for size in (entry.file_size, entry.compress_size)
    )
    if max(map(abs, chain(start_offsets, sizes))) >= _SIZE_LIMIT_BYTES:
        return None
    # Assign each byte range to a single member to guard against zip bombs with overlapping entries.
    end_offsets = dict(pairwise(start_offsets))
    return [
        {
            "number": member_no,
            "member": entry.filename,
            "stored_name": entry.orig_filename,
            "start": entry.header_offset,
            "end": end_offsets.pop(entry.header_offset, entry.header_offset),
            "flags": entry.flag_bits,
            "method": entry.compress_type,
            "packed": entry.compress_size,
            "size": entry.file_size,
            "crc": entry.CRC,
        }
        for member_no, entry in enumerate(entries, 1)
    ]


def _open_member_stream(stream: IO[bytes], place: MemberLocation) -> IO[bytes]:
    """Open a zip member without reading the central directory. Its checksum is verified when read to EOF."""
    stream.seek(place["start"])
    signature, flags, name_bytes, extra_bytes = struct.unpack(
        _HEADER, stream.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
    )
    name = stream.read(name_bytes).decode("utf-8" if flags & _UTF8_NAME else "cp437")
    overlaps = stream.seek(extra_bytes, io.SEEK_CUR) + place["packed"] > place["end"]
    if (
        signature != _ZIP_SIGNATURE
        or name != place["stored_name"]
        or overlaps
        or place["flags"] & _ENCRYPTED_OR_PATCH
    ):
        raise zipfile.BadZipFile(place["member"])
    entry = zipfile.ZipInfo(name)
    entry.compress_type, entry.compress_size = place["method"], place["packed"]
    entry.file_size, entry.CRC = place["size"], place["crc"]
    return zipfile.ZipExtFile(stream, "r", entry)


def _iter_member_chunks(members: Iterable[tuple[str, IO[bytes]]]) -> Iterator[Chunk]:
    line_counts = Counter()
    for name, member in members:
        with member:
            line_counts[name] = yield from _chunks(
                name, member, "utf-8", line_counts[name]
            )


def _make_status_chunk(readable: bool) -> Chunk:
    return readable, None, None, None, None, None


def _chunks(
    name: str, stream: IO[bytes], encoding: str, line_offset: int = 0
) -> Generator[Chunk, None, int]:
    """Yield chunks of complete lines and return the member's last line number."""
    lines_before = line_offset
    while True:
        chunk = stream.read(CHUNK_BYTES) + stream.readline()
        is_last = len(chunk) < CHUNK_BYTES or not chunk.endswith(b"\n")
        yield True, name, line_offset, lines_before, is_last, chunk.decode(
            encoding, "replace"
        )
        lines_before += chunk.count(b"\n") + (chunk[-1:] not in b"\n")
        if is_last:
            return lines_before
