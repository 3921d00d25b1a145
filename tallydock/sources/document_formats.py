"""An opener that extracts a document's text passages or reports why it cannot. It never returns partial results."""

from __future__ import annotations

import codecs
import email
import email.policy
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# Each document produces one row with its ``state``: indexed, unreadable or unsupported. Indexed documents also
# produce one row per ``passage``.
PASSAGE_SCHEMA = "state string, passage string"

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
)
_INVALID_CONTENT_ERRORS = (LookupError, ValueError, TypeError)
_DOCX_PART_PATTERN = (
    r"word/(document|header\d*|footer\d*|footnotes|endnotes|comments)\.xml"
)


def document_passages(
    content: bytes | None, file_type: str, scan_text: str | None
) -> Iterator[tuple]:
    """Yield a document's state and passages. Types with no parser fall back to ``scan_text``, then to plain text."""
    if file_type in PARSERS:
        try:
            state, passages = (
                ("indexed", list(PARSERS[file_type](content)))
                if content
                else ("unreadable", [])
            )
        except _CORRUPT_FILE_ERRORS + _INVALID_CONTENT_ERRORS:
            state, passages = "unreadable", []
    else:
        text = _decode_plain_text(content) if scan_text is None else scan_text
        state, passages = ("unsupported", []) if text is None else ("indexed", [text])
    yield state, None
    for passage in filter(None, passages):
        yield None, passage.encode(errors="replace").decode()


def _extract_docx_passages(content: bytes) -> Iterator[str]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    for part_name in dict.fromkeys(["word/document.xml", *archive.namelist()]):
        for paragraph in (
            _iter_elements(archive, part_name, "p")
            if re.fullmatch(_DOCX_PART_PATTERN, part_name)
            else ()
        ):
            nodes = [node for run in paragraph.iterfind(".//{*}r") for node in run]
            whitespace_by_tag = {"tab": " ", "br": " ", "cr": " "}
            yield "".join(
                (
                    node.text or ""
                    if _get_local_name(node) == "t"
                    else whitespace_by_tag.get(_get_local_name(node), "")
                )
                for node in nodes
            )


def _extract_xlsx_passages(content: bytes) -> Iterator[str]:
    def flatten_rich_text(item: ElementTree.Element) -> str:
        return "".join(
            run.text or ""
            for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
        )

    archive = zipfile.ZipFile(io.BytesIO(content))
    archive.getinfo("xl/workbook.xml")
    part_names = archive.namelist()
    strings_part = "xl/sharedStrings.xml"
    shared_strings = (
        [
            flatten_rich_text(item)
            for item in _iter_elements(archive, strings_part, "si")
        ]
        if strings_part in part_names
        else []
    )
    for part_name in part_names:
        for cell in (
            _iter_elements(archive, part_name, "c")
            if re.fullmatch(r"xl/worksheets/[^/]+\.xml", part_name)
            else ()
        ):
            cell_type = cell.get("t")
            value = cell.findtext("{*}v")
            yield from map(flatten_rich_text, cell.iterfind("{*}is"))
            if value and cell_type != "e":
                yield shared_strings[int(value)] if cell_type == "s" else value


def _extract_email_passages(content: bytes) -> Iterator[str]:
    message = email.message_from_bytes(content, policy=email.policy.default)
    yield str(message.get("Subject", ""))
    for part in message.walk():
        if part.get_content_type() == "text/plain":
            yield part.get_payload(decode=True).decode(
                part.get_content_charset("ascii")
            )
        if part.defects:
            raise part.defects[0]


def _extract_xml_passages(content: bytes) -> Iterator[str]:
    # Decode first, because the XML parser does not support non-Unicode multibyte encodings.
    encoding_match = re.match(rb"<\?xml[^>]*encoding=.([\w.-]+)", content)
    return ElementTree.fromstring(
        content.decode(encoding_match[1].decode()) if encoding_match else content
    ).itertext()


def _extract_json_passages(content: bytes) -> Iterator[str]:
    stack = [
        json.loads(
            content.decode("utf-8-sig"),
            object_pairs_hook=lambda pairs: [value for _, value in pairs],
        )
    ]
    while stack:
        if isinstance(value := stack.pop(), str):
            yield value
        elif isinstance(value, list):
            stack += value


PARSERS = {
    "DOCX": _extract_docx_passages,
    "XLSX": _extract_xlsx_passages,
    "EML": _extract_email_passages,
    "XML": _extract_xml_passages,
    "JSON": _extract_json_passages,
}


def _decode_plain_text(content: bytes | None) -> str | None:
    """Decode UTF-8, or UTF-16 with a BOM. Return ``None`` for empty, undecodable, binary, PDF or RTF content."""
    if not content or content.startswith((b"%PDF", b"{\\rtf")):
        return None
    try:
        text = content.decode(
            "utf-16"
            if content.startswith((codecs.BOM_LE, codecs.BOM_BE))
            else "utf-8-sig"
        )
    except UnicodeError:
        return None
    return None if re.search(r"[\x00-\x08\x0e-\x1f]", text) else text


def _iter_elements(
    archive: zipfile.ZipFile, part_name: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_name) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _get_local_name(element) == tag:
                yield element
                element.clear()


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]
