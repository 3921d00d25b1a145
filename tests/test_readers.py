"""Edge-case tests for the charset, CSV report, workbook, zipped log, bundle and document readers."""

import gzip
import hashlib
import io
import tarfile
import zipfile
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydock.catalog import Feed, Field
from tallydock.loading.loader import load
from tallydock.loading.options import LoadOptions
from tallydock.plans.attachments import index_text
from tallydock.plans.flat_loads import StoppedOnRequest, stop_after_staging
from tallydock.sources import openers
from tallydock.sources.bundles import BundleReader
from tallydock.sources.charset_files import CharsetReader
from tallydock.sources.document_formats import document_passages
from tallydock.sources.header_csv import HeaderCsvReader
from tallydock.sources.workbooks import WorkbookReader
from tallydock.sources.xlsx import sheet_rows
from tallydock.sources.zipped_logs import ZippedLogReader, summarize_archives
from tests.helpers import (
    DAY,
    LandedFile,
    assert_same_rows,
    frame,
    make_landing,
    make_zip,
)


def run_reader(spark, reader, feeds, files, *columns):
    """Run the reader and return the per-file outcomes and the selected columns of the parsed records."""
    result = reader.prepare(make_landing(spark, feeds, files))
    return result.loads.select("file_id", "outcome"), result.records.select(
        "file_id", "line_no", *columns
    )


def make_workbook(sheet_xml, properties_xml=""):
    sheets = '<sheets><sheet name="Data" r:id="b"/></sheets>'
    return make_zip(
        {
            "xl/workbook.xml": f'<workbook xmlns:r="r">{properties_xml}{sheets}</workbook>',
            "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="b" Target="/xl/s.xml"/></Relationships>',
            "xl/sharedStrings.xml": "<sst><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></si></sst>",
            "xl/styles.xml": """<styleSheet><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
                <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
                <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
            "xl/s.xml": f"<worksheet><sheetData>{sheet_xml}</sheetData></worksheet>",
        }
    )


def make_text_workbook(*rows):
    cells = [
        "".join(
            f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in row.split(";")
        )
        for row in rows
    ]
    return make_workbook("".join(f"<row>{row}</row>" for row in cells))


def make_bundle(members):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return gzip.compress(buffer.getvalue())


def test_field_widths_are_in_bytes_and_split_characters_are_invalid(spark):
    feed = Feed(
        "slip",
        "t",
        "FXD2DEL",
        (Field("payer", length=4), Field("note", length=3)),
        delimiter="\a",
    )
    encoded_name = "云林".encode("gb2312")
    files = [
        LandedFile(
            1,
            "slip",
            encoded_name + b"a\rb\r\n " + encoded_name[:3] + b"c\nd\n\x1a",
            "CN",
        ),
        LandedFile(2, "slip", "éé x ".encode()),
        LandedFile(3, "slip", b"short"),
        LandedFile(4, "slip", None),
        LandedFile(5, "slip", b""),
    ]
    loads_df, records_df = run_reader(
        spark, CharsetReader(), [feed], files, "delimited", "unreadable"
    )
    assert_same_rows(
        loads_df, [(1, None), (2, None), (3, "shape"), (4, "unreadable"), (5, None)]
    )
    assert_same_rows(
        records_df,
        [
            (1, 1, "云林\aa\rb\a", []),
            (1, 2, "\ac d\a", ["payer"]),
            (2, 1, "éé\ax\a", []),
        ],
    )


def test_csv_columns_are_resolved_by_alias(spark, as_if_huge):
    feed = Feed(
        "csv",
        "t",
        "CSV",
        (
            Field("name", aliases=("Name", "party")),
            Field("n", "N", 9, aliases=("net, total",)),
        ),
    )
    files = [
        LandedFile(
            1,
            "csv",
            [
                "name,only",
                'x," Net, Total",PARTY,name',
                'y,"1,200","A, ""B""",z',
                "footer,1",
                ",,",
            ],
            gap=7,
        ),
        LandedFile(2, "csv", ['\N{ZERO WIDTH NO-BREAK SPACE}"net, total",name', "1,a"]),
        LandedFile(3, "csv", ["name,total", "a,1"]),
        LandedFile(4, "csv", []),
    ]
    loads_df, records_df = run_reader(spark, HeaderCsvReader(), [feed], files, "cells")
    assert_same_rows(
        loads_df, [(1, None), (2, None), (3, "no_header"), (4, "no_header")]
    )
    assert_same_rows(
        records_df, [(1, 15, ['A, "B"', "1200"]), (1, 29, ["", ""]), (2, 2, ["a", "1"])]
    )


def test_sheet_rows_parses_all_cell_types():
    cells = """<row r="3"><c r="B3" t="s"><v>0</v></c><c><f>A1</f><v>12345678901234.560</v></c><c t="e"><v>#N/A</v></c>
        <c s="1"><v>366.75</v></c><c s="2"><v>1E-5</v></c><c t="b"><v>1</v></c><c r="I3" t="str"><v>x</v></c></row>"""
    row, end_marker = sheet_rows(
        make_workbook(cells, '<workbookPr date1904="1"/>'), "Data"
    )
    assert row == (
        3,
        ["", "rich", "12345678901234.56", "", "1905-01-01", "0.00001", "true", "", "x"],
        [4],
        None,
    )
    assert end_marker == (None, None, None, None)
    assert list(sheet_rows(make_workbook(cells), "Other")) == [
        (None, None, None, "no_sheet")
    ]


def test_workbooks_are_mapped_to_feed_schema_or_rejected(spark):
    code_field = Field("code", aliases=("Ticker #", "Code"))
    header_feed = Feed(
        "titled",
        "t",
        "XLSX",
        (code_field, Field("on", "T", format="dd/MM/yyyy", aliases=("On", "Ticker"))),
    )
    yearly_fields = Field("year", "N", 4, aliases=("YEAR",)), Field(
        "v", "S", 9, aliases=("V {$year}",)
    )
    yearly_feed = Feed("yearly", "t", "XLSX", (code_field, *yearly_fields))
    files = [
        LandedFile(
            1,
            "titled",
            make_text_workbook(
                "note",
                "ticker;CODE;o n;code@",
                "t;left;01/02/2024; a \t b ",
                "t;;;",
                ";;soon",
            ),
        ),
        LandedFile(2, "titled", make_text_workbook("Ticker", "a")),
        LandedFile(3, "titled", make_text_workbook("Code", "a")),
        LandedFile(4, "titled", make_workbook("<row/><row>")),
        LandedFile(
            5,
            "yearly",
            make_text_workbook("V 2020;Code;V2019;V 2022", "N.A.;a;1,000;9", ";;;9"),
        ),
        LandedFile(
            6,
            "bare",
            make_workbook(
                '<row r="2"><c><v>7</v></c><c s="1"><v>45323</v></c><c><v>8</v></c></row>'
            ),
        ),
    ]
    feeds = [
        header_feed,
        yearly_feed,
        replace(header_feed, feed_id="bare", layout="XLSX_NOHDR"),
    ]
    loads_df, records_df = run_reader(spark, WorkbookReader(), feeds, files, "cells")
    assert_same_rows(
        loads_df,
        [
            (1, None),
            (2, "shared_column"),
            (3, "no_header"),
            (4, "unreadable"),
            (5, None),
            (6, None),
        ],
    )
    unpivoted_rows = [(5, 2, ["a", "2019", "1000"]), (5, 2, ["a", "2020", ""])]
    assert_same_rows(
        records_df,
        [
            (1, 3, ["a b", "01/02/2024"]),
            (1, 5, ["", ""]),
            *unpivoted_rows,
            (6, 2, ["7", "01/02/2024"]),
        ],
    )


def test_log_entries_span_lines_chunks_and_blocks(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(openers, "CHUNK_BYTES", 5)
    stack_trace = "".join(f"\tat {n}\r\n" for n in range(11))
    content = make_zip(
        {
            "a/": "",
            "a/x.log": f"lost\n\nSTART u1\n{stack_trace}start\n\n",
            "y.log": "orphan",
            "z.log": "",
        }
    )
    files = [
        LandedFile(1, "log", content),
        LandedFile(2, "log", content[:-30]),
        LandedFile(3, "log", content, folder="archive"),
    ]
    feed = Feed(
        "log", "t", "REGX", (Field("user", regex=r"u\d"), Field("all", regex=".+"))
    )
    loads_df, records_df = run_reader(
        spark, ZippedLogReader("^start"), [feed], files, "cells"
    )
    assert_same_rows(loads_df, [(1, None), (2, "unreadable")])
    assert_same_rows(
        records_df,
        [
            (1, 3, ["u1", " ".join(["START u1", *stack_trace.splitlines()])]),
            (1, 15, ["", "start "]),
        ],
    )

    archives_df = frame(
        spark,
        "file_id bigint, content binary",
        [(1, content), (2, None), (3, make_zip({}))],
    )
    expected_summary = [
        (1, True, 3, 17, 2, 3),
        (2, False, None, None, None, None),
        (3, True, 0, 0, 0, 0),
    ]
    assert_same_rows(summarize_archives(archives_df, "^start"), expected_summary)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_zip_entries_with_duplicate_names_are_read_separately(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for text in ("start a\nmore", "", "orphan\nstart b\n"):
            archive.writestr("x.log", text)
    feed = Feed("log", "t", "REGX", (Field("all", regex=".+"),))
    _, records_df = run_reader(
        spark,
        ZippedLogReader("^start"),
        [feed],
        [LandedFile(1, "log", buffer.getvalue())],
        "cells",
    )
    assert_same_rows(records_df, [(1, 1, ["start a more"]), (1, 4, ["start b"])])
    archives_df = frame(
        spark, "file_id bigint, content binary", [(1, buffer.getvalue())]
    )
    assert_same_rows(summarize_archives(archives_df, "^start"), [(1, True, 3, 4, 2, 1)])


@given(
    st.lists(st.sampled_from([b"\n", b"\r", b"a", b"\xff"]), max_size=30).map(b"".join)
)
def test_chunks_split_on_line_boundaries_and_preserve_all_bytes(content):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(openers, "CHUNK_BYTES", 4)
        _, *chunks = openers.byte_chunks(content)
    text = ""
    for *_, lines_before, _, chunk in chunks:
        assert lines_before == text.count("\n") and text[-1:] in ("", "\n")
        text += chunk
    assert text.encode("latin-1") == content


def test_bundle_loads_child_feeds_atomically(spark, lake):
    parent = Feed("pack", "pack", "BUNDLE", (), counted_child="hits")
    hits = Feed(
        "hits",
        "hits",
        "DEL",
        (Field("n", "N", 2), Field("page")),
        file_name="hits.tsv",
        parent_id="pack",
    )
    pages = Feed(
        "pages",
        "pages",
        "DEL",
        (Field("page"),),
        file_name="pages.tsv",
        parent_id="pack",
    )
    valid_bundle = make_bundle(
        [
            ("hits.tsv", b"old"),
            ("pages.tsv", b"a\n"),
            ("hits.tsv", b"1|a\n2|a"),
            ("caf\udce9", b"|||"),
        ]
    )
    cases = [
        (valid_bundle, 2, "ok"),
        (valid_bundle, 4, "count"),
        (valid_bundle[:-4], 2, "unreadable"),
        (make_bundle([("hits.tsv", b"1|a\n")]), 1, "child"),
        (make_bundle([("hits.tsv", b"1|a\n"), ("pages.tsv", b"a|b\n")]), 1, "child"),
        (make_bundle([("hits.tsv", b"1|a\nx|a\n"), ("pages.tsv", b"a\n")]), 1, "child"),
    ]
    files = [LandedFile(99, "pack", ["Data-File: other"], folder="control")]
    for file_id, (content, record_count, _) in enumerate(cases):
        digest = hashlib.md5(content).hexdigest() if file_id else "wrong"
        manifest = [
            f"Data-File: b{file_id}",
            f"MD5-Digest: {digest}",
            f"File-Size:{len(content)}",
            f"Record-Count: {record_count}",
        ]
        files += [
            LandedFile(file_id, "pack", manifest, folder="control"),
            LandedFile(10 + file_id, "pack", content, name=f"b{file_id}"),
        ]

    landing = make_landing(spark, [parent], files, [pages, hits])
    with pytest.raises(StoppedOnRequest):
        load(
            landing,
            BundleReader(),
            lake,
            LoadOptions(waive=["digest"], on_stage=stop_after_staging),
        )
    runs_df = load(landing, BundleReader(), lake, LoadOptions(verify=True)).runs
    outcomes = [
        (99, "absent"),
        *((file_id, case[2]) for file_id, case in enumerate(cases)),
    ]
    assert_same_rows(runs_df.select("file_id", "outcome"), outcomes * 3)
    assert_same_rows(
        runs_df.where("feed_id = 'pack' AND size(waived) > 0").select(
            "file_id", "waived"
        ),
        [(0, ["digest"])],
    )
    assert_same_rows(
        lake.table("hits").stored().select("file_id", "n"), [(0, 1), (0, 2)]
    )
    assert_same_rows(lake.table("pages").read().select("file_id", "page"), [(0, "a")])


def make_docx(**parts):
    return make_zip(
        {
            f"word/{name}.xml": f'<w:d xmlns:w="w">{body}</w:d>'
            for name, body in parts.items()
        }
    )


# Synthetic email message used as test data.
SAMPLE_EMAIL = b"""Subject: =?utf-8?q?caf=C3=A9?=
Content-Type: multipart/mixed; boundary=b

--b
Content-Type: text/plain; charset=iso-8859-1
Content-Transfer-Encoding: quoted-printable

=E9t=E9
--b
Content-Type: text/html

no
--b--
"""
PARAGRAPH_XML = "<w:p><w:r><w:t>Cla</w:t></w:r><w:r><w:t>im</w:t><w:tab/><w:t>CF12</w:t></w:r></w:p>"
XLSX_PARTS = {
    "xl/workbook.xml": "<w/>",
    "xl/sharedStrings.xml": "<s><si><t>a</t></si><si><t>unused</t></si></s>",
    "xl/worksheets/2.xml": """<s><c t="s"><v>0</v></c><c t="s"><v>0</v></c>
        <c t="e"><v>#N/A</v></c><c><v>1.50</v></c></s>""",
}


@pytest.mark.parametrize(
    ("file_type", "content", "expected"),
    [
        (
            "DOCX",
            make_docx(
                **dict.fromkeys(
                    ("document", "comments", "endnotes", "x"), PARAGRAPH_XML
                )
            ),
            ["Claim CF12"] * 3,
        ),
        ("DOCX", make_docx(document=PARAGRAPH_XML, footer1="<w:p>"), "unreadable"),
        ("XLSX", make_zip(XLSX_PARTS), ["1.50", "a", "a"]),
        ("EML", SAMPLE_EMAIL, ["café", "été"]),
        ("EML", SAMPLE_EMAIL[:-20], "unreadable"),
        (
            "XML",
            "<?xml version='1.0' encoding='GBK'?><a b='no'>云<!--no-->&amp;<b/>x</a>".encode(
                "gbk"
            ),
            ["x", "云&"],
        ),
        ("JSON", b'{"k": ["a", 1, {"k": "b"}], "k": "c"}', ["a", "b", "c"]),
        ("JSON", None, "unreadable"),
        ("DOC", "né à 云".encode("utf-16"), ["né à 云"]),
        ("DOC", b"\x00ab\x01form CF7\xff", "unsupported"),
        ("PDF", b"%PDF-1.4 1 0 obj", "unsupported"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_document_is_fully_parsed_or_flagged(file_type, content, expected):
    (state, _), *passages = document_passages(content, file_type, None)
    assert (
        sorted(text for _, text in passages) if state == "indexed" else state
    ) == expected


def test_document_text_is_indexed(spark, lake):
    contents = [
        ("DOCX", make_docx(document=PARAGRAPH_XML * 2), None),
        ("DOC", b"\xff", "Café"),
        ("PDF", b"%PDF CF7", None),
    ]
    schema = """collection string, site_id string, biz_dt date, base_name string, regex string, document_id bigint,
        file_type string, content binary, scan_text string"""
    versions = [
        *((n, *content) for n, content in enumerate(contents)),
        (None, "XML", None, None),
    ]
    documents_df = frame(
        spark,
        schema,
        [("c", "SG", DAY, "d", r"(CF\d+)?", *version) for version in versions],
    )
    states_df = index_text(documents_df, Feed("f", "claims", "DEL", ()), lake).select(
        "file_type", "state"
    )
    assert_same_rows(
        states_df,
        [
            ("DOCX", "indexed"),
            ("DOC", "indexed"),
            ("PDF", "unsupported"),
            ("XML", "missing"),
        ],
    )
    index_df = (
        lake.table("claims_index")
        .read()
        .select("file_type", "kind", "term", "occurrences")
    )
    docx_terms = [
        ("DOCX", "word", "claim", 2),
        ("DOCX", "word", "cf12", 2),
        ("DOCX", "match", "CF12", 2),
    ]
    assert_same_rows(
        index_df,
        [
            *docx_terms,
            ("DOC", "word", "café", 1),
            ("PDF", "none", "", 0),
            ("XML", "none", "", 0),
        ],
    )
