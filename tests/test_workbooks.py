"""Workbook decoding on spreadsheets built here with the standard library."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from table_rows import assert_rows_equal
from tillroll.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, tuple):  # ("s", index) shared string
        return f'<c r="{ref}" t="s"><v>{value[1]}</v></c>'
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def sheet(rows: list[list]) -> str:
    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows, start=1)
        if r is not None
    )
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{body}</sheetData></worksheet>'


def workbook(sheets: list[tuple[str, list[list]]], shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {RNS}><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, start=1))
            + "</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        rels += f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PKG}>{rels}</Relationships>")
        for i, (_, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", sheet(rows))
        z.writestr(
            "xl/sharedStrings.xml",
            f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )
    return buf.getvalue()


# Made-up workbook contents.
SHARED = ["United Kingdom", "Stock Code"]
HEADER = ["Country", ("s", 1), " description ", "QUANTITY", "Invoice Time", "Unit Price", "Customer ID", "Invoice"]
LINES = [
    HEADER,
    [("s", 0), 85123, "MUG", 6, 44927.5, 2.5555, 12345, 536365],
    None,  # row 3 absent
    ["France", "A1", None, 2, 44927.0000058, 1.0004, None, "C536366"],
    [None, None, None, None, None, None, None, None],  # empty row
    ["Spain", "B2", "BOWL", "x", "not a time", "1.5", "007", 12.5],
]
NOTES = [["free text"], ["more text"]]


def test_workbooks_decode_and_inventory(spark):
    good = workbook([("notes", NOTES), ("lines", LINES)], SHARED)
    files = spark.createDataFrame(
        [("file:/w/good.xlsx", good), ("file:/w/broken.xlsx", b"made-up bytes, not a zip archive")],
        "path STRING, content BINARY",
    )
    got = [tuple(r) for r in workbooks.workbook_lines(files).collect()]
    want = [
        ("file:/w/good.xlsx", "lines", 2, "536365", "85123", "MUG", 6, dt.datetime(2023, 1, 1, 12, 0), Decimal("2.556"), "12345", "United Kingdom"),
        ("file:/w/good.xlsx", "lines", 4, "C536366", "A1", None, 2, dt.datetime(2023, 1, 1, 0, 0, 1), Decimal("1.000"), None, "France"),
        ("file:/w/good.xlsx", "lines", 6, "12.5", "B2", "BOWL", None, None, Decimal("1.500"), "007", "Spain"),
    ]
    assert_rows_equal(got, want)
    inventory = [tuple(r) for r in workbooks.workbook_inventory(files).collect()]
    assert_rows_equal(
        inventory,
        [
            ("file:/w/good.xlsx", "notes", False, 1),
            ("file:/w/good.xlsx", "lines", True, 3),
            ("file:/w/broken.xlsx", None, False, 0),
        ],
    )
