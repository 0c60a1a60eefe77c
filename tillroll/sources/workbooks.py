"""Spreadsheet exports (.xlsx) landed as binary files.

A workbook is a zip archive of XML parts and cannot be split, so each file is
decoded whole inside one task by :func:`pyspark.sql.DataFrame.mapInPandas`;
files are spread over tasks as the scan of the file listing spreads them, and
no workbook passes through the driver. Decoding needs only the standard
library (``zipfile`` and ``xml.etree``), so nothing has to be installed on the
executors. Everything after decoding -- typing checks, cleaning, reports -- is
ordinary Spark work on the resulting lines.

A data sheet is one whose first row names the eight order-line fields (any
order, case and padding); other sheets, such as notes, are listed by the
inventory but not decoded into lines.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.schema import LINE_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Header labels of a data sheet (compared trimmed and lower-cased) and the line field each fills.
HEADER_FIELDS = {
    "invoice": "invoice",
    "stock code": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoice time": "invoice_ts",
    "unit price": "unit_price",
    "customer id": "customer_id",
    "country": "country",
}

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

_MAX_PRICE = Decimal("999999999.999")

LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
    ]
    + list(LINE_SCHEMA.fields)
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("is_data_sheet", T.BooleanType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

_COLUMN = re.compile(r"[A-Z]+")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile, target: str | None) -> list[str]:
    if target is None or target not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read(target))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _sheets(book: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """(name, part path) of each sheet in workbook order, and the shared-strings part."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets, shared = {}, None
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared = path
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheets = [(s.get("name"), targets.get(s.get(f"{_REL}id"))) for s in workbook.iter(f"{_MAIN}sheet")]
    return sheets, shared


def _rows(book: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict[str, object]]]:
    """(row number, {column letters: value}) for each row of a sheet; values are str, float or bool."""
    row_no = 0
    with book.open(part) as stream:
        for _, node in ElementTree.iterparse(stream):
            if node.tag != f"{_MAIN}row":
                continue
            cells: dict[str, object] = {}
            for place, c in enumerate(node.iter(f"{_MAIN}c")):
                kind = c.get("t", "n")
                column = _COLUMN.match(c.get("r", "")).group(0) if c.get("r") else str(place)
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    value: object = _text(c)
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    value = strings[int(v.text)]
                elif kind in ("str", "e", "d"):
                    value = v.text
                elif kind == "b":
                    value = v.text == "1"
                else:
                    value = v.text  # numbers keep their stored text until typed
                    kind = "n"
                if value == "":
                    continue
                cells[column] = (kind, value)
            row_no = int(node.get("r") or row_no + 1)
            yield row_no, cells
            node.clear()


def _header_map(cells: dict[str, object]) -> dict[str, str] | None:
    """Column letters to line fields if the row names all eight fields, else None."""
    found = {}
    for column, (kind, value) in cells.items():
        label = str(value).strip().lower()
        if label in HEADER_FIELDS:
            found[HEADER_FIELDS[label]] = column
    if len(found) < len(HEADER_FIELDS):
        return None
    return {column: field for field, column in found.items()}


def _number(value: object) -> Decimal | None:
    """The finite number that a cell's text states, if any."""
    try:
        number = Decimal(str(value).strip())
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def _as_text(kind: str, value: object) -> str:
    """Whole numbers without a fraction; anything else, also text in a number cell, as it is stored."""
    number = _number(value) if kind == "n" else None
    if number is not None and abs(number) < 10**30 and number == number.to_integral_value():
        return str(int(number))
    return str(value)


def _as_int(kind: str, value: object) -> int | None:
    number = _number(value)
    if number is None or abs(number) > 2**31 - 1 or number != number.to_integral_value():
        return None
    return int(number)


def _as_price(kind: str, value: object) -> Decimal | None:
    number = _number(value)
    if number is None or abs(number) > _MAX_PRICE:
        return None
    price = number.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return price if abs(price) <= _MAX_PRICE else None


def _as_time(kind: str, value: object) -> dt.datetime | None:
    if kind == "n":
        try:
            seconds = round(float(value) * 86400)
            return SERIAL_EPOCH + dt.timedelta(seconds=seconds)
        except (ValueError, OverflowError):
            return None
    try:
        if kind == "d":
            return dt.datetime.fromisoformat(str(value).strip()).replace(tzinfo=None)
        return dt.datetime.strptime(str(value).strip(), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


_CONVERT = {
    "invoice": _as_text,
    "stock_code": _as_text,
    "description": _as_text,
    "quantity": _as_int,
    "invoice_ts": _as_time,
    "unit_price": _as_price,
    "customer_id": _as_text,
    "country": _as_text,
}


# What reading a damaged or foreign file can raise.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, KeyError, ElementTree.ParseError,
    ValueError, IndexError, AttributeError, TypeError, ArithmeticError, RuntimeError,
)


def decode(content: bytes) -> Iterator[tuple[str, bool, int, list[tuple]]]:
    """(sheet, is data sheet, rows after the first, decoded lines) per sheet; raises on unreadable files."""
    book = zipfile.ZipFile(io.BytesIO(content))
    sheets, shared = _sheets(book)
    strings = _shared_strings(book, shared)
    for name, part in sheets:
        rows = _rows(book, part, strings) if part in book.namelist() else iter(())
        header = None
        first = True
        n_rows = 0
        lines = []
        for row_no, cells in rows:
            if first:
                first = False
                header = _header_map(cells)
                continue
            if not cells:
                continue
            n_rows += 1
            if header is not None:
                values = {field: None for field in _CONVERT}
                for column, (kind, value) in cells.items():
                    field = header.get(column)
                    if field is not None:
                        values[field] = _CONVERT[field](kind, value)
                lines.append((row_no, *values.values()))
        yield name, header is not None, n_rows, lines


def _decode_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in LINES_SCHEMA.fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = []
            try:
                for sheet, is_data, _, lines in decode(bytes(content or b"")):
                    if is_data:
                        out.extend((path, sheet, *line) for line in lines)
            except UNREADABLE:
                out = []
            if out:
                frame = pd.DataFrame(out, columns=columns)
                frame["quantity"] = frame["quantity"].astype("Int32")
                frame["invoice_ts"] = frame["invoice_ts"].astype("datetime64[us]")
                yield frame


def _inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in INVENTORY_SCHEMA.fields]
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                found = [(path, sheet, is_data, n_rows) for sheet, is_data, n_rows, _ in decode(bytes(content or b""))]
            except UNREADABLE:
                found = [(path, None, False, 0)]
            rows.extend(found or [(path, None, False, 0)])
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def _spread(files: DataFrame) -> DataFrame:
    """Spread whole files over as many tasks as the cluster has cores.

    Decoding costs CPU, not bytes, so files are hashed by path into a fixed
    number of partitions (which adaptive execution keeps, instead of merging
    small partitions by size); each file stays whole inside one task.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "content").repartition(cores, "path")


def workbook_lines(files: DataFrame) -> DataFrame:
    """One order line per non-empty data row of every data sheet, keyed by path, sheet and row number."""
    return _spread(files).mapInPandas(_decode_lines, LINES_SCHEMA)


def workbook_inventory(files: DataFrame) -> DataFrame:
    """One row per sheet of every readable workbook; one row with no sheet for an unreadable file."""
    return _spread(files).mapInPandas(_inventory, INVENTORY_SCHEMA)


def ingest(files: DataFrame, out: str) -> str:
    """Decode every workbook and store its lines under ``out/lines``; returns that path."""
    path = posixpath.join(out, "lines")
    workbook_lines(files).write.mode("overwrite").parquet(path)
    return path
