"""CSV export parsing against a straightforward line-by-line parser written here."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from table_rows import assert_rows_equal
from tillroll.schema import CSV_LINE_SCHEMA, LINE_FIELDS
from tillroll.sources import csv_exports

# Made-up export files: (file name, lines).
FILES = {
    "a.csv": [
        " Invoice , Stock Code , Description , Quantity , Invoice Ts , Unit Price , Customer Id , Country ,note",
        '500,X1,"MUG, LARGE",2,2023-01-02 10:00:00,1.5,123.0,France,hello',
        '501,X2,"SAID ""HI"" ",1,2023-02-30 10:00:00,1.2345,77,Spain,',
        "502,X3,PLAIN,abc,2023-01-02 10:00:00,2,,UK,",
        "",
        "   ",
        '503,X4,"UNBALANCED,1,2023-01-02 10:00:00,2,5,UK,',
        "504,X5,SHORT,1",
        '505,X6,BAD"QUOTE,1,2023-01-02 10:00:00,2,5,UK,',
        "506,X7,,-3,2023-01-02 23:59:59,-0.5,12345.0, Portugal ,x",
        ",,,,,,,,",
    ],
    "b.csv": [
        "country,description,customer_id,unit_price,invoice_ts,stock_code,quantity,invoice",
        "UK,CUP,9,3.000,2023-05-05 05:05:05,Y1,99999999999,600",
        'UK,"",9,.5,2023-05-05 05:05,Y2,1,601',
    ],
    "c.csv": [
        "invoice,stock_code,description,quantity,invoice_ts,customer_id,country",
        "700,Z1,NOPRICE,1,2023-01-01 00:00:00,1,UK",
        "",
    ],
}


def split_fields(line: str):
    """Fields of a CSV line with quotes removed, or None if the line is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            part = line[i:] if j < 0 else line[i:j]
            if '"' in part:
                return None
            fields.append(part)
            if j < 0:
                return fields
            i = j + 1


def typed(name: str, value: str | None):
    if value is None or value == "":
        return None
    if name == "quantity":
        return int(value) if re.fullmatch(r"-?[0-9]+", value) and abs(int(value)) < 2**31 else None
    if name == "unit_price":
        return Decimal(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,3})?", value) else None
    if name == "invoice_ts":
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S") if len(value) == 19 else None
        except ValueError:
            return None
    if name == "customer_id":
        return value[:-2] if value.endswith(".0") else value
    return value


def expected():
    parsed, rejects, inventory = [], [], []
    for name, lines in FILES.items():
        header = [h.strip().lower().replace(" ", "_") for h in split_fields(lines[0])]
        missing = [f for f in LINE_FIELDS if f not in header]
        counts = {"parsed": 0, "rejected": 0, "blank": 0}
        for no, line in enumerate(lines[1:], start=2):
            if line.strip() == "":
                counts["blank"] += 1
                continue
            if missing:
                rejects.append((name, no, "missing_column", ",".join(missing), line))
                counts["rejected"] += 1
                continue
            fields = split_fields(line)
            if fields is None or len(fields) != len(header):
                rejects.append((name, no, "malformed", None, line))
                counts["rejected"] += 1
                continue
            values = dict(zip(header, fields))
            parsed.append((name, no, *[typed(f, values[f]) for f in LINE_FIELDS]))
            counts["parsed"] += 1
        inventory.append(
            (name, len(lines), not missing, ",".join(missing) or None, counts["parsed"], counts["rejected"], counts["blank"])
        )
    return parsed, rejects, inventory


def test_csv_exports_match_line_parser(spark, scratch):
    rows = [(name, no, line) for name, lines in FILES.items() for no, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, CSV_LINE_SCHEMA)
    paths = csv_exports.ingest(lines, scratch)
    want_parsed, want_rejects, want_inventory = expected()
    assert_rows_equal([tuple(r) for r in spark.read.parquet(paths["lines"]).collect()], want_parsed)
    assert_rows_equal([tuple(r) for r in spark.read.parquet(paths["rejects"]).collect()], want_rejects)
    inventory = csv_exports.file_inventory(csv_exports.classify(lines))
    assert_rows_equal([tuple(r) for r in inventory.collect()], want_inventory)
    for r in inventory.collect():
        assert r["n_lines"] == 1 + r["n_parsed"] + r["n_rejected"] + r["n_blank"]
