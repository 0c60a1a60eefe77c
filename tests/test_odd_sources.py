"""Odd files and cells: they are named or read as far as they go, and never end a job for the good ones beside them."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from table_rows import write_table
from test_workbooks import sheet, workbook
from tillroll.operators import clustering
from tillroll.plans import customer_store, jobs
from tillroll.schema import CSV_LINE_SCHEMA, LINE_SCHEMA
from tillroll.sources import csv_exports, workbooks
from tillroll.sources.order_lines import SchemaMismatch, read_order_lines

LINE = ("500", "A", "MUG", 1, dt.datetime(2023, 1, 2, 10), Decimal("1.500"), "7", "France")
HEADER = ["Invoice", "Stock Code", "Description", "Quantity", "Invoice Time", "Unit Price", "Customer ID", "Country"]


@pytest.mark.parametrize("spoil", [lambda d: d.drop("country"), lambda d: d.withColumn("country", d["quantity"])])
def test_one_file_with_another_schema_is_named(spark, scratch, spoil):
    path = os.path.join(scratch, "with space.parquet")
    good = spark.createDataFrame([LINE], LINE_SCHEMA).coalesce(1)
    good.write.parquet(path)
    good.write.mode("append").parquet(path)
    assert [tuple(r) for r in read_order_lines(spark, path).collect()] == [LINE, LINE]
    spoil(good).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="column country is .* in .*parquet"):
        read_order_lines(spark, path)


def test_a_line_of_very_many_fields_is_rejected(spark):
    # Made-up export: the second line has far more fields than the header.
    header = "invoice,stock_code,description,quantity,invoice_ts,unit_price,customer_id,country"
    good = "500,A,MUG,1,2023-01-02 10:00:00,1.5,7,France"
    rows = [("a.csv", n, line) for n, line in enumerate([header, "," * 100_000, good], 1)]
    classified = csv_exports.classify(spark.createDataFrame(rows, CSV_LINE_SCHEMA))
    assert [tuple(r)[-8:] for r in csv_exports.parsed_lines(classified).select(*LINE_SCHEMA.fieldNames()).collect()] == [LINE]
    assert csv_exports.rejected_lines(classified).count() == 1


def test_odd_cells_and_files_leave_the_other_rows(spark):
    # Made-up workbook: text and not-a-number in number cells, and a date written out.
    rows = [HEADER, ["500", "A", "MUG", 1, 44928.5, 1.5, 7, "France"], ["501", "x1", "y1", "z1", "t1", "p1", 8, "Spain"]]
    text = sheet(rows)
    for old, new in {
        '<c r="B3" t="inlineStr"><is><t xml:space="preserve">x1</t></is></c>': '<c r="B3"><v>12A</v></c>',
        '<c r="C3" t="inlineStr"><is><t xml:space="preserve">y1</t></is></c>': '<c r="C3" t="d"><v>2023-05-06T00:00:00</v></c>',
        '<c r="D3" t="inlineStr"><is><t xml:space="preserve">z1</t></is></c>': '<c r="D3"><v>sNaN</v></c>',
        '<c r="E3" t="inlineStr"><is><t xml:space="preserve">t1</t></is></c>': '<c r="E3" t="d"><v>2023-05-06T07:08:09Z</v></c>',
        '<c r="F3" t="inlineStr"><is><t xml:space="preserve">p1</t></is></c>': '<c r="F3"><v>NaN</v></c>',
    }.items():
        assert old in text
        text = text.replace(old, new)
    content = workbook([("lines", rows)], [])
    content = replaced(content, "xl/worksheets/sheet1.xml", text)
    files = spark.createDataFrame([("a", content), ("b", None), ("c", b"no workbook"), ("d", content[:200])], "path string, content binary")
    got = {tuple(r)[-8:] for r in workbooks.workbook_lines(files).select(*LINE_SCHEMA.fieldNames()).collect()}
    assert got == {
        ("500", "A", "MUG", 1, dt.datetime(2023, 1, 2, 12), Decimal("1.500"), "7", "France"),
        ("501", "12A", "2023-05-06T00:00:00", None, dt.datetime(2023, 5, 6, 7, 8, 9), None, "8", "Spain"),
    }
    assert sorted((r.path, r.n_rows) for r in workbooks.workbook_inventory(files).select("path", "n_rows").collect()) == [("a", 2), ("b", 0), ("c", 0), ("d", 0)]


def replaced(content: bytes, name: str, text: str) -> bytes:
    """The zip archive ``content`` with another text in its member ``name``."""
    import io
    import zipfile

    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for member in old.namelist():
            new.writestr(member, text if member == name else old.read(member))
    return out.getvalue()


def test_no_customers_give_no_clusters(spark, scratch):
    write_table(spark, scratch, "order_lines", [LINE[:6] + (None, "France")], LINE_SCHEMA)
    features = jobs.rfm_kmeans_segments(spark, scratch)
    assert features.count() == 0 and features.columns[:2] == ["customer_id", "cluster"] and set(clustering.FEATURES) <= set(features.columns)


def test_an_order_split_over_two_batches_counts_once(spark, scratch):
    store = os.path.join(scratch, "store")
    columns = "event_id long, customer_id string, invoice string, invoice_ts timestamp_ntz, revenue decimal(23,3)"
    day = dt.datetime(2023, 1, 2)
    history = spark.createDataFrame([(0, "1", "A", day, Decimal(5))], columns)
    start = spark.createDataFrame(
        [("1", day.date(), 0, 1, Decimal(5), "active")],
        "customer_id string, last_purchase_date date, recency_days int, n_orders long, revenue decimal(38,3), segment string",
    )
    customer_store.create(start, store)
    for event in (1, 2, 2):
        customer_store.apply_batch(spark, store, history, spark.createDataFrame([(event, "1", "B", day, Decimal(1))], columns))
    row = customer_store.current(spark, store).first()
    assert (row.n_orders, row.revenue) == (2, Decimal(7))
