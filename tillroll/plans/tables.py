"""Where the jobs find their input tables.

Every job takes a folder holding one Parquet dataset per table
(``order_lines.parquet``, ``fee_codes.parquet``, ...). Nothing is cached or
collected here: each loader returns a lazy plan, so Spark prunes columns and
pushes filters into the scan of whatever report is finally asked for.
Those of distinct lines first count the stored ones, which reads only the files' footers.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import (
    clean,
    distinct_lines,
    drop_exact_duplicates,
    identified_only,
    merchandise_only,
)
from tillroll.schema import CSV_LINE_SCHEMA, FEED_SCHEMA, LINE_FIELDS
from tillroll.sources.order_lines import read_declared, read_order_lines


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``tables``."""
    return posixpath.join(tables.rstrip("/"), f"{name}.parquet")


def raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The stored line history under the declared schema."""
    return read_order_lines(spark, table_path(tables, "order_lines"))


def fee_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The non-merchandise codes (postage, manual entries, bank charges, fees)."""
    return spark.read.parquet(table_path(tables, "fee_codes"))


def line_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The till feed as a table: every delivered message, redeliveries included."""
    return read_declared(spark, table_path(tables, "line_feed"), FEED_SCHEMA)


def csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Physical lines of landed branch CSV exports: file name, line number, text."""
    return read_declared(spark, table_path(tables, "csv_lines"), CSV_LINE_SCHEMA)


def workbook_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed spreadsheet files as a binary file listing gives them (path, time, length, content)."""
    return spark.read.parquet(table_path(tables, "workbook_files"))


def deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct stored line, with its number of copies."""
    return distinct_lines(raw_lines(spark, tables))


def distinct(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct stored line, the eight source columns only."""
    return drop_exact_duplicates(raw_lines(spark, tables))


def valid_sales(spark: SparkSession, tables: str, keys: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Valid sales derived from the raw history (deduplicated, rule breakers removed).

    Those that agree in ``keys`` are in one task, for reports that group by these columns first.
    """
    return clean(raw_lines(spark, tables), keys=keys)


def merchandise(spark: SparkSession, tables: str, keys: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Valid sales of ordinary products; ``keys`` as in :func:`valid_sales`."""
    return merchandise_only(valid_sales(spark, tables, keys), fee_codes(spark, tables))


def identified(spark: SparkSession, tables: str) -> DataFrame:
    """Valid sales that carry a customer id."""
    return identified_only(valid_sales(spark, tables))
