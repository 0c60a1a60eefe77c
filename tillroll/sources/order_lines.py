"""Reading the stored line history under its declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schema import LINE_SCHEMA


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it under another type."""


def sql_type_name(dt: T.DataType) -> str:
    """A Spark SQL type in upper-case notation, such as ``DECIMAL(12,3)``."""
    return dt.simpleString().upper()


def schema_findings(stored: T.StructType, declared: T.StructType = LINE_SCHEMA) -> list[tuple]:
    """One tuple per declared column: (position, name, expected, found, status).

    Names match ignoring case; extra stored columns are not listed.
    """
    by_name = {f.name.lower(): f for f in stored.fields}
    rows = []
    for pos, field in enumerate(declared.fields, start=1):
        expected = sql_type_name(field.dataType)
        hit = by_name.get(field.name.lower())
        found = sql_type_name(hit.dataType) if hit is not None else None
        status = "missing" if found is None else ("ok" if found == expected else "mismatch")
        rows.append((pos, field.name, expected, found, status))
    return rows


def check_schema(stored: T.StructType, declared: T.StructType = LINE_SCHEMA) -> None:
    """Raise :class:`SchemaMismatch` naming every missing or mistyped column."""
    bad = [r for r in schema_findings(stored, declared) if r[4] != "ok"]
    if bad:
        detail = "; ".join(
            f"column {name} is missing" if status == "missing" else f"column {name} is {found}, expected {expected}"
            for _, name, expected, found, status in bad
        )
        raise SchemaMismatch(detail)


def check_files(spark: SparkSession, path: str, declared: T.StructType = LINE_SCHEMA, fmt: str = "parquet") -> None:
    """Raise :class:`SchemaMismatch` for any file of the table that lacks a column or has it under another type.

    Spark takes a table's schema from one of its files and reads columns that another lacks as NULL. Only
    the files' footers are read, several at a time.
    """
    files = [unquote(file) for file in spark.read.format(fmt).load(path).inputFiles()]

    def check(file: str) -> None:
        try:
            check_schema(spark.read.format(fmt).option("basePath", path).load(file).schema, declared)
        except SchemaMismatch as mismatch:
            raise SchemaMismatch(f"{mismatch} in {file}") from None

    if len(files) > 1:
        with ThreadPoolExecutor(32) as pool:
            for _ in pool.map(check, files):
                pass


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """The schema written in the files' footers; no row is read."""
    return spark.read.format(fmt).load(path).schema


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored line under the eight-column schema, repeats kept.

    Every file's footer schema is checked first, so a missing or mistyped column fails the
    job with its name instead of silently reading as NULL. The read itself uses the
    declared schema, so nothing is inferred from the data and extra columns are
    pruned at the scan.
    """
    return read_declared(spark, path, LINE_SCHEMA, fmt)


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table under ``schema`` after checking the schema in the footer of each of its files.

    Stored names may differ in case.
    """
    check_files(spark, path, schema, fmt)
    check_schema(stored_schema(spark, path, fmt), schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def schema_check(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per required column with the stored type and an ok/missing/mismatch status."""
    rows = schema_findings(stored_schema(spark, path, fmt))
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


__all__ = [
    "LINE_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "read_declared",
    "read_order_lines",
    "schema_check",
    "schema_findings",
    "sql_type_name",
    "stored_schema",
]
