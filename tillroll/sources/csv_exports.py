"""Branch CSV exports, landed as one table row per physical line of each file.

Every file names its own columns in its first line, in any order and spelling
(``Invoice Ts``, `` INVOICE_TS ``, ``invoice_ts`` are one field). Parsing is
done with built-in column functions only:

1. the header line of each file becomes an array of normalised field names;
2. every data line is joined to its file's header on ``file_name`` (a small
   table per file, broadcast by adaptive execution when its measured size
   allows, otherwise a shuffle join with skewed files split);
3. a line is checked against a CSV grammar (plain fields without quotes, or
   double-quoted fields with doubled quotes inside), split into its fields,
   and each field is picked by its header position and typed. A value that
   does not parse becomes NULL and the line is kept for cleaning.

Each data line ends in exactly one of four states -- parsed, rejected for a
missing header column, malformed, or blank -- so lines are never lost silently.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import strip
from tillroll.schema import LINE_FIELDS, MONEY

# A CSV field: double-quoted (doubled quotes inside), or plain without quotes or commas.
# Possessive repeats take long text in one step instead of one stack frame per character.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# A whole line of such fields.
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# One field with the comma before it, for splitting a line with a comma put in front, so that
# every match is at least one character long and an empty first field is not skipped.
_EACH_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

_INTEGER = r"^-?[0-9]+$"
_PRICE = r"^-?[0-9]+(\.[0-9]{1,3})?$"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

PARSED = "parsed"
MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"
BLANK = "blank"
HEADER = "header"


def _fields(line: Column) -> Column:
    """The raw fields of a well-formed line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_EACH_FIELD), 1)


def _unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner ones; an empty value is NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != "", value)


def _normalise_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(strip(name)), " ", "_")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header field names (normalised) and the required fields it lacks."""
    head = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.transform(_fields(F.col("line")), lambda f: _normalise_name(_unquote(f))).alias("header"),
    )
    lacking = F.array_compact(
        F.array(*[F.when(~F.coalesce(F.array_contains("header", name), F.lit(False)), F.lit(name)) for name in LINE_FIELDS])
    )
    return head.select(
        "file_name",
        "header",
        F.when(F.size(lacking) > 0, F.array_join(lacking, ",")).alias("missing"),
    )


def _typed(value: Column, name: str) -> Column:
    if name == "quantity":
        return F.when(value.rlike(_INTEGER), value.try_cast("int"))
    if name == "unit_price":
        return F.when(value.rlike(_PRICE), value.try_cast(MONEY))
    if name == "invoice_ts":
        part = [F.regexp_extract(value, _TIME, i).cast("int") for i in range(1, 7)]
        return F.when(value.rlike(_TIME), F.try_make_timestamp_ntz(*part))
    if name == "customer_id":
        return F.regexp_replace(value, r"\.0$", "")
    return value


def classify(lines: DataFrame) -> DataFrame:
    """Every csv line with its ``status``, the file's ``missing`` fields and, when parsed, the eight typed values."""
    joined = lines.join(headers(lines), "file_name", "left")
    fields = _fields(F.col("line"))
    well_formed = F.col("line").rlike(_LINE) & (F.size(fields) == F.size("header"))
    status = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(strip(F.col("line")) == "", F.lit(BLANK))
        .when(F.col("missing").isNotNull() | F.col("header").isNull(), F.lit(MISSING_COLUMN))
        .when(~well_formed, F.lit(MALFORMED))
        .otherwise(F.lit(PARSED))
    )
    staged = joined.withColumn("status", status).withColumn("_fields", F.when(F.col("status") == PARSED, fields))
    values = []
    for name in LINE_FIELDS:
        raw = _unquote(F.element_at("_fields", F.array_position("header", F.lit(name)).cast("int")))
        values.append(F.when(F.col("status") == PARSED, _typed(raw, name)).alias(name))
    return staged.select("file_name", "line_no", "line", "status", "missing", *values)


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Order lines from the parsed csv lines, keyed by file and line number."""
    return classified.filter(F.col("status") == PARSED).select("file_name", "line_no", *LINE_FIELDS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Data lines that gave no order line, with the reason and, for header problems, the lacking fields."""
    rejected = classified.filter(F.col("status").isin(MISSING_COLUMN, MALFORMED))
    return rejected.select(
        "file_name",
        "line_no",
        F.col("status").alias("reason"),
        F.when(F.col("status") == MISSING_COLUMN, F.col("missing")).alias("missing"),
        "line",
    )


def file_inventory(classified: DataFrame) -> DataFrame:
    """One row per file: lines, whether the header is usable, and how its lines were used."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("status") == HEADER, F.lit(1)).otherwise(F.lit(0))).alias("_has_header"),
        F.max(F.when(F.col("status") == HEADER, F.col("missing"))).alias("missing"),
        F.count_if(F.col("status") == PARSED).alias("n_parsed"),
        F.count_if(F.col("status").isin(MISSING_COLUMN, MALFORMED)).alias("n_rejected"),
        F.count_if(F.col("status") == BLANK).alias("n_blank"),
    ).select(
        "file_name",
        "n_lines",
        ((F.col("_has_header") == 1) & F.col("missing").isNull()).alias("header_ok"),
        "missing",
        "n_parsed",
        "n_rejected",
        "n_blank",
    )


def ingest(lines: DataFrame, out: str) -> dict[str, str]:
    """Classify every csv line once, then store parsed lines and quarantine rejects under ``out``."""
    spark = lines.sparkSession
    paths = {name: posixpath.join(out, name) for name in ("classified", "lines", "rejects")}
    classify(lines).write.mode("overwrite").parquet(paths["classified"])
    classified = spark.read.parquet(paths["classified"])
    parsed_lines(classified).write.mode("overwrite").parquet(paths["lines"])
    rejected_lines(classified).write.mode("overwrite").parquet(paths["rejects"])
    return paths
