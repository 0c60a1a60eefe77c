"""The order-line data model shared by every job.

An order line is one row of a till export. There is no key: the same line can be
stored twice, so "distinct line" means one copy per group of rows equal in all
eight source columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight source columns of an order line, in schema order.
LINE_FIELDS: tuple[str, ...] = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

MONEY = T.DecimalType(12, 3)
REVENUE = T.DecimalType(23, 3)
TOTAL = T.DecimalType(38, 3)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", MONEY),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Till-feed messages: a message id, its landing time, then the eight line fields.
FEED_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())]
    + list(LINE_SCHEMA.fields)
)

# Names of the cleaning rules, in the order reasons are listed.
RULE_NAMES: tuple[str, ...] = (
    "cancelled",
    "non_positive_quantity",
    "non_positive_price",
    "missing_required",
)

# Fields a valid sale adds to the eight source values.
DERIVED_FIELDS: tuple[str, ...] = ("revenue", "year_month", "weekday", "hour")

# The activity segments of a customer, tried in order: (name, most days since the last purchase).
DEFAULT_TIERS: tuple[tuple[str, int | None], ...] = (
    ("active", 90),
    ("at_risk", 180),
    ("dormant", None),
)

# Landed CSV export text: one row per physical line of a file.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
