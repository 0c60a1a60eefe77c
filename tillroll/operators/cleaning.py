"""Deduplication, cleaning rules and the valid-sales table.

Cleaning happens in a fixed order: exact repeats are dropped first, then every
distinct line is tested against the rules. A line breaking any rule is set aside
with all its reasons; the others are valid sales with their analysis fields.
The two outputs are exact complements, so the ledger always balances.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    country_key,
    breaks_any_rule,
    hour_of,
    invoice_key,
    is_cancelled,
    product_key,
    reasons_column,
    revenue_of,
    rule_columns,
    weekday_of,
    year_month_of,
)
from tillroll.operators.spreading import spread, tasks_for
from tillroll.schema import LINE_FIELDS


def _together(lines: DataFrame, n_lines: int | None = None, keys: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Bring identical lines together before they are combined.

    Most lines have no copy, so combining them while the files are read would keep nearly every line of a
    file's part in memory, or spill it, and save no shuffling. A task after the shuffle holds only its own share,
    which stays the same size as the history grows. ``n_lines`` is about the number of lines; without it they are
    counted, which for stored Parquet reads only the files' footers. Lines are dealt by ``keys``.
    """
    n_tasks = tasks_for(lines.sparkSession, lines.count() if n_lines is None else n_lines, apart=True)
    return lines.repartition(*keys) if n_tasks is None else lines.repartition(n_tasks, *keys)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per group of identical lines (NULL equals NULL) with ``n_copies``."""
    return _together(raw).groupBy(*LINE_FIELDS).agg(F.count(F.lit(1)).alias("n_copies"))


def drop_exact_duplicates(raw: DataFrame, keys: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Keep one copy of lines equal in all eight source columns.

    Lines that agree in ``keys`` stay in one task, so grouping by these columns afterwards needs no other shuffle.
    Few lines should share the same values there.
    """
    return _together(raw.select(*LINE_FIELDS), keys=keys).dropDuplicates()


def flag_cancelled(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Add ``is_cancelled``: the trimmed invoice starts with ``prefix``, any case."""
    return lines.withColumn("is_cancelled", is_cancelled(prefix))


def flag_non_positive_quantity(lines: DataFrame) -> DataFrame:
    """Add ``is_non_positive_quantity``; zero counts, NULL stays NULL."""
    return lines.withColumn("is_non_positive_quantity", F.col("quantity") <= 0)


def flag_non_positive_price(lines: DataFrame) -> DataFrame:
    """Add ``is_non_positive_price``; zero counts, NULL stays NULL."""
    return lines.withColumn("is_non_positive_price", F.col("unit_price") <= 0)


def with_reasons(lines: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``reasons``: names of the broken rules in rule order, empty if none."""
    return lines.withColumn("reasons", reasons_column(rules or rule_columns()))


def anomalous_lines(lines: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Lines breaking at least one rule, each once, with every broken rule."""
    return with_reasons(lines, rules).filter(F.size("reasons") > 0)


def with_sale_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns and line fields, plus revenue (exact), year_month, ISO weekday and hour."""
    return lines.select(
        *keep,
        *LINE_FIELDS,
        revenue_of().alias("revenue"),
        year_month_of().alias("year_month"),
        weekday_of().alias("weekday"),
        hour_of().alias("hour"),
    )


def valid_lines(lines: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Lines breaking no rule: the exact complement of :func:`anomalous_lines`."""
    return lines.filter(~breaks_any_rule(rules))


def valid_sales(lines: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Valid lines with their analysis fields; lines without a customer are kept."""
    return with_sale_fields(valid_lines(lines, rules))


def clean(raw: DataFrame, rules: Mapping[str, Column] | None = None, keys: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Raw lines to valid sales: deduplicate, then drop rule breakers; ``keys`` as in :func:`drop_exact_duplicates`."""
    return valid_sales(drop_exact_duplicates(raw, keys), rules)


def merchandise_only(sales: DataFrame, fee_codes: DataFrame) -> DataFrame:
    """Valid sales of ordinary products: fee codes (any case or padding) and NULL codes removed.

    ``fee_codes`` is a small code list; the planner broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    fees = fee_codes.select(F.upper(F.col("stock_code")).alias("_fee_code")).dropDuplicates()
    keyed = sales.filter(F.col("stock_code").isNotNull()).withColumn("_product", product_key())
    return keyed.join(fees, keyed["_product"] == fees["_fee_code"], "left_anti").drop("_product")


def identified_only(sales: DataFrame) -> DataFrame:
    """Valid sales that carry a customer id; blank ids still count as customers."""
    return sales.filter(F.col("customer_id").isNotNull())


def pool_sources(sources: Mapping[str, DataFrame], n_lines: int | None = None) -> DataFrame:
    """One row per distinct line of all ``sources``, with ``sources``: the names of those that hold it, in their order.

    Copies are combined whichever source they come from, so loading one twice changes nothing. ``n_lines`` is
    about the number of lines in all sources; without it they are counted, which parses them once more.
    """
    tagged = [df.select(*LINE_FIELDS, *(F.lit(name == other).alias(f"_in_{other}") for other in sources)) for name, df in sources.items()]
    pool = reduce(DataFrame.unionByName, tagged)
    held = _together(pool, n_lines).groupBy(*LINE_FIELDS).agg(*(F.bool_or(f"_in_{name}").alias(f"_in_{name}") for name in sources))
    names = F.array_compact(F.array(*(F.when(F.col(f"_in_{name}"), F.lit(name)) for name in sources)))
    return held.select(*LINE_FIELDS, names.alias("sources"))


# The time that a till without a set clock prints.
RESET_TIME = "2000-01-01 00:00:00"


def repair_invoice_fields(lines: DataFrame) -> DataFrame:
    """Add ``full_customer_id``, ``full_invoice_ts`` and ``full_country``, restored from the invoice's other lines.

    A value that is missing (NULL, or the till's reset time) is taken from the lines of the same invoice if
    they all agree on it. Values present are kept as they are. Only one row per invoice is joined back.
    ``lines`` are read three times, once only to count them, and should be stored.
    """
    reset = F.lit(RESET_TIME).cast("timestamp_ntz")
    present = {"customer_id": F.col("customer_id"), "invoice_ts": F.nullif("invoice_ts", reset), "country": country_key()}
    invoices = lines.filter(F.col("invoice").isNotNull()).groupBy(invoice_key().alias("_invoice")).agg(
        *(F.when(F.min(value).eqNullSafe(F.max(value)), F.min(value)).alias(f"_{name}") for name, value in present.items())
    )
    full = {
        "customer_id": F.coalesce("customer_id", "_customer_id"),
        "invoice_ts": F.coalesce(present["invoice_ts"], F.col("_invoice_ts"), F.col("invoice_ts")),
        "country": F.coalesce("country", "_country"),
    }
    dealt = spread(lines.select(*LINE_FIELDS), tasks_for(lines.sparkSession, lines.count()), invoice_key())
    joined = dealt.join(invoices, invoice_key() == F.col("_invoice"), "left")
    return joined.select(*LINE_FIELDS, *(value.alias(f"full_{name}") for name, value in full.items()))
