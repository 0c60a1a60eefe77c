"""Column expressions used across the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import TOTAL

# Characters removed from the edges of keys: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def country_key(c: str | Column = "country") -> Column:
    """Country as reported: surrounding white space removed, case kept."""
    return strip(c)


def product_key(c: str | Column = "stock_code") -> Column:
    """Product code: surrounding white space removed, upper-cased."""
    return F.upper(strip(c))


def invoice_key(c: str | Column = "invoice") -> Column:
    """Invoice number with surrounding white space removed, case kept."""
    return strip(c)


def canonical_text(c: str | Column, case: str = "lower") -> Column:
    """Edges trimmed, inner runs of white space made one space, then lower- or upper-cased."""
    squeezed = F.regexp_replace(strip(c), r"\s+", " ")
    return F.lower(squeezed) if case == "lower" else F.upper(squeezed)


def is_cancelled(prefix: str = "C", c: str | Column = "invoice") -> Column:
    """True when the trimmed invoice starts with ``prefix`` in any case; NULL for a NULL invoice."""
    return F.upper(strip(c)).startswith(prefix.upper())


def rule_columns(prefix: str = "C") -> dict[str, Column]:
    """The cleaning rules, in reason order, each a predicate that is never NULL.

    A comparison with NULL breaks no rule, so every rule is coalesced to false;
    NULL required values are caught by ``missing_required`` instead.
    """
    return {
        "cancelled": F.coalesce(is_cancelled(prefix), F.lit(False)),
        "non_positive_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
        "non_positive_price": F.coalesce(F.col("unit_price") <= 0, F.lit(False)),
        "missing_required": (
            F.col("invoice").isNull()
            | F.col("quantity").isNull()
            | F.col("unit_price").isNull()
            | F.col("invoice_ts").isNull()
        ),
    }


def breaks_any_rule(rules: Mapping[str, Column] | None = None) -> Column:
    """True when a line breaks at least one of ``rules``, by default the cleaning rules; never NULL."""
    return reduce(or_, (rules or rule_columns()).values(), F.lit(False))


def reasons_column(rules: Mapping[str, Column]) -> Column:
    """Names of the broken rules, in rule order; empty when none is broken."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))


def revenue_of(q: str | Column = "quantity", p: str | Column = "unit_price") -> Column:
    """Exact line value: INT x DECIMAL(12,3) gives DECIMAL(23,3)."""
    return _col(q) * _col(p)


def year_month_of(ts: str | Column = "invoice_ts") -> Column:
    """'yyyy-MM' of a zone-less time, taken from its calendar date so no session time zone applies."""
    return F.date_format(F.to_date(_col(ts)), "yyyy-MM")


def weekday_of(ts: str | Column = "invoice_ts") -> Column:
    """ISO weekday: Monday is 1, Sunday is 7."""
    return F.weekday(_col(ts)) + 1


def hour_of(ts: str | Column = "invoice_ts") -> Column:
    return F.hour(_col(ts))


def month_start(year_month: str | Column) -> Column:
    """First day of a 'yyyy-MM' month, as a DATE."""
    return F.to_date(F.concat(_col(year_month), F.lit("-01")))


def to_decimal_total(c: str | Column) -> Column:
    """Widen an exact money sum to the reporting type DECIMAL(38,3)."""
    return _col(c).cast(TOTAL)
