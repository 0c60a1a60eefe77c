"""Plain-SQL statements of what the reports return, for cross-checking.

Each constant is one report written as standard SQL over the input tables
(``order_lines``, ``fee_codes``, ``line_feed``, ``csv_lines``) registered as
views under those names. They are slow, single-engine definitions: the Spark
jobs in :mod:`tillroll.plans.jobs` must return the same rows, and the tests
run both on small tables and compare. The dialect is DuckDB's.
"""

from __future__ import annotations

_LINE = "invoice, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"

# Distinct lines with copy counts, rule flags and the valid sales derived from them.
_CLEANING = f"""
distinct_lines AS (
  SELECT {_LINE}, count(*) AS n_copies FROM order_lines GROUP BY ALL
),
flagged AS (
  SELECT *,
    coalesce(upper(trim(invoice)) LIKE 'C%', false) AS r_cancelled,
    coalesce(quantity <= 0, false) AS r_quantity,
    coalesce(unit_price <= 0, false) AS r_price,
    (invoice IS NULL OR quantity IS NULL OR unit_price IS NULL OR invoice_ts IS NULL) AS r_missing
  FROM distinct_lines
),
valid_sales AS (
  SELECT {_LINE},
    quantity * unit_price AS revenue,
    strftime(invoice_ts, '%Y-%m') AS year_month,
    CAST(isodow(invoice_ts) AS INTEGER) AS weekday,
    CAST(hour(invoice_ts) AS INTEGER) AS hour
  FROM flagged WHERE NOT (r_cancelled OR r_quantity OR r_price OR r_missing)
),
merchandise AS (
  SELECT * FROM valid_sales
  WHERE stock_code IS NOT NULL
    AND upper(trim(stock_code)) NOT IN (SELECT upper(stock_code) FROM fee_codes)
),
identified AS (
  SELECT * FROM valid_sales WHERE customer_id IS NOT NULL
),
last_sale AS (
  SELECT max(CAST(invoice_ts AS DATE)) AS as_of FROM valid_sales
),
customer_metrics AS (
  SELECT customer_id,
    max(CAST(invoice_ts AS DATE)) AS last_purchase_date,
    CAST(datediff('day', max(CAST(invoice_ts AS DATE)), (SELECT as_of FROM last_sale)) AS INTEGER) AS recency_days,
    count(DISTINCT invoice) AS n_orders,
    CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
  FROM identified GROUP BY customer_id
),
segments AS (
  SELECT *, CASE WHEN recency_days <= 90 THEN 'active' WHEN recency_days <= 180 THEN 'at_risk'
                 ELSE 'dormant' END AS segment
  FROM customer_metrics
),
monthly AS (
  SELECT year_month, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
    count(DISTINCT invoice) AS n_orders, count(DISTINCT customer_id) AS n_customers
  FROM valid_sales GROUP BY year_month
),
country_sales AS (
  SELECT trim(country) AS country, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
    count(DISTINCT invoice) AS n_orders, count(DISTINCT customer_id) AS n_customers
  FROM valid_sales GROUP BY trim(country)
),
product_sales AS (
  SELECT upper(trim(stock_code)) AS stock_code, min(description) AS description,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
    count(DISTINCT invoice) AS n_orders, count(DISTINCT customer_id) AS n_customers
  FROM merchandise GROUP BY upper(trim(stock_code))
),
sale_dates AS (
  SELECT year_month, CAST(invoice_ts AS DATE) AS d FROM valid_sales
),
month_completeness AS (
  SELECT year_month, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS n_trading_days,
    (min(month_first) < (SELECT min(d) FROM sale_dates)
      OR last_day(min(month_first)) > (SELECT max(d) FROM sale_dates)) AS is_partial
  FROM (SELECT year_month, d, CAST(year_month || '-01' AS DATE) AS month_first FROM sale_dates)
  GROUP BY year_month
)
"""


def _with(body: str) -> str:
    return f"WITH {_CLEANING.strip()}\n{body.strip()}\n"


READ_ORDER_LINES = f"SELECT {_LINE} FROM order_lines"

DATASET_OVERVIEW = """
SELECT count(*) AS n_lines, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
  count(DISTINCT trim(country)) AS n_countries
FROM order_lines
"""

MISSING_VALUES = """
SELECT column_name, n_missing, CASE WHEN n > 0 THEN n_missing / n END AS missing_share
FROM (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE invoice IS NULL) AS invoice,
    count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
    count(*) FILTER (WHERE description IS NULL) AS description,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity,
    count(*) FILTER (WHERE invoice_ts IS NULL) AS invoice_ts,
    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE country IS NULL) AS country
  FROM order_lines
) UNPIVOT (n_missing FOR column_name IN
  (invoice, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country))
"""

DUPLICATE_REPORT = _with("""
SELECT count(*) FILTER (WHERE n_copies > 1) AS n_groups,
  coalesce(sum(n_copies - 1), 0) AS n_surplus
FROM distinct_lines
""")

DISTINCT_LINES = _with("SELECT * FROM distinct_lines")

CHECK_RAW_LINES = _with("""
SELECT coalesce(sum(n_copies), 0) AS n_lines, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
  count(DISTINCT trim(country)) AS n_countries,
  count(*) FILTER (WHERE n_copies > 1) AS n_duplicate_groups,
  coalesce(sum(n_copies - 1), 0) AS n_surplus_copies,
  coalesce(sum(n_copies) FILTER (WHERE invoice IS NULL OR stock_code IS NULL OR description IS NULL
    OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL OR customer_id IS NULL
    OR country IS NULL), 0) AS n_lines_with_null,
  count(DISTINCT customer_id) AS n_customers
FROM distinct_lines
""")

ANOMALY_COUNTS = _with("""
SELECT 'cancelled' AS reason, count(*) FILTER (WHERE r_cancelled) AS n_lines FROM flagged
UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE r_quantity) FROM flagged
UNION ALL SELECT 'non_positive_price', count(*) FILTER (WHERE r_price) FROM flagged
UNION ALL SELECT 'missing_required', count(*) FILTER (WHERE r_missing) FROM flagged
""")

CLEANING_LEDGER = _with("""
SELECT coalesce(sum(n_copies), 0) AS n_raw, coalesce(sum(n_copies - 1), 0) AS n_duplicate,
  count(*) FILTER (WHERE r_cancelled OR r_quantity OR r_price OR r_missing) AS n_anomalous,
  count(*) FILTER (WHERE NOT (r_cancelled OR r_quantity OR r_price OR r_missing)) AS n_valid
FROM flagged
""")

ANOMALOUS_LINES = _with(f"""
SELECT {_LINE},
  list_filter([CASE WHEN r_cancelled THEN 'cancelled' END,
               CASE WHEN r_quantity THEN 'non_positive_quantity' END,
               CASE WHEN r_price THEN 'non_positive_price' END,
               CASE WHEN r_missing THEN 'missing_required' END], lambda x: x IS NOT NULL) AS reasons
FROM flagged WHERE r_cancelled OR r_quantity OR r_price OR r_missing
""")

CLEAN_RAW_LINES = _with("SELECT * FROM valid_sales")

REFRESH_MONTH_PARTITION = _with("SELECT * FROM valid_sales WHERE year_month = '2023-11'")

NEAR_DUPLICATE_LINES = _with("""
SELECT invoice, stock_code, description, invoice_ts, unit_price, customer_id, country,
  count(*) AS n_variants, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM distinct_lines
GROUP BY invoice, stock_code, description, invoice_ts, unit_price, customer_id, country
HAVING count(*) >= 2
""")

FLAG_CANCELLED = _with(f"SELECT {_LINE}, upper(trim(invoice)) LIKE 'C%' AS is_cancelled FROM distinct_lines")

FLAG_NON_POSITIVE_QUANTITY = _with(f"SELECT {_LINE}, quantity <= 0 AS is_non_positive_quantity FROM distinct_lines")

FLAG_NON_POSITIVE_PRICE = _with(f"SELECT {_LINE}, unit_price <= 0 AS is_non_positive_price FROM distinct_lines")

MERCHANDISE_LINES = _with("SELECT * FROM merchandise")

IDENTIFIED_LINES = _with("SELECT * FROM identified")

DESCRIPTION_CONFLICTS = _with("""
SELECT upper(trim(stock_code)) AS stock_code, count(DISTINCT description) AS n_descriptions,
  count(DISTINCT upper(regexp_replace(trim(description), '\\s+', ' ', 'g'))) AS n_normalized,
  count(*) AS n_lines
FROM distinct_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY upper(trim(stock_code)) HAVING count(DISTINCT description) >= 2
""")

INVOICE_CONSISTENCY = _with("""
SELECT trim(invoice) AS invoice, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
  count(DISTINCT trim(country)) AS n_countries, count(DISTINCT invoice_ts) AS n_timestamps
FROM distinct_lines WHERE invoice IS NOT NULL GROUP BY trim(invoice)
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT trim(country)) > 1 OR count(DISTINCT invoice_ts) > 1
""")

PRICE_VARIATION = _with("""
SELECT upper(trim(stock_code)) AS stock_code, count(*) AS n_lines, count(DISTINCT unit_price) AS n_prices,
  min(unit_price) AS min_price, max(unit_price) AS max_price,
  CAST(max(unit_price) AS DOUBLE) / CAST(min(unit_price) AS DOUBLE) AS price_ratio
FROM merchandise GROUP BY upper(trim(stock_code))
""")

PRODUCT_CATALOG = _with("""
SELECT upper(trim(stock_code)) AS stock_code, min(description) AS description,
  count(DISTINCT description) AS n_descriptions, min(invoice_ts) AS first_sold_ts,
  max(invoice_ts) AS last_sold_ts, count(*) AS n_lines
FROM merchandise GROUP BY upper(trim(stock_code))
""")

COUNTRY_VARIANTS = """
SELECT lower(regexp_replace(trim(country), '\\s+', ' ', 'g')) AS canonical,
  count(DISTINCT country) AS n_spellings, count(*) AS n_lines
FROM order_lines WHERE country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""

SALES_KPIS = _with("""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,3)) AS revenue, count(DISTINCT invoice) AS n_orders,
  count(DISTINCT customer_id) AS n_customers,
  CASE WHEN count(DISTINCT invoice) > 0 THEN CAST(sum(revenue) AS DOUBLE) / count(DISTINCT invoice) END
    AS avg_order_value
FROM valid_sales
""")

MONTHLY_SALES = _with("SELECT * FROM monthly")

COUNTRY_SALES = _with("SELECT * FROM country_sales")

PRODUCT_SALES = _with("SELECT * FROM product_sales")


def _measures_by(key: str) -> str:
    return _with(f"""
SELECT {key}, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, count(DISTINCT invoice) AS n_orders,
  count(DISTINCT customer_id) AS n_customers
FROM valid_sales GROUP BY {key}
""")


WEEKDAY_SALES = _measures_by("weekday")

HOURLY_SALES = _measures_by("hour")

MONTHLY_CHANGE = _with("""
SELECT m.year_month, m.revenue, m.n_orders, m.n_customers,
  m.revenue - p.revenue AS revenue_change,
  CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
    AS revenue_growth,
  m.n_orders - p.n_orders AS n_orders_change,
  CASE WHEN p.n_orders <> 0 THEN (m.n_orders - p.n_orders) / p.n_orders END AS n_orders_growth,
  m.n_customers - p.n_customers AS n_customers_change,
  CASE WHEN p.n_customers <> 0 THEN (m.n_customers - p.n_customers) / p.n_customers END AS n_customers_growth
FROM monthly m LEFT JOIN monthly p
  ON p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""")

COUNTRY_REVENUE_SHARE = _with("""
SELECT country, revenue,
  CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
    AS revenue_share
FROM country_sales
""")

MONTH_COMPLETENESS = _with("SELECT * FROM month_completeness")

TOP_MONTHS = _with("""
SELECT CAST(row_number() OVER (ORDER BY m.revenue DESC, m.year_month) AS INTEGER) AS rank,
  m.year_month, m.revenue, m.n_orders, m.n_customers, c.is_partial
FROM monthly m JOIN month_completeness c USING (year_month)
ORDER BY m.revenue DESC, m.year_month LIMIT 3
""")

TOP_MARKETS = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
  country, revenue, n_orders, n_customers,
  CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
    AS revenue_share
FROM country_sales
ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 10
""")

TOP_PRODUCTS = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank,
  stock_code, description, units, revenue, n_orders, n_customers
FROM product_sales ORDER BY revenue DESC, stock_code LIMIT 10
""")

CUSTOMER_METRICS = _with("SELECT * FROM customer_metrics")

SEGMENT_CUSTOMERS = _with("SELECT * FROM segments")

SEGMENT_SUMMARY = _with("""
SELECT segment, count(*) AS n_customers, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  CASE WHEN sum(sum(revenue)) OVER () <> 0
    THEN CAST(sum(revenue) AS DOUBLE) / CAST(sum(sum(revenue)) OVER () AS DOUBLE) END AS revenue_share
FROM segments GROUP BY segment
""")

CUSTOMER_COVERAGE = _with("""
SELECT customer_id IS NOT NULL AS is_identified, count(*) AS n_lines,
  CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  CASE WHEN sum(sum(revenue)) OVER () <> 0
    THEN CAST(sum(revenue) AS DOUBLE) / CAST(sum(sum(revenue)) OVER () AS DOUBLE) END AS revenue_share
FROM valid_sales GROUP BY 1
""")

RFM_SCORES = _with("""
SELECT customer_id, recency_days, n_orders, revenue,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - count(*) OVER (PARTITION BY recency_days)) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY n_orders RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - count(*) OVER (PARTITION BY n_orders)) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY revenue RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - count(*) OVER (PARTITION BY revenue)) / count(*) OVER ()) AS INTEGER) AS m_score
FROM customer_metrics
""")

RFM_SCORES = f"SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM ({RFM_SCORES})"

MONTHLY_NEW_CUSTOMERS = _with("""
SELECT year_month, count(*) AS n_customers, count(*) FILTER (WHERE year_month = first_month) AS n_new,
  count(*) FILTER (WHERE year_month <> first_month) AS n_returning,
  CAST(coalesce(sum(revenue) FILTER (WHERE year_month = first_month), 0) AS DECIMAL(38,3)) AS new_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE year_month <> first_month), 0) AS DECIMAL(38,3)) AS returning_revenue
FROM (
  SELECT customer_id, year_month, sum(revenue) AS revenue,
    min(year_month) OVER (PARTITION BY customer_id) AS first_month
  FROM identified GROUP BY customer_id, year_month
) GROUP BY year_month
""")

COHORT_RETENTION = _with("""
SELECT cohort_month, month_offset, cohort_size, n_active, n_active / cohort_size AS retention
FROM (
  SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS n_active,
    max(count(DISTINCT customer_id) FILTER (WHERE month_offset = 0)) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM (
    SELECT customer_id, min(year_month) OVER (PARTITION BY customer_id) AS cohort_month,
      CAST(datediff('month', CAST(min(year_month) OVER (PARTITION BY customer_id) || '-01' AS DATE),
                    CAST(year_month || '-01' AS DATE)) AS INTEGER) AS month_offset
    FROM identified
  ) GROUP BY cohort_month, month_offset
)
""")

CUSTOMER_ORDER_GAPS = _with("""
SELECT customer_id, count(*) AS n_orders, avg(gap) AS mean_gap_days,
  CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
  SELECT customer_id, order_date,
    datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM (SELECT customer_id, invoice, CAST(min(invoice_ts) AS DATE) AS order_date
        FROM identified GROUP BY customer_id, invoice)
) GROUP BY customer_id
""")

CUSTOMER_REVENUE_CONCENTRATION = _with("""
SELECT count(*) AS n_customers,
  CASE WHEN sum(revenue) <> 0 THEN CAST(sum(revenue) FILTER (WHERE pos <= ceil(0.01 * n)) AS DOUBLE)
    / CAST(sum(revenue) AS DOUBLE) END AS top_1pct_share,
  CASE WHEN sum(revenue) <> 0 THEN CAST(sum(revenue) FILTER (WHERE pos <= ceil(0.1 * n)) AS DOUBLE)
    / CAST(sum(revenue) AS DOUBLE) END AS top_10pct_share,
  coalesce(min(pos) FILTER (WHERE running >= 0.5 * total), 0) AS n_for_half,
  coalesce(min(pos) FILTER (WHERE running >= 0.8 * total), 0) AS n_for_80pct
FROM (
  SELECT revenue, row_number() OVER w AS pos, sum(revenue) OVER w AS running,
    count(*) OVER () AS n, sum(revenue) OVER () AS total
  FROM customer_metrics
  WINDOW w AS (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
""")

TOP_CUSTOMERS = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
  customer_id, revenue, n_orders, last_purchase_date,
  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share
FROM customer_metrics ORDER BY revenue DESC, customer_id LIMIT 10
""")

COUNTRY_MONTHLY_SALES = _with("""
SELECT trim(country) AS country, year_month, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  count(DISTINCT invoice) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM valid_sales GROUP BY trim(country), year_month
""")

PRODUCT_MONTHLY_SALES = _with("""
SELECT upper(trim(stock_code)) AS stock_code, year_month, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, count(DISTINCT invoice) AS n_orders
FROM merchandise GROUP BY upper(trim(stock_code)), year_month
""")

WEEKDAY_HOUR_SALES = _with("""
SELECT weekday, hour, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, count(DISTINCT invoice) AS n_orders,
  count(*) AS n_lines
FROM valid_sales GROUP BY weekday, hour
""")

INVOICE_SUMMARY = _with("""
SELECT invoice, min(invoice_ts) AS first_ts, min(customer_id) AS customer_id, min(trim(country)) AS country,
  count(*) AS n_lines, count(DISTINCT upper(trim(stock_code))) AS n_products,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM valid_sales GROUP BY invoice
""")

DAILY_SALES = _with("""
SELECT CAST(invoice_ts AS DATE) AS sale_date, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  count(DISTINCT invoice) AS n_orders, count(DISTINCT customer_id) AS n_customers, count(*) AS n_lines
FROM valid_sales GROUP BY 1
""")

CUMULATIVE_MONTHLY_REVENUE = _with("""
SELECT year_month, revenue,
  CAST(sum(revenue) OVER (ORDER BY year_month) AS DECIMAL(38,3)) AS running_revenue,
  CAST(sum(revenue) OVER (PARTITION BY left(year_month, 4) ORDER BY year_month) AS DECIMAL(38,3)) AS ytd_revenue
FROM monthly
""")

ROLLING_7DAY_REVENUE = _with("""
SELECT d.sale_date, d.revenue, CAST(sum(w.revenue) AS DECIMAL(38,3)) AS rolling_revenue,
  CAST(count(*) AS INTEGER) AS n_days_with_sales
FROM (SELECT CAST(invoice_ts AS DATE) AS sale_date, sum(revenue) AS revenue FROM valid_sales GROUP BY 1) d
JOIN (SELECT CAST(invoice_ts AS DATE) AS sale_date, sum(revenue) AS revenue FROM valid_sales GROUP BY 1) w
  ON w.sale_date BETWEEN d.sale_date - 6 AND d.sale_date
GROUP BY d.sale_date, d.revenue
""")

COUNTRY_MONTHLY_CHANGE = _with("""
SELECT m.country, m.year_month, m.revenue, m.revenue - p.revenue AS revenue_change,
  CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
    AS revenue_growth
FROM cm m LEFT JOIN cm p ON p.country IS NOT DISTINCT FROM m.country
  AND p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""").replace(
    "\nSELECT m.country",
    ",\ncm AS (SELECT trim(country) AS country, year_month, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue "
    "FROM valid_sales GROUP BY ALL)\nSELECT m.country",
    1,
)

TOP_PRODUCTS_BY_COUNTRY = _with("""
SELECT country, rank, stock_code, units, revenue FROM (
  SELECT trim(country) AS country, upper(trim(stock_code)) AS stock_code, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
    CAST(row_number() OVER (PARTITION BY trim(country) ORDER BY sum(revenue) DESC, upper(trim(stock_code)))
      AS INTEGER) AS rank
  FROM merchandise GROUP BY 1, 2
) WHERE rank <= 10
""")

ABC_PRODUCTS = _with("""
SELECT stock_code, revenue, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
  CASE WHEN CAST(running - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
       WHEN CAST(running - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT stock_code, revenue, sum(revenue) OVER (ORDER BY revenue DESC, stock_code
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running, sum(revenue) OVER () AS total
  FROM product_sales
)
""")

BASKET_STATS_MONTHLY = _with("""
SELECT year_month, count(DISTINCT invoice) AS n_orders,
  count(*) / count(DISTINCT invoice) AS avg_lines_per_order,
  CAST(sum(quantity) AS DOUBLE) / count(DISTINCT invoice) AS avg_units_per_order,
  CAST(sum(revenue) AS DOUBLE) / count(DISTINCT invoice) AS avg_order_value
FROM valid_sales GROUP BY year_month
""")

CANCELLATION_RATES = _with("""
SELECT trim(country) AS country, count(*) AS n_lines, count(*) FILTER (WHERE r_cancelled) AS n_cancelled,
  count(*) FILTER (WHERE r_cancelled) / count(*) AS cancel_share,
  CAST(coalesce(sum(-quantity * unit_price) FILTER (WHERE r_cancelled), 0) AS DECIMAL(38,3)) AS cancelled_value,
  CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE NOT (r_cancelled OR r_quantity OR r_price OR r_missing)), 0)
    AS DECIMAL(38,3)) AS sold_value
FROM flagged GROUP BY trim(country)
""")

RETURNS_BY_PRODUCT = _with("""
SELECT c.stock_code, c.n_cancel_lines, c.units_returned, coalesce(s.units_sold, 0) AS units_sold,
  CASE WHEN coalesce(s.units_sold, 0) <> 0 THEN CAST(c.units_returned AS DOUBLE) / s.units_sold END AS return_rate
FROM (
  SELECT upper(trim(stock_code)) AS stock_code, count(*) AS n_cancel_lines,
    CAST(coalesce(sum(-quantity), 0) AS BIGINT) AS units_returned
  FROM flagged WHERE r_cancelled AND stock_code IS NOT NULL
    AND upper(trim(stock_code)) NOT IN (SELECT upper(stock_code) FROM fee_codes)
  GROUP BY 1
) c LEFT JOIN (
  SELECT upper(trim(stock_code)) AS stock_code, CAST(sum(quantity) AS BIGINT) AS units_sold FROM merchandise GROUP BY 1
) s USING (stock_code)
""")

CANCELLED_VALUE_MONTHLY = _with("""
SELECT c.year_month, c.n_cancel_invoices, c.cancelled_value, m.revenue,
  CASE WHEN m.revenue <> 0 THEN CAST(c.cancelled_value AS DOUBLE) / CAST(m.revenue AS DOUBLE) END AS cancel_ratio
FROM (
  SELECT strftime(invoice_ts, '%Y-%m') AS year_month, count(DISTINCT trim(invoice)) AS n_cancel_invoices,
    CAST(coalesce(sum(-quantity * unit_price), 0) AS DECIMAL(38,3)) AS cancelled_value
  FROM flagged WHERE r_cancelled AND invoice_ts IS NOT NULL GROUP BY 1
) c LEFT JOIN monthly m USING (year_month)
""")

SEGMENT_COUNTRY_SUMMARY = _with("""
SELECT s.segment, trim(i.country) AS country, count(DISTINCT i.customer_id) AS n_customers,
  CAST(sum(i.revenue) AS DECIMAL(38,3)) AS revenue
FROM identified i JOIN segments s USING (customer_id)
GROUP BY s.segment, trim(i.country)
""")

COVERAGE_BY_COUNTRY = _with("""
SELECT trim(country) AS country, count(*) AS n_lines, count(customer_id) AS n_identified_lines,
  CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  CASE WHEN sum(revenue) <> 0 THEN CAST(coalesce(sum(revenue) FILTER (WHERE customer_id IS NOT NULL), 0) AS DOUBLE)
    / CAST(sum(revenue) AS DOUBLE) END AS identified_share
FROM valid_sales GROUP BY trim(country)
""")

CO_PURCHASED_PAIRS = _with("""
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_orders,
  count(*) / (SELECT count(DISTINCT invoice) FROM merchandise) AS support
FROM (SELECT DISTINCT invoice, upper(trim(stock_code)) AS product FROM merchandise) a
JOIN (SELECT DISTINCT invoice, upper(trim(stock_code)) AS product FROM merchandise) b
  ON a.invoice = b.invoice AND a.product < b.product
GROUP BY 1, 2 HAVING count(*) >= 10
""")

# Till-feed reports.
FEED_REDELIVERY_REPORT = f"""
SELECT count(*) AS n_messages, count(DISTINCT event_id) AS n_events,
  (SELECT count(*) FROM (SELECT event_id FROM line_feed GROUP BY event_id HAVING count(*) > 1)) AS n_redelivered_events,
  count(*) - count(DISTINCT event_id) AS n_surplus_messages,
  (SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT event_id, {_LINE} FROM line_feed)
     GROUP BY event_id HAVING count(*) > 1)) AS n_conflicting_events,
  coalesce((SELECT max(date_diff('second', lo, hi)) FROM
     (SELECT min(arrived_at) AS lo, max(arrived_at) AS hi FROM line_feed GROUP BY event_id)), 0)
    AS max_redelivery_seconds
FROM line_feed
"""

_FEED_EVENTS = f"""
events AS (
  SELECT event_id, arrived_at, {_LINE} FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS pos FROM line_feed
  ) WHERE pos = 1
),
feed_flagged AS (
  SELECT *,
    coalesce(upper(trim(invoice)) LIKE 'C%', false) AS r_cancelled,
    coalesce(quantity <= 0, false) AS r_quantity,
    coalesce(unit_price <= 0, false) AS r_price,
    (invoice IS NULL OR quantity IS NULL OR unit_price IS NULL OR invoice_ts IS NULL) AS r_missing
  FROM events
),
feed_sales AS (
  SELECT event_id, arrived_at, {_LINE}, quantity * unit_price AS revenue,
    strftime(invoice_ts, '%Y-%m') AS year_month, CAST(isodow(invoice_ts) AS INTEGER) AS weekday,
    CAST(hour(invoice_ts) AS INTEGER) AS hour
  FROM feed_flagged WHERE NOT (r_cancelled OR r_quantity OR r_price OR r_missing)
)
"""


def _feed(body: str) -> str:
    return f"WITH {_FEED_EVENTS.strip()}\n{body.strip()}\n"


STREAM_CLEAN_FEED = _feed("SELECT * FROM feed_sales")

STREAM_ANOMALOUS_LINES = _feed(f"""
SELECT event_id, arrived_at, {_LINE},
  list_filter([CASE WHEN r_cancelled THEN 'cancelled' END,
               CASE WHEN r_quantity THEN 'non_positive_quantity' END,
               CASE WHEN r_price THEN 'non_positive_price' END,
               CASE WHEN r_missing THEN 'missing_required' END], lambda x: x IS NOT NULL) AS reasons
FROM feed_flagged WHERE r_cancelled OR r_quantity OR r_price OR r_missing
""")

STREAM_MONTHLY_REVENUE = _feed("""
SELECT year_month, count(*) AS n_lines, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  count(DISTINCT invoice) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM feed_sales GROUP BY year_month
""")

STREAM_CUSTOMER_LAST_PURCHASE = _feed("""
SELECT customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
  count(DISTINCT invoice) AS n_orders, count(*) AS n_lines, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM feed_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

STREAM_LATE_LINES = _feed("""
SELECT event_id, arrived_at, invoice_ts, CAST(floor(epoch(arrived_at - invoice_ts)) AS BIGINT) AS lateness_seconds,
  invoice, stock_code, customer_id, country
FROM events WHERE invoice_ts IS NOT NULL AND arrived_at > invoice_ts + INTERVAL 24 HOUR
""")

UPSERT_CUSTOMER_METRICS = (
    "WITH "
    + _CLEANING.strip()
    + ",\n"
    + _FEED_EVENTS.strip()
    + f""",
all_sales AS (
  SELECT {_LINE}, revenue FROM valid_sales
  UNION ALL SELECT {_LINE}, revenue FROM feed_sales
),
merged AS (
  SELECT customer_id, max(CAST(invoice_ts AS DATE)) AS last_purchase_date,
    CAST(datediff('day', max(CAST(invoice_ts AS DATE)),
      (SELECT max(CAST(invoice_ts AS DATE)) FROM all_sales)) AS INTEGER) AS recency_days,
    count(DISTINCT invoice) AS n_orders, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
  FROM all_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CASE WHEN recency_days <= 90 THEN 'active' WHEN recency_days <= 180 THEN 'at_risk'
               ELSE 'dormant' END AS segment
FROM merged
"""
)


BUSINESS_SUMMARY_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({body})) AS n_rows"
    for name, body in [
        ("sales_kpis", SALES_KPIS),
        ("monthly_sales", MONTHLY_SALES),
        ("monthly_change", MONTHLY_CHANGE),
        ("country_sales", COUNTRY_SALES),
        ("product_sales", PRODUCT_SALES),
        ("weekday_sales", WEEKDAY_SALES),
        ("hourly_sales", HOURLY_SALES),
        ("customer_metrics", CUSTOMER_METRICS),
        ("segment_summary", SEGMENT_SUMMARY),
        ("customer_coverage", CUSTOMER_COVERAGE),
        ("month_completeness", MONTH_COMPLETENESS),
        ("top_months", TOP_MONTHS),
        ("top_markets", TOP_MARKETS),
        ("top_products", TOP_PRODUCTS),
    ]
)

TRACE_CANCELLATIONS = f"""
WITH {_CLEANING},
cancelled AS (SELECT row_number() OVER () AS n, * FROM flagged WHERE r_cancelled),
traced AS (
  SELECT c.n, s.invoice AS sale_invoice, s.invoice_ts AS sale_ts,
    row_number() OVER (PARTITION BY c.n ORDER BY s.invoice_ts DESC, s.invoice) AS place
  FROM cancelled c JOIN valid_sales s ON s.customer_id = c.customer_id
    AND upper(trim(s.stock_code)) = upper(trim(c.stock_code)) AND s.invoice_ts <= c.invoice_ts
)
SELECT {_LINE}, sale_invoice, sale_ts, CAST(datediff('day', sale_ts, invoice_ts) AS INTEGER) AS days_to_cancel
FROM cancelled LEFT JOIN (SELECT * FROM traced WHERE place = 1) USING (n)
"""

REPAIR_INVOICE_FIELDS = f"""
WITH {_CLEANING},
present AS (
  SELECT trim(invoice) AS number, customer_id, nullif(invoice_ts, TIMESTAMP '2000-01-01') AS invoice_ts, trim(country) AS country
  FROM distinct_lines WHERE invoice IS NOT NULL
),
agreed AS (
  SELECT number,
    CASE WHEN count(DISTINCT customer_id) = 1 THEN max(customer_id) END AS one_customer,
    CASE WHEN count(DISTINCT invoice_ts) = 1 THEN max(invoice_ts) END AS one_ts,
    CASE WHEN count(DISTINCT country) = 1 THEN max(country) END AS one_country
  FROM present GROUP BY number
)
SELECT {_LINE}, coalesce(customer_id, one_customer) AS full_customer_id,
  CASE WHEN invoice_ts IS NULL OR invoice_ts = TIMESTAMP '2000-01-01' THEN coalesce(one_ts, invoice_ts) ELSE invoice_ts END AS full_invoice_ts,
  coalesce(country, one_country) AS full_country
FROM distinct_lines LEFT JOIN agreed ON trim(invoice) = number
"""

RECOMMEND_PRODUCTS = f"""
WITH {_CLEANING},
baskets AS (SELECT DISTINCT invoice, upper(trim(stock_code)) AS product FROM merchandise),
pairs AS (
  SELECT a.product AS bought, b.product AS other, count(*) AS n_orders
  FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.product <> b.product
  GROUP BY ALL HAVING count(*) >= 10
),
bought AS (SELECT DISTINCT customer_id, upper(trim(stock_code)) AS product FROM merchandise WHERE customer_id IS NOT NULL),
scores AS (
  SELECT customer_id, other AS stock_code, CAST(sum(n_orders) AS BIGINT) AS score
  FROM bought JOIN pairs ON bought = product
  WHERE (customer_id, other) NOT IN (SELECT (customer_id, product) FROM bought)
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS place FROM scores)
SELECT customer_id, CAST(place AS INTEGER) AS rank, stock_code, score FROM ranked WHERE place <= 5
"""

COUNTRY_PRODUCT_MIX = f"""
WITH {_CLEANING},
per_product AS (
  SELECT trim(country) AS country, upper(trim(stock_code)) AS product, sum(revenue) AS revenue FROM merchandise GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product) AS place FROM per_product)
SELECT country, count(*) AS n_products, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
  CAST(sum(revenue) FILTER (place <= 10) AS DECIMAL(38,3)) AS top_revenue,
  CAST(coalesce(sum(revenue) FILTER (place > 10), 0) AS DECIMAL(38,3)) AS rest_revenue,
  CAST(sum(revenue) FILTER (place <= 10) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS top_share
FROM ranked GROUP BY country
"""

INVOICE_VALUE_BANDS = f"""
WITH {_CLEANING},
orders AS (SELECT invoice, sum(revenue) AS total FROM valid_sales GROUP BY invoice),
banded AS (
  SELECT total, CASE WHEN total < 50 THEN 'under 50' WHEN total < 200 THEN '50-200' WHEN total <= 1000 THEN '200-1000' ELSE 'over 1000' END AS band
  FROM orders
)
SELECT band, count(total) AS n_orders, CAST(coalesce(sum(total), 0) AS DECIMAL(38,3)) AS revenue
FROM (VALUES ('under 50'), ('50-200'), ('200-1000'), ('over 1000')) all_bands (band) LEFT JOIN banded USING (band)
GROUP BY band
"""

CUSTOMER_SEGMENT_TRANSITIONS = f"""
WITH {_CLEANING},
bounds AS (SELECT min(CAST(invoice_ts AS DATE)) AS first, max(CAST(invoice_ts AS DATE)) AS last FROM valid_sales),
month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM bounds, unnest(generate_series(CAST(date_trunc('month', first) AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH)) series (m)
  WHERE last_day(CAST(m AS DATE)) <= last
),
states AS (
  SELECT month_end, customer_id, datediff('day', max(CAST(invoice_ts AS DATE)), month_end) AS days
  FROM month_ends JOIN identified ON CAST(invoice_ts AS DATE) <= month_end GROUP BY month_end, customer_id
),
named AS (SELECT *, CASE WHEN days <= 90 THEN 'active' WHEN days <= 180 THEN 'at_risk' ELSE 'dormant' END AS segment FROM states)
SELECT now.month_end, before.segment AS from_segment, now.segment AS to_segment, count(*) AS n_customers
FROM named now JOIN named before ON now.customer_id = before.customer_id AND before.month_end = last_day(now.month_end - INTERVAL 1 MONTH)
GROUP BY ALL
"""

REVENUE_CHANGE_DRIVERS = f"""
WITH {_CLEANING},
per_month AS (
  SELECT customer_id, CAST(year_month || '-01' AS DATE) AS m, sum(revenue) AS revenue FROM valid_sales GROUP BY ALL
),
months AS (SELECT m, sum(revenue) AS total FROM per_month GROUP BY m),
compared AS (SELECT n.m, p.m AS p, n.total - p.total AS change FROM months n JOIN months p ON p.m = n.m - INTERVAL 1 MONTH),
customers AS (
  SELECT c.m, i.customer_id,
    coalesce(sum(i.revenue) FILTER (i.m = c.m), 0) AS now, coalesce(sum(i.revenue) FILTER (i.m = c.p), 0) AS was,
    count(*) FILTER (i.m = c.m) AS in_m, count(*) FILTER (i.m = c.p) AS in_p, count(*) FILTER (i.m < c.p) AS earlier
  FROM compared c JOIN per_month i ON i.m <= c.m GROUP BY c.m, i.customer_id
),
part AS (
  SELECT m,
    sum(now) FILTER (customer_id IS NOT NULL AND in_m > 0 AND in_p = 0 AND earlier = 0) AS new_customers,
    sum(now) FILTER (customer_id IS NOT NULL AND in_m > 0 AND in_p = 0 AND earlier > 0) AS came_back,
    sum(now - was) FILTER (customer_id IS NOT NULL AND in_m > 0 AND in_p > 0 AND now > was) AS spent_more,
    sum(now - was) FILTER (customer_id IS NOT NULL AND in_m > 0 AND in_p > 0 AND now < was) AS spent_less,
    -sum(was) FILTER (customer_id IS NOT NULL AND in_m = 0 AND in_p > 0) AS left_customers,
    sum(now - was) FILTER (customer_id IS NULL) AS no_customer
  FROM customers GROUP BY m
)
SELECT strftime(m, '%Y-%m') AS year_month, CAST(change AS DECIMAL(38,3)) AS revenue_change,
  CAST(coalesce(new_customers, 0) AS DECIMAL(38,3)) AS new_customers, CAST(coalesce(came_back, 0) AS DECIMAL(38,3)) AS came_back,
  CAST(coalesce(spent_more, 0) AS DECIMAL(38,3)) AS spent_more, CAST(coalesce(spent_less, 0) AS DECIMAL(38,3)) AS spent_less,
  CAST(coalesce(left_customers, 0) AS DECIMAL(38,3)) AS left_customers, CAST(coalesce(no_customer, 0) AS DECIMAL(38,3)) AS no_customer
FROM compared JOIN part USING (m)
"""
