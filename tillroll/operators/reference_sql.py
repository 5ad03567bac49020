"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is a complete query over the landed tables registered as views
under their table names (``invoice_lines``). The test suite runs them in
DuckDB and compares the rows with the Spark jobs. They restate the rules in
plain SQL and share nothing with the Spark code paths.
"""

# Clean lines: parse, fill, drop anonymous lines, normalise ids, de-duplicate,
# fill missing keys, coerce numbers, multiply.
CLEAN_LINES_SQL = r"""
WITH typed AS (
  SELECT
    invoice_no,
    stock_code,
    coalesce(description, 'Unknown Description') AS description,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(quantity AS DECIMAL(12,3)) END AS quantity_value,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN NULL ELSE quantity END AS quantity_text,
    TRY_CAST(CASE
      WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN invoice_date
      WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
        THEN lpad(split_part(split_part(invoice_date, ' ', 1), '/', 3), 4, '0') || '-'
          || lpad(split_part(invoice_date, '/', 1), 2, '0') || '-'
          || lpad(split_part(invoice_date, '/', 2), 2, '0') || ' '
          || lpad(split_part(split_part(invoice_date, ' ', 2), ':', 1), 2, '0') || ':'
          || split_part(split_part(invoice_date, ' ', 2), ':', 2) || ':00'
    END AS TIMESTAMP) AS invoice_date,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(unit_price AS DECIMAL(14,4)) END AS unit_price_value,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN NULL ELSE unit_price END AS unit_price_text,
    CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN (CASE WHEN starts_with(customer_id, '-')
                     AND ltrim(split_part(ltrim(customer_id, '+-'), '.', 1), '0') <> ''
                    THEN '-' ELSE '' END)
              || CASE WHEN ltrim(split_part(ltrim(customer_id, '+-'), '.', 1), '0') = '' THEN '0'
                      ELSE ltrim(split_part(ltrim(customer_id, '+-'), '.', 1), '0') END
         ELSE customer_id END AS customer_id,
    country
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
), distinct_lines AS (
  SELECT DISTINCT * FROM typed
)
SELECT
  coalesce(invoice_no, 'nan') AS invoice_no,
  coalesce(stock_code, 'nan') AS stock_code,
  description,
  CAST(coalesce(quantity_value, 0) AS DECIMAL(12,3)) AS quantity,
  invoice_date,
  CAST(coalesce(unit_price_value, 0) AS DECIMAL(14,4)) AS unit_price,
  customer_id,
  country,
  CAST(coalesce(quantity_value, 0) * coalesce(unit_price_value, 0) AS DECIMAL(27,7)) AS total_sales
FROM distinct_lines
"""


def _over_clean(body: str) -> str:
    return f"WITH clean_lines AS ({CLEAN_LINES_SQL})\n{body}"


POSITIVE_SALES_LINES_SQL = _over_clean(
    "SELECT * FROM clean_lines WHERE quantity > 0 AND unit_price > 0"
)

KPI_SUMMARY_SQL = _over_clean(
    """
SELECT CAST(sum(total_sales) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
       CAST(min(invoice_date) AS DATE) AS first_date,
       CAST(max(invoice_date) AS DATE) AS last_date
FROM clean_lines
"""
)

MONTHLY_SALES_SQL = _over_clean(
    """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CAST(sum(total_sales) AS DOUBLE) AS total_sales
FROM clean_lines WHERE invoice_date IS NOT NULL
GROUP BY 1
"""
)

MONTHLY_SALES_BY_COUNTRY_SQL = _over_clean(
    """
SELECT country, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CAST(sum(total_sales) AS DOUBLE) AS total_sales
FROM clean_lines WHERE invoice_date IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2
"""
)

DAILY_SALES_SQL = _over_clean(
    """
, per_day AS (
  SELECT CAST(invoice_date AS DATE) AS ds, sum(total_sales) AS y
  FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1
), calendar AS (
  SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM per_day
)
SELECT c.ds, CAST(coalesce(p.y, 0) AS DOUBLE) AS y
FROM calendar c LEFT JOIN per_day p ON c.ds = p.ds
""".replace("\n, per_day", ", per_day", 1)
)

TOP_COUNTRIES_SQL = _over_clean(
    """
SELECT country, CAST(sum(total_sales) AS DOUBLE) AS total_sales
FROM clean_lines WHERE country IS NOT NULL
GROUP BY country ORDER BY sum(total_sales) DESC, country ASC LIMIT 10
"""
)

TOP_PRODUCTS_SQL = _over_clean(
    """
SELECT description, CAST(sum(total_sales) AS DOUBLE) AS total_sales
FROM clean_lines
GROUP BY description ORDER BY sum(total_sales) DESC, description ASC LIMIT 10
"""
)

PRICE_DEMAND_POINTS_SQL = _over_clean(
    """
SELECT description, unit_price, CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity
FROM clean_lines WHERE quantity > 0 AND unit_price > 0
GROUP BY description, unit_price
"""
)

SALES_OVERVIEW_SQL = _over_clean(
    """
, months AS (
  SELECT 'month' AS section, strftime(invoice_date, '%Y-%m') AS label,
         CAST(sum(total_sales) AS DOUBLE) AS total_sales, CAST(NULL AS INTEGER) AS rank
  FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 2
), countries AS (
  SELECT 'country' AS section, country AS label, CAST(sum(total_sales) AS DOUBLE) AS total_sales,
         CAST(row_number() OVER (ORDER BY sum(total_sales) DESC, country ASC) AS INTEGER) AS rank
  FROM clean_lines WHERE country IS NOT NULL GROUP BY country
), products AS (
  SELECT 'product' AS section, description AS label, CAST(sum(total_sales) AS DOUBLE) AS total_sales,
         CAST(row_number() OVER (ORDER BY sum(total_sales) DESC, description ASC) AS INTEGER) AS rank
  FROM clean_lines GROUP BY description
)
SELECT * FROM months
UNION ALL SELECT * FROM countries WHERE rank <= 10
UNION ALL SELECT * FROM products WHERE rank <= 10
""".replace("\n, months", ", months", 1)
)

RAW_PREVIEW_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, source_file, loaded_at
FROM invoice_lines
ORDER BY loaded_at ASC NULLS FIRST, source_file ASC NULLS FIRST, invoice_no ASC NULLS FIRST,
         stock_code ASC NULLS FIRST, description ASC NULLS FIRST, quantity ASC NULLS FIRST,
         invoice_date ASC NULLS FIRST, unit_price ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         country ASC NULLS FIRST
LIMIT 100
"""

# A worksheet time is usable when it has one of the two layouts and names a real time.
_USABLE_TIME = r"""TRY_CAST(CASE
      WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN invoice_date
      WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
        THEN lpad(split_part(split_part(invoice_date, ' ', 1), '/', 3), 4, '0') || '-'
          || lpad(split_part(invoice_date, '/', 1), 2, '0') || '-'
          || lpad(split_part(invoice_date, '/', 2), 2, '0') || ' '
          || lpad(split_part(split_part(invoice_date, ' ', 2), ':', 1), 2, '0') || ':'
          || split_part(split_part(invoice_date, ' ', 2), ':', 2) || ':00'
    END AS TIMESTAMP) IS NOT NULL"""

_NUMBER = r"regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?')"

LINE_QUALITY_REPORT_SQL = (
    r"""
WITH counts AS (
  SELECT
    count(*) AS n_rows,
    count(*) FILTER (WHERE invoice_no IS NULL) AS invoice_no_null,
    count(*) FILTER (WHERE stock_code IS NULL) AS stock_code_null,
    count(*) FILTER (WHERE description IS NULL) AS description_null,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity_null,
    count(*) FILTER (WHERE quantity IS NOT NULL AND NOT """
    + _NUMBER.format(c="quantity")
    + r""") AS quantity_bad,
    count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date_null,
    count(*) FILTER (WHERE invoice_date IS NOT NULL AND NOT ("""
    + _USABLE_TIME
    + r""")) AS invoice_date_bad,
    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price_null,
    count(*) FILTER (WHERE unit_price IS NOT NULL AND NOT """
    + _NUMBER.format(c="unit_price")
    + r""") AS unit_price_bad,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_null,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT """
    + _NUMBER.format(c="customer_id")
    + r""") AS customer_id_bad,
    count(*) FILTER (WHERE country IS NULL) AS country_null
  FROM invoice_lines
), distinct_rows AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT * FROM invoice_lines)
)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, CAST(invalid_rows AS BIGINT) AS invalid_rows
FROM (
  SELECT 'invoice_no' AS column_name, invoice_no_null AS null_rows, 0 AS invalid_rows FROM counts
  UNION ALL SELECT 'stock_code', stock_code_null, 0 FROM counts
  UNION ALL SELECT 'description', description_null, 0 FROM counts
  UNION ALL SELECT 'quantity', quantity_null, quantity_bad FROM counts
  UNION ALL SELECT 'invoice_date', invoice_date_null, invoice_date_bad FROM counts
  UNION ALL SELECT 'unit_price', unit_price_null, unit_price_bad FROM counts
  UNION ALL SELECT 'customer_id', customer_id_null, customer_id_bad FROM counts
  UNION ALL SELECT 'country', country_null, 0 FROM counts
  UNION ALL SELECT 'duplicate_rows', 0, counts.n_rows - distinct_rows.n FROM counts, distinct_rows
)
"""
)

REJECTED_LINES_SQL = (
    r"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, source_file, loaded_at, reason
FROM (
  SELECT *,
    CASE
      WHEN customer_id IS NULL THEN 'no_customer'
      WHEN invoice_date IS NULL OR NOT ("""
    + _USABLE_TIME
    + r""") THEN 'bad_date'
      WHEN quantity IS NULL OR NOT """
    + _NUMBER.format(c="quantity")
    + r""" THEN 'bad_quantity'
      WHEN unit_price IS NULL OR NOT """
    + _NUMBER.format(c="unit_price")
    + r""" THEN 'bad_price'
    END AS reason
  FROM invoice_lines
)
WHERE reason IS NOT NULL
"""
)

# Per-customer RFM over clean lines; recency in whole 24-hour periods.
RFM_TABLE_SQL = _over_clean(
    """
, anchor AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS anchor FROM clean_lines)
, per_customer AS (
  SELECT customer_id, max(invoice_date) AS last_date, count(DISTINCT invoice_no) AS frequency,
         sum(total_sales) AS net_spend
  FROM clean_lines GROUP BY customer_id
)
SELECT customer_id,
       CAST(coalesce((epoch_us(anchor) - epoch_us(last_date)) // 86400000000, 0) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(net_spend AS DOUBLE) AS monetary
FROM per_customer, anchor
WHERE net_spend > 0
""".replace("\n, anchor", ", anchor", 1)
)


def _over_rfm(body: str) -> str:
    return f"WITH rfm AS ({RFM_TABLE_SQL})\n{body}"


RFM_PREVIEW_SQL = _over_rfm("SELECT * FROM rfm ORDER BY customer_id LIMIT 5")

CLV_PROXY_SQL = _over_rfm("SELECT customer_id, monetary AS clv FROM rfm")

CLV_SUMMARY_SQL = _over_rfm(
    """
SELECT CAST(count(monetary) AS BIGINT) AS count, avg(monetary) AS mean,
       stddev_samp(monetary) AS std, min(monetary) AS min,
       quantile_cont(monetary, 0.25) AS q25, quantile_cont(monetary, 0.5) AS q50,
       quantile_cont(monetary, 0.75) AS q75, max(monetary) AS max
FROM rfm
"""
)

RFM_LOG_FEATURES_SQL = _over_rfm(
    """
SELECT customer_id, ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency,
       ln(1 + monetary) AS log_monetary
FROM rfm
"""
)

RFM_SCALED_FEATURES_SQL = _over_rfm(
    """
, logs AS (
  SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM rfm
), fit AS (
  SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
         avg(m) AS mm, stddev_pop(m) AS sm FROM logs
)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0.0 END AS z_recency,
       CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0.0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0.0 END AS z_monetary
FROM logs, fit
""".replace("\n, logs", ", logs", 1)
)

CHURN_FLAGS_SQL = _over_rfm(
    """
SELECT customer_id, recency, CASE WHEN recency > 0 THEN recency > 90 END AS churned FROM rfm
"""
)

PRICE_ELASTICITY_SQL = _over_clean(
    """
, points AS (
  SELECT description, unit_price, sum(quantity) AS quantity
  FROM clean_lines WHERE quantity > 0 AND unit_price > 0
  GROUP BY description, unit_price
), fitted AS (
  SELECT description, count(*) AS n_prices,
         regr_slope(ln(CAST(quantity AS DOUBLE)), ln(CAST(unit_price AS DOUBLE))) AS slope,
         regr_r2(ln(CAST(quantity AS DOUBLE)), ln(CAST(unit_price AS DOUBLE))) AS r2
  FROM points GROUP BY description
)
SELECT description, CAST(n_prices AS BIGINT) AS n_prices,
       CASE WHEN n_prices >= 3 THEN slope END AS slope,
       CASE WHEN n_prices >= 3 THEN r2 END AS r2,
       CASE WHEN n_prices >= 3 AND slope < -1 THEN 'elastic'
            WHEN n_prices >= 3 AND slope <= 0 THEN 'inelastic'
            ELSE 'undetermined' END AS sensitivity
FROM fitted
""".replace("\n, points", ", points", 1)
)

SEASONAL_PROFILE_SQL = _over_clean(
    """
, monthly AS (
  SELECT date_trunc('month', invoice_date) AS invoice_month, CAST(sum(total_sales) AS DOUBLE) AS total_sales
  FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1
), by_month AS (
  SELECT CAST(month(invoice_month) AS INTEGER) AS month_of_year, avg(total_sales) AS mean_revenue
  FROM monthly GROUP BY 1
)
SELECT month_of_year, mean_revenue,
       mean_revenue / (SELECT avg(total_sales) FROM monthly) AS ratio,
       CAST(rank() OVER (ORDER BY mean_revenue DESC) AS INTEGER) AS rank
FROM by_month
""".replace("\n, monthly", ", monthly", 1)
)

COUNTRY_REVENUE_SQL = _over_clean(
    """
SELECT country, CAST(sum(total_sales) AS DOUBLE) AS total_sales
FROM clean_lines WHERE country IS NOT NULL GROUP BY country
"""
)

# Revenue per date that has at least one dated line (no gap filling).
DATED_DAILY_SALES_SQL = _over_clean(
    """
SELECT CAST(invoice_date AS DATE) AS ds, CAST(sum(total_sales) AS DOUBLE) AS y
FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1
"""
)

CROSS_SELL_PAIRS_SQL = _over_clean(
    """
, bought AS (
  SELECT DISTINCT invoice_no, description AS product FROM clean_lines
  WHERE quantity > 0 AND unit_price > 0 AND invoice_no <> 'nan' AND description <> 'Unknown Description'
), size AS (SELECT count(DISTINCT invoice_no) AS baskets FROM bought),
single AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (
  SELECT a.product, b.product AS partner, count(*) AS pair_baskets
  FROM bought a JOIN bought b ON a.invoice_no = b.invoice_no AND a.product <> b.product
  GROUP BY ALL HAVING count(*) * 1000 >= (SELECT baskets FROM size)
)
SELECT p.product, p.partner, p.pair_baskets, p.pair_baskets / s.n AS confidence,
       (p.pair_baskets / s.n) / (t.n / baskets) AS lift
FROM pairs p JOIN single s ON s.product = p.product JOIN single t ON t.product = p.partner, size
"""
)

PRICE_RECOMMENDATIONS_SQL = _over_clean(
    """
, goods AS (
  SELECT description, customer_id, ln(CAST(unit_price AS DOUBLE)) AS p, ln(CAST(quantity AS DOUBLE)) AS q
  FROM clean_lines WHERE quantity > 0 AND unit_price > 0 AND stock_code NOT IN ('nan', 'SHIP', 'ADJ', 'DISC')
), compared AS (
  SELECT *, CASE WHEN min(p) OVER own = max(p) OVER own THEN 0 ELSE p - avg(p) OVER own END AS dp, q - avg(q) OVER own AS dq
  FROM goods WINDOW own AS (PARTITION BY description, customer_id)
), fitted AS (
  SELECT description, count(*) - count(DISTINCT customer_id) - 1 AS df, sum(dp * dp) AS xx, sum(dp * dq) AS xy, sum(dq * dq) AS yy
  FROM compared GROUP BY description
), sloped AS (
  SELECT description, xx, df, xy / xx AS e, greatest(yy - xy * xy / xx, 0) AS unexplained FROM fitted WHERE xx > 0
), spread AS (
  SELECT description, e, xx, df + 3 AS df, 1.959963984540054 AS z,
         (unexplained + 3 * (SELECT sum(unexplained) / sum(df) FROM sloped)) / (df + 3) AS variance
  FROM sloped
), bounds AS (
  SELECT description, e, sqrt(variance / xx) * (
         z + (z^3 + z) / (4 * df) + (5 * z^5 + 16 * z^3 + 3 * z) / (96 * df^2)
         + (3 * z^7 + 19 * z^5 + 17 * z^3 - 15 * z) / (384 * df^3)) AS margin
  FROM (SELECT description FROM fitted) LEFT JOIN spread USING (description)
)
SELECT description, e AS elasticity, e - margin AS elasticity_lower, e + margin AS elasticity_upper,
       CASE WHEN e - margin > -1 THEN 'raise' WHEN e + margin < -1 THEN 'lower' ELSE 'keep' END AS advice,
       CASE WHEN e - margin > -1 THEN 1.1 ^ (1 + e) - 1 WHEN e + margin < -1 THEN 0.9 ^ (1 + e) - 1 ELSE 0 END AS revenue_effect
FROM bounds
""".replace("\n, goods", ", goods", 1)
)
