"""Reference SQL (DuckDB dialect) for the warehouse, used by the tests as an
independent statement of what the Spark jobs must return.

The feeds are expected as views named after their tables. ``WAREHOUSE_CTES``
defines the usable rows, the three dimensions, the calendar, the facts and
the star rows; each query constant appends one SELECT to it.
"""

from __future__ import annotations


def _snapshot_ctes(prefix: str, table: str, key: str, required: list[str],
                   widths: dict[str, int], tracked: list[str], surrogate: str) -> str:
    cols = [key, *required, "snapshot_ts"] if table != "product_catalog" else \
        [key, "product_name", "product_price", "snapshot_ts"]
    col_list = ", ".join(cols)
    null_cond = " OR ".join(f"{c} IS NULL" for c in [key, *required])
    long_cond = " OR ".join(f"length({c}) > {w}" for c, w in widths.items())
    lag_cols = ",\n        ".join(f"lag(u.{c}) OVER w AS prev_{c}" for c in tracked)
    differs = " OR ".join(f"prev_{c} IS DISTINCT FROM {c}" for c in tracked)
    first_cols = ", ".join(f"any_value({c}) AS {c}" for c in tracked)
    tracked_list = ", ".join(f"u.{c}" for c in tracked)
    version_cols = ", ".join(f"v.{c}" for c in tracked)
    return f"""
{prefix}_rows AS (
    SELECT {col_list}, count(*) AS copies FROM {table} GROUP BY ALL),
{prefix}_flagged AS (
    SELECT *, count(*) OVER (PARTITION BY {key}, snapshot_ts) AS variants FROM {prefix}_rows),
{prefix}_checked AS (
    SELECT *, CASE WHEN {null_cond} THEN 'null_required'
                   WHEN {long_cond} THEN 'too_long'
                   WHEN variants > 1 THEN 'conflicting_duplicate' END AS rule
    FROM {prefix}_flagged),
{prefix}_loads AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev_ts, lead(ts) OVER (ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts AS ts FROM {table})),
{prefix}_seq AS (
    SELECT u.{key}, {tracked_list}, u.snapshot_ts AS ts, l.prev_ts, l.next_ts,
        lag(u.snapshot_ts) OVER w AS prev_seen,
        {lag_cols}
    FROM {prefix}_checked u JOIN {prefix}_loads l ON u.snapshot_ts = l.ts
    WHERE u.rule IS NULL
    WINDOW w AS (PARTITION BY u.{key} ORDER BY u.snapshot_ts)),
{prefix}_runs AS (
    SELECT *, sum(CASE WHEN prev_seen IS NULL OR prev_seen <> prev_ts OR {differs}
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY {key} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
    FROM {prefix}_seq),
{prefix}_versions AS (
    SELECT {key}, run, min(ts) AS validity_start_date, max(ts) AS last_ts, {first_cols}
    FROM {prefix}_runs GROUP BY {key}, run),
dim_{prefix} AS (
    SELECT CAST(row_number() OVER (ORDER BY v.validity_start_date, v.{key}) AS BIGINT) AS {surrogate},
           v.{key}, {version_cols}, v.validity_start_date, l.next_ts AS validity_end_date
    FROM {prefix}_versions v JOIN {prefix}_loads l ON v.last_ts = l.ts),"""


CUSTOMER_TRACKED = ["customer_name", "customer_state", "customer_gender", "customer_status"]

def warehouse_ctes(customers: str = "customer_snapshots", products: str = "product_catalog",
                   sellers: str = "seller_roster", headers: str = "sale_headers") -> str:
    """The warehouse CTEs over the given source tables or subqueries."""
    return "WITH" + _snapshot_ctes(
    "customer", customers, "id_customer", CUSTOMER_TRACKED,
    {"customer_name": 50, "customer_state": 2, "customer_gender": 1, "customer_status": 50},
    CUSTOMER_TRACKED, "customer_key") + _snapshot_ctes(
    "product", products, "id_product", ["product_name", "product_price"],
    {"product_name": 100}, ["product_name"], "product_key") + _snapshot_ctes(
    "seller", sellers, "id_seller", ["seller_name"],
    {"seller_name": 50}, ["seller_name"], "seller_key") + f"""
dim_time AS (
    SELECT CAST(datediff('day', DATE '1970-01-01', CAST(d AS DATE)) + 1 AS BIGINT) AS time_key,
           CAST(d AS DATE) AS time_date, CAST(dayofmonth(d) AS INTEGER) AS time_day,
           CAST(month(d) AS INTEGER) AS time_month, CAST(year(d) AS INTEGER) AS time_year,
           CAST(dayofweek(d) + 1 AS INTEGER) AS time_weekday,
           CAST(quarter(d) AS INTEGER) AS time_quarter
    FROM generate_series(TIMESTAMP '1970-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) g(d)),
hdr_current AS (
    SELECT id_sale, id_seller, id_customer, sale_date, total, recorded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id_sale ORDER BY recorded_at DESC) AS rn
        FROM {headers}) WHERE rn = 1),
hdr_checked AS (
    SELECT h.*,
        h.id_customer IS NULL AS breaks_null_required,
        h.id_customer IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM {customers} c WHERE c.id_customer = h.id_customer)
            AS breaks_orphan_customer,
        NOT EXISTS (SELECT 1 FROM {sellers} s WHERE s.id_seller = h.id_seller)
            AS breaks_orphan_seller
    FROM hdr_current h),
hdr_usable AS (
    SELECT * FROM hdr_checked
    WHERE NOT (breaks_null_required OR breaks_orphan_customer OR breaks_orphan_seller)),
line_rows AS (
    SELECT id_product, id_sale, quantity, unit_price, total_price, discount, count(*) AS copies
    FROM sale_details GROUP BY ALL),
line_flagged AS (
    SELECT *, count(*) OVER (PARTITION BY id_product, id_sale) AS variants,
        discount IS NULL AS breaks_null_required,
        NOT EXISTS (SELECT 1 FROM {headers} h WHERE h.id_sale = r.id_sale) AS breaks_orphan_sale,
        NOT EXISTS (SELECT 1 FROM {products} p WHERE p.id_product = r.id_product)
            AS breaks_orphan_product
    FROM line_rows r),
line_checked AS (
    SELECT *, variants > 1 AS breaks_duplicate_key,
        CASE WHEN breaks_null_required THEN 'null_required'
             WHEN breaks_orphan_sale THEN 'orphan_sale'
             WHEN breaks_orphan_product THEN 'orphan_product'
             WHEN variants > 1 THEN 'duplicate_key' END AS rule
    FROM line_flagged),
lines_with_headers AS (
    SELECT l.id_sale, l.id_product, h.id_seller, h.id_customer, h.sale_date,
           l.quantity, l.unit_price, l.total_price, l.discount
    FROM line_checked l JOIN hdr_usable h ON l.id_sale = h.id_sale
    WHERE l.rule IS NULL),
fact_wide AS (
    SELECT x.*, s.seller_key, s.seller_name, c.customer_key, c.customer_name, c.customer_state,
           c.customer_gender, c.customer_status, p.product_key, p.product_name,
           t.time_key, t.time_date, t.time_year, t.time_quarter, t.time_month, t.time_day,
           CAST(t.time_year * 100 + t.time_month AS INTEGER) AS sale_period,
           CAST(t.time_year * 100 + t.time_month AS BIGINT) * 8796093022208
               + (x.id_sale % 8191 + 8191) % 8191 * 1073741824 + row_number() OVER (
               PARTITION BY t.time_year, t.time_month, (x.id_sale % 8191 + 8191) % 8191
               ORDER BY x.id_sale, p.product_key) AS sale_key
    FROM lines_with_headers x
    JOIN dim_seller s ON s.id_seller = x.id_seller AND x.sale_date >= s.validity_start_date
         AND (s.validity_end_date IS NULL OR x.sale_date < s.validity_end_date)
    JOIN dim_customer c ON c.id_customer = x.id_customer AND x.sale_date >= c.validity_start_date
         AND (c.validity_end_date IS NULL OR x.sale_date < c.validity_end_date)
    JOIN dim_product p ON p.id_product = x.id_product AND x.sale_date >= p.validity_start_date
         AND (p.validity_end_date IS NULL OR x.sale_date < p.validity_end_date)
    JOIN dim_time t ON t.time_date = CAST(x.sale_date AS DATE)),
star AS (
    SELECT id_sale, product_key, id_product, product_name, id_seller, seller_name, id_customer,
           customer_name, customer_state, customer_gender, customer_status, time_date, time_year,
           time_quarter, time_month, time_day, quantity, total_price, discount
    FROM fact_wide),
kpi AS (
    SELECT CAST(f.time_month AS INTEGER) AS month,
           CAST(sum(f.total_price) AS DECIMAL(38,2)) AS total_revenue,
           CAST(any_value(t.target) AS DECIMAL(18,2)) AS target
    FROM fact_wide f LEFT JOIN monthly_targets t ON t.month = f.time_month
    GROUP BY f.time_month)
"""



WAREHOUSE_CTES = warehouse_ctes()

CUSTOMER_DIM_HISTORY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
PRODUCT_DIM_HISTORY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
SELLER_DIM_HISTORY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_seller"
CALENDAR_BUILD_SQL = WAREHOUSE_CTES + """
SELECT t.*, (SELECT count(*) FROM hdr_current h WHERE CAST(h.sale_date AS DATE) = t.time_date)
FROM dim_time t"""
CURRENT_SALE_HEADERS_SQL = WAREHOUSE_CTES + "SELECT * FROM hdr_current"
SALE_LINES_WITH_HEADERS_SQL = WAREHOUSE_CTES + """
SELECT id_sale, id_product, id_seller, id_customer, sale_date, quantity, unit_price, total_price,
       discount FROM lines_with_headers"""
FACT_SALES_SQL = WAREHOUSE_CTES + """
SELECT sale_key, id_sale, seller_key, customer_key, product_key, time_key, quantity, unit_price,
       total_price, discount, sale_period FROM fact_wide"""
STAR_VIEW_SQL = WAREHOUSE_CTES + "SELECT * FROM star"
KPI_BUILD_SQL = WAREHOUSE_CTES + "SELECT * FROM kpi"
MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + "SELECT month, total_revenue FROM kpi"
KPI_BY_YEAR_MONTH_SQL = WAREHOUSE_CTES + """
SELECT CAST(f.time_year AS INTEGER) AS time_year, CAST(f.time_month AS INTEGER) AS time_month,
       CAST(sum(f.total_price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(any_value(t.target) AS DECIMAL(18,2)) AS target
FROM star f LEFT JOIN monthly_targets t ON t.month = f.time_month
GROUP BY f.time_year, f.time_month"""
