"""Reference SQL (DuckDB dialect) for the stored-table jobs. ``sale_key``
is stated as the job defines it: the sale period times 2^43 plus the fact's
place in its period."""

from __future__ import annotations

from starmart.plans.reports_sql import CUBE_AGGREGATE_SQL, CUBE_CELLS
from starmart.plans.warehouse_sql import FACT_SALES_SQL, WAREHOUSE_CTES, warehouse_ctes

_FACT = """
SELECT sale_key, id_sale, seller_key, customer_key, product_key, time_key, quantity, unit_price,
       total_price, discount, sale_period FROM fact_wide"""

FACT_SALES_BUILD_SQL = FACT_SALES_SQL
INCREMENTAL_MONTHLY_LOADS_SQL = FACT_SALES_SQL
STREAMING_FACT_LOAD_SQL = FACT_SALES_SQL
FACT_PERIOD_RELOAD_SQL = WAREHOUSE_CTES + _FACT + """
WHERE sale_period BETWEEN 201601 AND 201606"""

_REFRESHED = warehouse_ctes(
    customers="(SELECT * FROM customer_snapshots WHERE snapshot_ts <= TIMESTAMP '2018-07-01')",
    products="(SELECT * FROM product_catalog WHERE snapshot_ts <= TIMESTAMP '2018-07-01')",
    sellers="(SELECT * FROM seller_roster WHERE snapshot_ts <= TIMESTAMP '2018-07-01')",
    headers="(SELECT * FROM sale_headers WHERE recorded_at < TIMESTAMP '2018-07-01')")
WAREHOUSE_INCREMENTAL_REFRESH_SQL = _REFRESHED + _FACT
CUBE_INCREMENTAL_REFRESH_SQL = _REFRESHED + CUBE_CELLS

WAREHOUSE_REFRESH_SQL = WAREHOUSE_CTES + """
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_sales', count(*) FROM fact_wide
UNION ALL SELECT 'kpi', count(*) FROM kpi"""

CUBE_MATERIALIZE_SQL = CUBE_AGGREGATE_SQL

WAREHOUSE_REPORTS_FROM_STORE_SQL = WAREHOUSE_CTES + """
SELECT report, member, CAST(sum(quantity) AS BIGINT), CAST(sum(total_price) AS DECIMAL(38,2)),
       CAST(sum(discount) AS DECIMAL(38,2)), count(*)
FROM (SELECT quantity, total_price, discount,
             unnest(['state', 'status', 'gender', 'customer', 'seller', 'product', 'month']) AS report,
             unnest([customer_state, customer_status, customer_gender, CAST(id_customer AS VARCHAR),
                     CAST(id_seller AS VARCHAR), CAST(id_product AS VARCHAR),
                     CAST(sale_period AS VARCHAR)]) AS member
      FROM fact_wide)
GROUP BY report, member"""

CUBE_DISTINCT_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT time_year, time_quarter, time_month, time_day, customer_state, customer_name,
       CAST(grouping(time_year, time_quarter, time_month, time_day, customer_state, customer_name)
            AS INTEGER) AS grouping_id,
       count(DISTINCT id_customer) AS customers, count(DISTINCT id_sale) AS sales
FROM star
GROUP BY ROLLUP (time_year, time_quarter, time_month, time_day),
         ROLLUP (customer_state, customer_name)
HAVING count(*) > 0"""

_KNOWN_CTES = """, versions AS (
    SELECT id_sale, id_seller, id_customer, sale_date, recorded_at AS known_from,
           lead(recorded_at) OVER w AS known_until, min(recorded_at) OVER (PARTITION BY id_sale) AS first_known
    FROM (SELECT DISTINCT * FROM sale_headers) WINDOW w AS (PARTITION BY id_sale ORDER BY recorded_at)),
known AS (
    SELECT v.id_sale, s.seller_key, c.customer_key, p.product_key,
           CAST(datediff('day', DATE '1970-01-01', CAST(v.sale_date AS DATE)) + 1 AS BIGINT) AS time_key,
           l.quantity, l.unit_price, l.total_price, l.discount,
           CAST(year(v.sale_date) * 100 + month(v.sale_date) AS INTEGER) AS sale_period,
           v.known_from, v.known_until, v.first_known
    FROM versions v JOIN line_checked l ON l.id_sale = v.id_sale AND l.rule IS NULL
    JOIN dim_seller s ON s.id_seller = v.id_seller AND v.sale_date >= s.validity_start_date
         AND (s.validity_end_date IS NULL OR v.sale_date < s.validity_end_date)
    JOIN dim_customer c ON c.id_customer = v.id_customer AND v.sale_date >= c.validity_start_date
         AND (c.validity_end_date IS NULL OR v.sale_date < c.validity_end_date)
    JOIN dim_product p ON p.id_product = l.id_product AND v.sale_date >= p.validity_start_date
         AND (p.validity_end_date IS NULL OR v.sale_date < p.validity_end_date))"""
FACT_KNOWN_HISTORY_SQL = WAREHOUSE_CTES + _KNOWN_CTES + " SELECT * EXCLUDE (first_known) FROM known"
REVENUE_RESTATEMENTS_SQL = WAREHOUSE_CTES + _KNOWN_CTES + """, closing AS (
    SELECT *, make_timestamp(sale_period // 100, sale_period % 100, 1, 0, 0, 0) + INTERVAL 1 MONTH AS k FROM known),
sums AS (
    SELECT sale_period,
           coalesce(sum(total_price) FILTER (known_from < k AND (known_until IS NULL OR known_until >= k)), 0) AS reported,
           coalesce(sum(total_price) FILTER (known_until IS NULL AND first_known >= k), 0) AS late,
           coalesce(sum(total_price) FILTER (known_until IS NULL), 0) AS now
    FROM closing
    WHERE known_until IS NULL OR (known_from < k AND known_until >= k)
    GROUP BY sale_period)
SELECT sale_period, CAST(reported AS DECIMAL(38,2)) AS reported_revenue, CAST(late AS DECIMAL(38,2)) AS late_revenue,
       CAST(now - reported - late AS DECIMAL(38,2)) AS corrected_revenue, CAST(now AS DECIMAL(38,2)) AS current_revenue
FROM sums"""
